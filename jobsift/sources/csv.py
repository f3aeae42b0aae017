"""Reading raw posting exports from CSV.

Cells hold free text with quotes, commas and line breaks, so files are read
with ``multiLine`` (a multi-line CSV file cannot be split; convert large exports
to Parquet once, e.g. by writing the result of :func:`read_postings_csv`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions.numeric import whole_number
from jobsift.operators.curate import FLAG_COLUMNS, LENGTH_COLUMNS
from jobsift.sources.tables import JOB_ADS_SCHEMA

# Cell values read as missing, as spreadsheet and dataframe tools write them.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def lenient_int(c) -> "F.Column":
    """Integer value of a cell, via double so '3.7' gives 3; NULL when it is not a number."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("double").try_cast("int")


# Columns that an export may hold besides the raw ones: features derived before it was written.
DERIVED_COLUMNS = (*FLAG_COLUMNS, *LENGTH_COLUMNS, "profile_completeness")
# Rows of one file that read order can number.
ROWS_PER_FILE = 1 << 33


def _numbered(raw: DataFrame, path: str) -> DataFrame:
    """Add ``line_no`` by read order: file by file in order of their paths, row by row.

    A file with line breaks in its cells is read by one task from start to end, so the row numbers that Spark gives rise
    within it. Files may be dealt to tasks in any order and are told apart by name.
    """
    files = raw.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col("_metadata.file_path").alias("_file"))
    places = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long").alias("_place"))
    row = F.pmod(F.monotonically_increasing_id(), F.lit(ROWS_PER_FILE))
    joined = raw.select("*", F.col("_metadata.file_path").alias("_file"), row.alias("_row")).join(F.broadcast(places), "_file")  # one row per file
    return joined.withColumn("line_no", F.col("_place") * ROWS_PER_FILE + F.col("_row")).drop("_file", "_place", "_row")


def read_csv_columns(spark: SparkSession, path: str) -> DataFrame:
    """The known columns that a CSV export has, in any order: missing-value tokens as NULL, typed by name, with ``line_no``.

    Where the export has no ``line_no``, read order gives it.
    """
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    raw = spark.read.schema(text).options(**CSV_OPTIONS).csv(path)
    if "line_no" not in names:
        raw = _numbered(raw, path)
    kinds = {field.name: field.dataType for field in JOB_ADS_SCHEMA} | {"country": T.StringType()}
    kinds |= {name: T.IntegerType() for name in DERIVED_COLUMNS}
    raw = raw.select(*[F.when(~F.col(name).isin(*NA_TOKENS), F.col(name)).alias(name) if name in names else name for name in raw.columns if name in kinds])
    typed = {T.LongType(): lambda name: whole_number(name), T.IntegerType(): lenient_int, T.StringType(): F.col}
    return raw.select(*[typed[kinds[name]](name).alias(name) for name in raw.columns])


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw postings from a CSV export (a file or a folder), with all columns of the raw table; those it lacks are NULL."""
    found = read_csv_columns(spark, path)
    return found.select(*[(F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in JOB_ADS_SCHEMA])
