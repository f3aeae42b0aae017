"""Where curated and enriched postings come from.

A production run curates job_ads once into the stored ``job_postings`` table
(see :mod:`jobsift.plans.curation`); reports then read that table. When no
stored table is given, or it is out of date, postings are derived lazily from raw
job_ads in the same plan: the Parquet table, or a CSV export where there is none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.curate import RAW_COLUMNS, conform, curated_postings, derive_features, enriched_postings, first_per_key
from jobsift.sources.csv import read_postings_csv
from jobsift.sources.tables import Tables, read_job_ads
from jobsift.sources.writers import shared_dir, write_snapshot


# Catalog name of the stored curated table, and the table property that says which files it was built from.
CURATED_TABLE = "job_postings"
SOURCE_PROPERTY = "jobsift.source"


def job_ads_path(spark: SparkSession, tables_dir: str) -> str:
    """Path of the raw postings in ``tables_dir``: the Parquet table, or else ``job_ads.csv`` (a file or a folder)."""
    for path in (Tables(spark, tables_dir).path("job_ads"), os.path.join(tables_dir, "job_ads.csv")):
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
            return path
    raise FileNotFoundError(f"no job_ads.parquet or job_ads.csv in {tables_dir}")


def raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings as exported, with repeated jobs, from the Parquet table or a CSV export."""
    path = job_ads_path(spark, tables_dir)
    return read_postings_csv(spark, path) if path.endswith(".csv") else read_job_ads(spark, path)


def source_files(spark: SparkSession, path: str) -> str:
    """Names a table's files with their sizes and times, so that any change of the input shows."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count("path").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("code")).first()
    return f"{path} {row['n']} {row['code']}"


def is_current(spark: SparkSession, tables_dir: str, table: str) -> bool:
    """Whether the stored ``table`` was curated from the files that job_ads now has."""
    if not spark.catalog.tableExists(table):
        return False
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").where(f"key = '{SOURCE_PROPERTY}'").collect()
    return bool(rows) and rows[0]["value"] == source_files(spark, job_ads_path(spark, tables_dir))


def scan_postings(spark: SparkSession, tables_dir: str, curated_table: str | None = None) -> DataFrame:
    """Curated postings: the stored table while job_ads is as it was then, else derived from job_ads."""
    if curated_table and is_current(spark, tables_dir, curated_table):
        return spark.table(curated_table)
    return curated_postings(raw_postings(spark, tables_dir))


def first_rows(spark: SparkSession, path: str) -> DataFrame:
    """The first row per job_id of a Parquet table, without moving any text.

    First rows are found from ids and line numbers alone. Their places are stored as bitmaps of each file, one bit per row of
    the table, which go to every task; all other rows are left out while the table is read.
    """
    file, row = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    rows = read_job_ads(spark, path).withColumns({"_file": file, "_part": F.bitmap_bucket_number(row), "_bit": F.bitmap_bit_position(row), "_row": row})
    order = F.coalesce("line_no", F.lit(-(2**63)))
    # Both come from the same row, also among equal line numbers, as they are picked by the same comparisons.
    first = rows.groupBy("job_id").agg(F.min_by("_file", order).alias("_file"), F.min_by("_row", order).alias("_row"))
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("_row")).alias("_first")
    places = first.groupBy("_file", F.bitmap_bucket_number("_row").alias("_part")).agg(bitmap)
    places = spark.read.schema(places.schema).parquet(write_snapshot(places, os.path.join(shared_dir(spark), "work", "first_rows")))
    byte = F.conv(F.hex(F.substring("_first", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(places), ["_file", "_part"]).where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    found = found.drop("_file", "_part", "_bit", "_row", "_first")
    # A small table may come in far fewer pieces than there are cores; a large one never does.
    cores = spark.sparkContext.defaultParallelism
    return found.repartition(cores, "job_id") if 2 * rows.rdd.getNumPartitions() < cores else found


def load_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated postings derived from the job_ads table in ``tables_dir``, for jobs that read their text."""
    path = job_ads_path(spark, tables_dir)
    if path.endswith(".csv"):
        return curated_postings(read_postings_csv(spark, path))
    return conform(derive_features(first_rows(spark, path).select(*RAW_COLUMNS)))


def load_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched postings (first row per job, derived columns, NULLs kept)."""
    return enriched_postings(raw_postings(spark, tables_dir))


def load_first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw job_ads columns of the first row per job_id."""
    return first_per_key(raw_postings(spark, tables_dir)).drop("line_no")
