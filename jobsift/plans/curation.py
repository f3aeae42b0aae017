"""Loading jobs: curate raw postings into the stored table, export it, publish report views.

Stored outputs are versioned: each run writes a new snapshot folder and the
catalog table is pointed at it only after its row count checks out. A stopped
run leaves an unfinished folder that nothing points at; rerunning the job
produces the same rows in a new snapshot.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobsift.operators import rules
from jobsift.operators.curate import (
    CURATED_COLUMNS,
    backfill_features,
    curated_postings,
    first_per_key,
)
from jobsift.operators.geo import resolve_country
from jobsift.plans.view_definitions import REPORT_VIEWS
from jobsift.sources.csv import read_postings_csv
from jobsift.sources.postings import CURATED_TABLE, SOURCE_PROPERTY, is_current, scan_postings, source_files
from jobsift.sources.tables import JOB_ADS_SCHEMA, Tables
from jobsift.sources.writers import append_run, replace_folder, shared_dir, write_snapshot

log = logging.getLogger(__name__)

IMPORTED_TABLE = "imported_postings"


def _warehouse(spark: SparkSession, warehouse_dir: str | None) -> str:
    return warehouse_dir or os.path.join(shared_dir(spark), "warehouse")


def point_table(spark: SparkSession, name: str, path: str, source: str, fmt: str = "parquet") -> None:
    """Create the external table ``name`` at ``path``, or repoint it there (no data is removed).

    The files it was built from are recorded as a table property, so
    readers only use it for that same input.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source=fmt)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = :source)", args={"source": source})


def curated_snapshot(spark: SparkSession, raw: DataFrame, table: str, warehouse_dir: str | None) -> str:
    """Curate ``raw``, write it as a new snapshot of ``table`` and check its row count; return its path."""
    path = write_snapshot(curated_postings(raw), os.path.join(_warehouse(spark, warehouse_dir), table))
    stored = spark.read.parquet(path)
    written = stored.count()
    # Both counts read only job_id (a pruned scan) and aggregate map-side.
    counts = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("job_id").alias("ids")).first()
    if written != counts["ids"]:
        raise RuntimeError(f"curated snapshot {path} holds {written} rows for {counts['ids']} distinct job_ids")
    log.warning("%s: %d raw rows, %d repeated job_id rows dropped, %d written to %s", table, counts["rows"], counts["rows"] - written, written, path)
    return path


def _store_curated(spark: SparkSession, raw: DataFrame, table: str, files: str, warehouse_dir: str | None) -> DataFrame:
    """Point ``table`` at a new snapshot of curated ``raw`` once that is complete; return its rows."""
    path = curated_snapshot(spark, raw, table, warehouse_dir)
    point_table(spark, table, path, files)
    return spark.read.parquet(path).select(*CURATED_COLUMNS)


def curate_postings(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Curate job_ads into the ``job_postings`` table and return the stored rows.

    Reads job_ads with its explicit schema, keeps the first row per job_id,
    derives flags and lengths, conforms strings, writes a new snapshot, checks
    that it holds one row per distinct job_id, then points the table at it. The
    number of repeated job_id rows dropped is logged.
    """
    tables = Tables(spark, tables_dir)
    return _store_curated(spark, tables.job_ads, CURATED_TABLE, source_files(spark, tables.path("job_ads")), warehouse_dir)


def exported_postings(spark: SparkSession, path: str) -> DataFrame:
    """Raw postings of a CSV export that have a ``job_id``."""
    return read_postings_csv(spark, path).where("job_id IS NOT NULL")


def import_postings_csv(spark: SparkSession, path: str, warehouse_dir: str | None = None) -> DataFrame:
    """Curate a CSV export of raw postings into the ``imported_postings`` table, in place of an earlier import; return its rows.

    Repeated jobs keep their first row, by ``line_no`` or else by the order of the file.
    """
    return _store_curated(spark, exported_postings(spark, path), IMPORTED_TABLE, source_files(spark, path), warehouse_dir).drop("inserted_at")


def prepare_dashboard_data(postings: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """First row per job of exported postings (see ``read_csv_columns``), with the columns they lack derived.

    Columns they have keep their values, except ``country``, which always follows from the location.
    """
    first = first_per_key(postings).drop("line_no", "country")
    kinds = {field.name: field.dataType for field in JOB_ADS_SCHEMA if field.name not in first.columns}
    lacking = {name: F.lit(None).cast(kinds[name]) for name in kinds if isinstance(kinds[name], StringType) or name == "fraudulent"}
    whole = backfill_features(first.withColumns(lacking))
    return resolve_country(whole, geo_codes).withColumn("country", F.col("country_name")).select(*[name for name in CURATED_COLUMNS if name != "inserted_at"])


# CSV options that keep text intact: quotes escaped by doubling, white space and
# line breaks kept, NULL written as nothing and '' as a quoted empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# On read, an unquoted empty field is NULL and a quoted one is ''. The reader
# compares every value with nullValue after that, so it is set to a character
# that does not occur in text (NUL) to keep '' from turning into NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_postings_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write curated postings (no ``inserted_at``) as one CSV folder with a header; return it read back.

    An earlier export in the same folder is replaced (see ``replace_folder``).
    """
    curated = scan_postings(spark, tables_dir, None).drop("inserted_at")
    target = folder or os.path.join(shared_dir(spark), "exports", "postings_csv")
    replace_folder(curated, target, "csv", **CSV_WRITE_OPTIONS)
    return read_postings_export(spark, target, curated.schema)


def read_postings_export(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The CSV export in ``folder`` read with ``schema``."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)


def create_views(spark: SparkSession, table: str) -> None:
    """Create or replace the report views over a curated ``table``."""
    for name, body in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {body.format(postings=table)}")


def publish_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or replace the six report views in the catalog; return ``view_name, row_count`` as they then read.

    The views select from the stored curated table, which is curated first if it is missing or out of date, so they
    serve every session of the catalog and follow the table. They take bound parameters like any SQL, e.g.
    ``spark.sql("SELECT * FROM vw_industry_risk WHERE total_jobs >= :n", args={"n": 50})``.
    """
    if not is_current(spark, tables_dir, CURATED_TABLE):
        curate_postings(spark, tables_dir)
    create_views(spark, CURATED_TABLE)
    counts = [spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count")) for name in REPORT_VIEWS]
    return reduce(DataFrame.unionByName, counts)


def validate_requests(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Check every distinct request; append rejected ones with their errors to the quarantine table."""
    checked = rules.validate_requests(Tables(spark, tables_dir).check_requests).select(
        "request_id", "is_valid", "errors", "title_chars", "descr_chars", "received_at", "submitted_at"
    )
    checked = rules.distinct_requests(checked)
    target = quarantine_dir or os.path.join(shared_dir(spark), "quarantine", "check_requests")
    append_run(checked.where(~F.col("is_valid")), target)
    return checked.select("request_id", "is_valid", "errors", "title_chars", "descr_chars")
