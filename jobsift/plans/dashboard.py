"""Rebuilds all tables behind the fraud dashboard from one CSV export, so that every reader sees the same postings."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import reports
from jobsift.operators.geo import resolve_country
from jobsift.plans.curation import create_views, curated_snapshot, exported_postings, point_table
from jobsift.sources.postings import source_files
from jobsift.sources.writers import shared_dir, write_snapshot

DASHBOARD_TABLE = "dashboard_postings"

# Each report with its columns for the group, the postings, the fraudulent ones and their rate.
REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], tuple[str | None, str, str, str]]] = {
    "fraud_overview": (reports.fraud_overview, (None, "total_jobs", "total_fraud_jobs", "fraud_rate_pct")),
    "rate_by_industry": (reports.rate_by_industry, ("industry", "total_jobs", "fraud_jobs", "fraud_rate_pct")),
    "rate_by_employment_type": (reports.rate_by_employment_type, ("employment_type", "total_jobs", "fraud_jobs", "fraud_rate_pct")),
    "rate_by_country": (reports.rate_by_country, ("country", "total_jobs", "fraud_jobs", "fraud_rate_pct")),
    "top_countries_by_volume": (reports.top_countries_by_volume, ("country", "total", "fraud", "fraud_rate")),
    "rate_by_salary": (reports.rate_by_salary, ("salary_status", "total_jobs", "fraud_jobs", "fraud_rate_pct")),
    "rate_by_company_profile": (reports.rate_by_company_profile, ("company_profile_status", "total_jobs", "fraud_jobs", "fraud_rate_pct")),
    "rate_by_urgency": (reports.rate_by_urgency, ("urgency_word_status", "total_jobs", "fraud_jobs", "fraud_rate_pct")),
    "rate_by_remote": (reports.rate_by_remote, ("remote_status", "total_jobs", "fraud_jobs", "fraud_rate_pct")),
    "rate_by_completeness": (reports.rate_by_completeness, ("profile_completeness", "total_jobs", "fraud_count", "fraud_rate_pct")),
    "risk_matrix": (reports.risk_matrix, ("risk_category", "total_jobs", "actual_fraud", "fraud_rate_pct")),
}
# Reports by the country that a location resolves to, not by its last part.
BY_RESOLVED_COUNTRY = {"top_countries_by_volume"}


def refresh_dashboard(spark: SparkSession, csv_path: str, geo_codes: DataFrame, warehouse_dir: str | None = None) -> DataFrame:
    """Curate a CSV export, compute every report from it, then switch the dashboard's tables and views to the new rows.

    Postings go to ``dashboard_postings`` and each report to ``dashboard_<report>``. All of them are written and the
    postings counted before the first table is switched, so a failed run leaves what readers see as it was.
    Returns ``report, group_value, total_jobs, fraud_jobs, fraud_rate_pct``, one row per row of each report.
    """
    warehouse = warehouse_dir or os.path.join(shared_dir(spark), "warehouse")
    files = source_files(spark, csv_path)
    paths = {DASHBOARD_TABLE: curated_snapshot(spark, exported_postings(spark, csv_path), DASHBOARD_TABLE, warehouse)}
    postings = spark.read.parquet(paths[DASHBOARD_TABLE])
    resolved = resolve_country(postings.select("location", "fraudulent"), geo_codes).withColumnRenamed("country_name", "country")
    for name, (report, _) in REPORTS.items():
        rows = report(resolved if name in BY_RESOLVED_COUNTRY else postings)
        paths[f"dashboard_{name}"] = write_snapshot(rows, os.path.join(warehouse, f"dashboard_{name}"))
    for table, path in paths.items():
        point_table(spark, table, path, files)
    create_views(spark, DASHBOARD_TABLE)

    def rates(name: str, group: str | None, total: str, fraud: str, rate: str) -> DataFrame:
        value = F.col(group).cast("string") if group else F.lit("all")
        columns = [value.alias("group_value"), F.col(total).alias("total_jobs"), F.col(fraud).cast("long").alias("fraud_jobs"), F.col(rate).alias("fraud_rate_pct")]
        return spark.read.parquet(paths[f"dashboard_{name}"]).select(F.lit(name).alias("report"), *columns)

    return reduce(DataFrame.unionByName, [rates(name, *columns) for name, (_, columns) in REPORTS.items()])
