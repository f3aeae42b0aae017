"""Report jobs: each reads the tables in a folder and returns one report DataFrame.

These are the entry points a scheduler or notebook calls with a SparkSession and
the folder that holds the tables (``job_ads.parquet``, ``geo_codes.parquet``...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import geo, profiling, reports, rules
from jobsift.sources.postings import CURATED_TABLE, load_enriched, load_first_rows, scan_postings
from jobsift.sources.tables import Tables


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated postings for reports: the stored table when it was curated from this folder
    (a pruned scan, no dedup shuffle), else derived from job_ads in the same plan."""
    return scan_postings(spark, tables_dir, CURATED_TABLE)


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    curated = _curated(spark, tables_dir).select("job_id", "location", "fraudulent")
    out = geo.resolve_country(curated, Tables(spark, tables_dir).geo_codes)
    return out.withColumnRenamed("country_name", "country")


# ---------------------------------------------------------------- curated reports

def fraud_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fraud_overview(_curated(spark, tables_dir))


def fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fraud_summary(_curated(spark, tables_dir))


def rate_by_employment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_by_employment_type(_curated(spark, tables_dir))


def rate_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_by_industry(_curated(spark, tables_dir))


def industry_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.industry_risk(_curated(spark, tables_dir))


def rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_by_country(_curated(spark, tables_dir))


def rate_by_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_by_salary(_curated(spark, tables_dir))


def rate_by_company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_by_company_profile(_curated(spark, tables_dir))


def rate_by_urgency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_by_urgency(_curated(spark, tables_dir))


def rate_by_remote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_by_remote(_curated(spark, tables_dir))


def rate_by_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_by_completeness(_curated(spark, tables_dir))


def risk_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_matrix(_curated(spark, tables_dir))


def risk_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_category_counts(_curated(spark, tables_dir))


def risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.risk_tiers(_curated(spark, tables_dir))


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.risk_scores(_curated(spark, tables_dir))


def red_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.red_flags(_curated(spark, tables_dir))


def risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_ranking(_curated(spark, tables_dir))


def top_fraud_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_fraud_titles(_curated(spark, tables_dir))


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_queue(_curated(spark, tables_dir))


def top_groups_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_groups_by_rate(_curated(spark, tables_dir))


def industry_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.industry_leaderboard(_curated(spark, tables_dir))


def high_risk_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_risk_sample(_curated(spark, tables_dir))


# ---------------------------------------------------------------- resolved countries

def enrich_dashboard_postings(spark: SparkSession, tables_dir: str, curated_table: str | None = CURATED_TABLE) -> DataFrame:
    """Resolved country per posting, from the stored curated table when it has rows."""
    curated = scan_postings(spark, tables_dir, curated_table)
    return geo.enrich_dashboard_postings(curated, Tables(spark, tables_dir).geo_codes)


def top_countries_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries_by_volume(_resolved(spark, tables_dir))


def fraud_hotspot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fraud_hotspot(_resolved(spark, tables_dir))


# ---------------------------------------------------------------- profiling

def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.class_distribution(load_enriched(spark, tables_dir))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_profile(load_first_rows(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_columns(load_enriched(spark, tables_dir))


def missing_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_by_class(load_enriched(spark, tables_dir))


def completeness_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.completeness_crosstab(load_enriched(spark, tables_dir))


def employment_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.employment_breakdown(load_enriched(spark, tables_dir))


def length_histogram_clipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.length_histogram_clipped(load_enriched(spark, tables_dir))


def length_histogram_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.length_histogram_filtered(load_enriched(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.word_frequencies(load_enriched(spark, tables_dir))


def label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.label_correlation(load_enriched(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.correlation_matrix(load_enriched(spark, tables_dir))


def class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.class_profile(load_enriched(spark, tables_dir))


def feature_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.feature_availability(load_enriched(spark, tables_dir))


def completeness_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.completeness_quartiles(load_enriched(spark, tables_dir))


def rate_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.rate_by_experience(load_enriched(spark, tables_dir))


def rate_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.rate_by_education(load_enriched(spark, tables_dir))


def repost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repost_report(Tables(spark, tables_dir).job_ads)


def salary_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.salary_label_counts(load_enriched(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_length_quantiles(load_enriched(spark, tables_dir))


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_values(load_enriched(spark, tables_dir))


# ---------------------------------------------------------------- checker requests

def link_host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web hosts that postings and checker requests link to, with the fraud rate of those postings."""
    return reports.link_host_report(_curated(spark, tables_dir), Tables(spark, tables_dir).check_requests)


def request_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.distinct_requests(rules.request_completeness(Tables(spark, tables_dir).check_requests))
