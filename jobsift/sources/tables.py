"""Explicit schemas and readers for the input tables.

Every reader takes the path of a Parquet table (file or folder) and applies a
fixed schema, so a large scan never pays for schema inference and a column that
drifts in type fails at read time instead of deep inside a report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JOB_ADS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary_range", T.StringType()),
        T.StructField("company_profile", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("requirements", T.StringType()),
        T.StructField("benefits", T.StringType()),
        T.StructField("telecommuting", T.IntegerType()),
        T.StructField("has_company_logo", T.IntegerType()),
        T.StructField("has_questions", T.IntegerType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("required_experience", T.StringType()),
        T.StructField("required_education", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField("fraudulent", T.IntegerType(), False),
        T.StructField("line_no", T.LongType(), False),
    ]
)

CHECK_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("submitted_at", T.TimestampType(), False),
        T.StructField("job_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("descr", T.StringType()),
        T.StructField("reqs", T.StringType()),
        T.StructField("has_sal", T.BooleanType(), False),
        T.StructField("has_logo", T.BooleanType(), False),
    ]
)

AD_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("probability", T.DoubleType(), False),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("idf", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType(), False),
    ]
)

GEO_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
    ]
)

SCHEMAS = {
    "job_ads": JOB_ADS_SCHEMA,
    "check_requests": CHECK_REQUESTS_SCHEMA,
    "ad_scores": AD_SCORES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "geo_codes": GEO_CODES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the known tables from ``path`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_job_ads(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "job_ads")


def read_check_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "check_requests")


def read_ad_scores(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "ad_scores")


def read_model_terms(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "model_terms")


def read_geo_codes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "geo_codes")


class Tables:
    """Lazy accessor for the tables stored as ``<name>.parquet`` in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.path(name), name)
        raise AttributeError(name)
