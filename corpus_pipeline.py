"""Prepares a text corpus for training a language model, stage by stage.

Each stage takes the documents its predecessor kept and is written as Parquet before the next one starts, so a failed run
can be taken up again in the same working folder. All stages but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.common import read_corpus, stored, stored_once, text_key
from jobsift.llm.line_dedup import deduplicate_lines
from jobsift.llm.packing import pack_documents
from jobsift.llm.personal_data import redact
from jobsift.llm.quality_rules import quality_rules
from jobsift.llm.simhash_index import near_duplicates


def _only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``keys`` (column ``key``)."""
    rows = docs.select(F.struct("*").alias("row"), text_key("doc_id", "text").alias("key"))
    return rows.join(keys, "key", "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    keyed = docs.select(text_key("doc_id", "text").alias("key"), "text", "lang")
    kept = quality_rules(keyed, "key", "text", "lang").where("kept").select(F.col("id").alias("key"))
    return _only(docs, kept).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document has."""
    return deduplicate_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, once."""
    keyed = docs.select(text_key("doc_id", "text").alias("key"), "text")
    firsts = near_duplicates(keyed, "key", "text").where("id = component").select(F.col("id").alias("key"))
    copies = Window.partitionBy("key").orderBy("key")
    return _only(docs, firsts).withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all tokenised documents in training sequences."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the packed pieces.

    With ``work_dir``, a shared folder of this one corpus, a later run goes on after the last stage that was finished there.
    """
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        folder = name.replace(" ", "-")
        docs = stored_once(spark, lambda: stage(spark, docs, tables_dir), os.path.join(work_dir, folder)) if work_dir else stored(stage(spark, docs, tables_dir), folder)
    return STAGES[-1][1](spark, docs, tables_dir)
