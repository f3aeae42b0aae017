"""Streaming jobs: score postings and checker requests as they arrive, count verdicts per day.

Each micro-batch runs the same batch functions as the table jobs through
``foreachBatch``. Writes are keyed by the batch id, so a batch replayed after a
restart rewrites exactly its own output: together with the checkpointed source
offsets, every row lands once.

The streams' own state, partitioned by id, drops what was seen before. Redelivered
requests are identical, so any one counts; of the rows of a posting, which differ,
the first does. The state lies in RocksDB, on disk, as it grows with the number of ids.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from jobsift.functions.numeric import ratio_half_up
from jobsift.operators import evaluation, rules, scoring
from jobsift.operators.curate import conform, derive_features
from jobsift.sources.tables import CHECK_REQUESTS_SCHEMA, JOB_ADS_SCHEMA, Tables
from jobsift.sources.writers import new_run_id, shared_dir

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("job_id", "probability", "is_fraud", "risk_level", "red_flag_count")
BATCH_COLUMN = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet stream over a folder, or over one file (its folder filtered to that name)."""
    jpath, fs = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``batch_id=<id>`` under ``out_dir``; a replay rewrites only that folder."""
    path = os.path.join(out_dir, f"{BATCH_COLUMN}={batch_id}")
    spark = df.sparkSession
    jpath, fs = _fs(spark, os.path.join(path, "_SUCCESS"))
    if fs.exists(jpath):
        return
    df.write.mode("overwrite").parquet(path)


def run_available(stream: DataFrame, handler, checkpoint_dir: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    # A query keeps the store it was started with; the session's own setting comes back at once.
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


# ---------------------------------------------------------------- postings

def first_rows(postings: DataFrame) -> DataFrame:
    """The first row of each job in the stream, by ``line_no``; the state keeps one mark per job that was seen."""

    def first(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            best = reduce(lambda a, b: a if a["line_no"].iloc[0] <= b["line_no"].iloc[0] else b, (c.nsmallest(1, "line_no") for c in chunks))
            state.update((True,))
            yield best

    return postings.groupBy("job_id").applyInPandasWithState(first, postings.schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def scores_handler(out_dir: str):
    """foreachBatch handler: scores of jobs not seen before, written by batch id."""
    return lambda batch, batch_id: write_batch(batch.select(*SCORE_COLUMNS), out_dir, batch_id)


def score_postings_stream_job(
    spark: SparkSession, job_ads_path: str, model_terms: DataFrame, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Score raw postings read as a stream; restartable from ``checkpoint_dir``. Returns all scores so far.

    Rows are scored before the first of each job is picked, so that no text reaches the state.
    """
    curated = conform(derive_features(read_stream(spark, job_ads_path, JOB_ADS_SCHEMA, files_per_batch)), ("line_no",))
    stream = first_rows(scoring.score_postings(curated, model_terms, keep=("line_no",)))
    run_available(stream, scores_handler(out_dir), checkpoint_dir, "score_postings_stream")
    return spark.read.parquet(out_dir).select(*SCORE_COLUMNS)


# ---------------------------------------------------------------- checker requests

REQUEST_SCORE_COLUMNS = ("request_id", "submitted_at", "probability", "is_fraud", "risk_level", "red_flag_count")
REPORT_COLUMNS = ("request_id", "probability", "is_fraud", "risk_level", "red_flag_count", "reason", "triggered", "clear", "keywords")
REPORT_KEYWORDS = 8


def utc_date(ts) -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_tallies(scored: DataFrame) -> DataFrame:
    """Requests, flagged requests and summed probability per submission date and verdict; tallies of batches add up."""
    return scored.groupBy(utc_date(F.col("submitted_at")).alias("submit_date"), "risk_level").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("is_fraud").alias("flagged"), F.sum("probability").alias("probability")
    )


def explained(valid: DataFrame, model_terms: DataFrame) -> DataFrame:
    """Scores of valid requests with the verdict's reason, red flags and the keywords that push most toward fraud."""
    scored = scoring.with_verdict(scoring.with_scores(valid, model_terms, REPORT_KEYWORDS))
    return scored.withColumn("keywords", F.coalesce("keywords", F.array().cast("array<string>")))


def requests_handler(
    model_terms: DataFrame, out_dir: str, quarantine_dir: str, daily_dir: str | None = None, columns: tuple[str, ...] = REQUEST_SCORE_COLUMNS
):
    """foreachBatch handler for requests that are not repeated: invalid ones quarantined, valid ones scored.

    ``columns`` are those written of the scored requests; full reports take one pass, as plain scores do.
    With ``daily_dir``, each batch also leaves its daily tallies there. The batch is kept while it is written, so that
    the stream's state is worked through once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        # Features carry the request's own id as job_id; the posting that it checks again keeps another name.
        checked = rules.validate_requests(batch.withColumn("checked_job_id", F.col("job_id")))
        invalid = checked.where(~F.col("is_valid")).select(
            "request_id", "received_at", "submitted_at", "errors", "title_chars", "descr_chars"
        )
        write_batch(invalid, quarantine_dir, batch_id)
        valid = scoring.request_features(checked.where(F.col("is_valid")))
        scored = explained(valid, model_terms) if "reason" in columns else scoring.with_scores(valid, model_terms)
        write_batch(scored.select(*columns), out_dir, batch_id)
        if daily_dir:
            written = batch.sparkSession.read.parquet(os.path.join(out_dir, f"{BATCH_COLUMN}={batch_id}"))
            write_batch(daily_tallies(written), daily_dir, batch_id)
        batch.unpersist()

    return handle


def score_requests_stream_job(
    spark: SparkSession,
    requests_path: str,
    model_terms: DataFrame,
    out_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    daily_dir: str | None = None,
    columns: tuple[str, ...] = REQUEST_SCORE_COLUMNS,
) -> DataFrame:
    stream = read_stream(spark, requests_path, CHECK_REQUESTS_SCHEMA, files_per_batch).dropDuplicates(["request_id"])
    run_available(stream, requests_handler(model_terms, out_dir, quarantine_dir, daily_dir, columns), checkpoint_dir, "score_requests_stream")
    return spark.read.parquet(out_dir).select(*columns)


# ---------------------------------------------------------------- daily reports

def verdict_counts(tallies: DataFrame) -> DataFrame:
    """Requests per submission date and verdict, over the tallies of all batches."""
    return tallies.groupBy("submit_date", "risk_level").agg(F.sum("requests").alias("requests")).orderBy("submit_date", "risk_level")


def drift(tallies: DataFrame) -> DataFrame:
    """Mean probability and flag rate per submission date, over the tallies of all batches."""
    days = tallies.groupBy("submit_date").agg(*[F.sum(name).alias(name) for name in ("requests", "probability", "flagged")])
    return days.select(
        "submit_date",
        "requests",
        (F.col("probability") / F.col("requests")).alias("mean_probability"),
        "flagged",
        ratio_half_up("flagged", "requests", 2).alias("flag_rate_pct"),
    ).orderBy("submit_date")


# ---------------------------------------------------------------- entry points over a tables folder

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = os.path.join(shared_dir(spark), "streams", name, f"run={new_run_id()}")
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def score_postings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream job_ads through curation and scoring with the model table; a fresh run each call."""
    t = Tables(spark, tables_dir)
    out, ckpt = _stream_dirs(spark, "score_postings")
    return score_postings_stream_job(spark, t.path("job_ads"), t.model_terms, out, ckpt)


def score_requests_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out, ckpt = _stream_dirs(spark, "score_requests")
    return score_requests_stream_job(spark, t.path("check_requests"), t.model_terms, out, out + "_quarantine", ckpt)


def checker_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full fraud report of every valid request: verdict, reason, red flags and fraud keywords."""
    t = Tables(spark, tables_dir)
    out, ckpt = _stream_dirs(spark, "checker_reports")
    return score_requests_stream_job(
        spark, t.path("check_requests"), t.model_terms, out, out + "_quarantine", ckpt, columns=REPORT_COLUMNS
    )


def recheck_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well verdicts on re-checked postings agree with their labels, by month of submission (UTC)."""
    t = Tables(spark, tables_dir)
    out, ckpt = _stream_dirs(spark, "score_requests")
    columns = ("request_id", "checked_job_id", "submitted_at", "is_fraud")
    scored = score_requests_stream_job(spark, t.path("check_requests"), t.model_terms, out, out + "_quarantine", ckpt, columns=columns)
    month = F.trunc(utc_date(F.col("submitted_at")), "month")
    labelled = evaluation.labelled_scores(scored.select(F.col("checked_job_id").alias("job_id"), "is_fraud", month.alias("month")), t.job_ads)
    return evaluation.metrics_of_flags(labelled, "is_fraud", "month")


def _stream_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out, ckpt = _stream_dirs(spark, "score_requests")
    score_requests_stream_job(
        spark, t.path("check_requests"), t.model_terms, out, out + "_quarantine", ckpt, daily_dir=out + "_daily"
    )
    return spark.read.parquet(out + "_daily")


def verdict_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of verdicts over the request stream, late arrivals included."""
    return verdict_counts(_stream_tallies(spark, tables_dir))


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean probability and flag rate over the request stream."""
    return drift(_stream_tallies(spark, tables_dir))
