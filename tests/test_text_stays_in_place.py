"""Jobs over posting text: postings are worked on where they are read, and only ids or sums are shuffled."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobsift.operators import  text_features
from jobsift.operators.curate import curated_postings
from jobsift.plans import scoring
from jobsift.sources.postings import load_curated
from jobsift.sources.tables import JOB_ADS_SCHEMA, Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """The smallest tables, with job_ads in more files than there are cores."""
    folder, source = str(tmp_path_factory.mktemp("many_files")), Tables(spark, data_dir("sf0.001"))
    source.job_ads.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(os.path.join(folder, "job_ads.parquet"))
    source.model_terms.write.parquet(os.path.join(folder, "model_terms.parquet"))
    return folder


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("job", ["term_counts", "tfidf_weights", "feature_rows", "posting_keywords", "linear_attributions"])
def test_rows_of_a_posting_need_no_shuffle(spark, many_files, job):
    found = getattr(scoring, job)(spark, many_files)
    assert shuffles(found) == 0
    assert found.count() == getattr(scoring, job)(spark, data_dir("sf0.001")).count() > 0


def test_curated_text_needs_no_shuffle(spark, many_files):
    assert shuffles(load_curated(spark, many_files)) == 0


@pytest.fixture
def nothing_small_enough(spark):
    """Spark finds no side of a join small enough for every task, as where very many jobs have several rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


READ_WHERE_THEY_ARE = [
    "flagged_rate_by_industry",
    "score_postings_batch",
    "top_scored_postings",
    "posting_keywords",
    "term_counts",
    "feature_rows",
    "tfidf_weights",
    "attribution_importance",
]


@pytest.mark.parametrize("job", READ_WHERE_THEY_ARE)
def test_many_repeated_jobs_move_no_text(spark, many_files, nothing_small_enough, monkeypatch, job):
    read = []
    monkeypatch.setattr(scoring, "load_curated", lambda *where: read.append(load_curated(*where)) or read[-1])
    getattr(scoring, job)(spark, many_files)
    assert [shuffles(postings) for postings in read] == [0]


def test_first_row_per_job_across_files(spark, tmp_path):
    # Made-up postings: repeats in other files, exact copies, a job without id and rows without line number.
    names = JOB_ADS_SCHEMA.fieldNames()
    lines = [(1, 5, "late"), (1, 2, "first"), (1, 9, "last"), (2, 3, "copy"), (2, 3, "copy"), (3, 4, "only"), (None, 7, "b"), (None, 6, "a"), (4, 1, "x"), (4, None, "y")]
    rows = [tuple({"job_id": job, "line_no": line, "title": title, "fraudulent": 0}.get(name) for name in names) for job, line, title in lines]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in JOB_ADS_SCHEMA)
    table = spark.createDataFrame(rows, schema).repartition(5)
    table.write.parquet(str(tmp_path / "job_ads.parquet"))
    found = {(r["job_id"], r["title"]) for r in load_curated(spark, str(tmp_path)).collect()}
    assert found == {(1, "first"), (2, "copy"), (3, "only"), (None, "a"), (4, "y")}
    assert load_curated(spark, str(tmp_path)).count() == curated_postings(table).count() == 5


def test_term_statistics_by_group(spark):
    rows = [(0, ["red", "cat", "red"]), (0, ["cat"]), (1, ["red", "cat"]), (1, [])]
    words = spark.createDataFrame(rows, "fold int, tokens array<string>").withColumn("job_id", F.monotonically_increasing_id())
    got = {(r["fold"], r["term"]): (r["df"], r["total"]) for r in text_features.term_statistics(words, ("fold",)).collect()}
    df, total = Counter(), Counter({(0, None): 0, (1, None): 0})
    for fold, own in rows:
        terms = Counter(own + [" ".join(pair) for pair in zip(own, own[1:])])
        df.update([(fold, None), *((fold, term) for term in terms)])
        total.update({(fold, term): n for term, n in terms.items()})
    assert got == {key: (df[key], total[key]) for key in df}
