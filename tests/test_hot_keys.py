"""Reports and curves where one key or a narrow range of scores holds most rows, against plain computations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.operators import profiling, text_features
from jobsift.operators.curate import RAW_COLUMNS
from jobsift.sources.postings import load_curated
from jobsift.sources.tables import JOB_ADS_SCHEMA, Tables
from tests.conftest import data_dir


def test_reposts_of_one_dominant_job(spark):
    names = JOB_ADS_SCHEMA.fieldNames()

    def row(job_id, line_no, **values):
        known = {"job_id": job_id, "line_no": line_no, "fraudulent": 0, "title": "Cook", "description": "Cooks"} | values
        return tuple(known.get(name) for name in names)

    rows = [row(1, 0)]
    rows += [row(1, i) for i in range(1, 600)]
    rows += [row(1, i, title="Chef") for i in range(600, 900)]
    # A value that moves to another column is an edit, although the same values are present.
    rows += [row(1, 900, description=None, requirements="Cooks"), row(2, 901), row(3, 902), row(3, 903, benefits="Meals")]
    random.Random(5).shuffle(rows)
    got = {r["job_id"]: r.asDict() for r in profiling.repost_report(spark.createDataFrame(rows, JOB_ADS_SCHEMA)).collect()}
    assert "benefits" in RAW_COLUMNS and set(got) == {1, 3}
    assert got[1] == {
        "job_id": 1, "rows": 901, "exact_copies": 599, "edited": 301,
        "title_changed": 300, "description_changed": 1, "requirements_changed": 1,
    }
    assert got[3]["edited"] == 1 and got[3]["title_changed"] == 0


def test_clipped_lengths_match_numpy(spark):
    rng = np.random.default_rng(4)
    lengths = {0: rng.integers(0, 9000, 500), 1: np.full(20, 700)}
    rows = [(label, int(v)) for label, values in lengths.items() for v in values]
    got = profiling.length_histogram_clipped(spark.createDataFrame(rows, "fraudulent int, desc_length int")).collect()
    for label, values in lengths.items():
        counts, edges = np.histogram(np.clip(values, 0, 5000), bins=40)
        mine = [r for r in got if r["fraudulent"] == label]
        assert [r["rows"] for r in mine] == counts.tolist()
        assert [r["bin_start"] for r in mine] == pytest.approx(edges[:-1].tolist())


def test_approximate_profiles_are_close(spark):
    rows = spark.range(2000).select(
        (F.col("id") % 2).cast("int").alias("fraudulent"),
        *[F.col("id").cast("int").alias(c) for c in profiling.LENGTH_COLUMNS],
        *[(F.col("id") % 100).cast("string").alias(c) for c in profiling.DISTINCT_COLUMNS],
    )
    for r in profiling.approx_length_quantiles(rows).collect():
        assert abs(r["value"] - 2000 * r["p"]) <= 4
    for r in profiling.approx_distinct_values(rows).collect():
        assert abs(r["approx_distinct"] - 50) <= 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_labels_are_those_of_training_rows(spark, folder):
    labels = text_features.training_labels(Tables(spark, data_dir(folder)).job_ads)
    rows = text_features.training_rows(load_curated(spark, data_dir(folder))).select("job_id", "fraudulent")
    assert sorted(labels.collect()) == sorted(rows.collect())


def test_terms_are_never_sent_on_to_be_counted(spark):
    rows = spark.createDataFrame([(1, 0, ["b", "a", "b", "a"]), (2, 1, []), (3, 0, ["a"])], "job_id long, fraudulent int, tokens array<string>")
    counts = text_features.term_counts(rows)
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 2), (1, "a b", 1), (1, "b", 2), (1, "b a", 2), (3, "a", 1)]
    vocabulary = spark.createDataFrame([("a", 1.0), ("b a", 2.0)], "term string, idf double")
    weights = text_features.tfidf_weights(rows, vocabulary, ("fraudulent",))
    tf = 1 + np.log(2)
    expected = [(1, 0, "a", 2, tf / np.hypot(tf, 2 * tf)), (1, 0, "b a", 2, 2 * tf / np.hypot(tf, 2 * tf)), (3, 0, "a", 1, 1.0)]
    for row, (*known, weight) in zip(sorted(map(tuple, weights.collect())), expected, strict=True):
        assert row[:-1] == tuple(known) and row[-1] == pytest.approx(weight)
    for table in (counts, weights):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Aggregate" not in plan and "Sort" not in plan
