"""Trained classifiers, cross-validation and threshold curves: results against plain Python, and laws between jobs."""

from __future__ import annotations

from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F
from jobsift.plans import scoring, training
from tests.conftest import data_dir

FOLDER = "sf0.001"


def area(scores: list[tuple[float, int]]) -> float:
    """Share of pairs of a fraudulent and a legitimate posting that are ranked right; ties count one half."""
    fraud, fair = ([score for score, label in scores if label == kind] for kind in (1, 0))
    return fmean((a > b) + (a == b) / 2 for a in fraud for b in fair)


def test_comparison_agrees_with_the_model_card(spark):
    folder = data_dir(FOLDER)
    rows = {r["model"]: r for r in training.compare_trained_models(spark, folder).collect()}
    card = training.fit_fraud_model(spark, folder, with_cv=False)[0].first()
    assert set(rows) == {training.LOGISTIC, training.NAIVE_BAYES, training.RANDOM_FOREST}
    assert len({(r["tp"] + r["fn"], r["fp"] + r["tn"]) for r in rows.values()}) == 1
    for r in rows.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == card["test_samples"]
        assert r["chosen"] == (r["model"] == training.LOGISTIC)
        assert r["accuracy"] == round((r["tp"] + r["tn"]) / card["test_samples"], 4)
    for name in ("accuracy", "precision", "recall", "f1_score", "auc_roc"):
        assert rows[training.LOGISTIC][name] == round(card[name], 4)


def test_forest_scores_and_keywords(spark):
    folder = data_dir("sf0.01")
    scores = training.train_random_forest(spark, folder).collect()
    expected = {r["job_id"]: r["fraudulent"] for r in training.stratified_split(spark, folder).where("split = 'test'").collect()}
    assert {r["job_id"]: r["fraudulent"] for r in scores} == expected
    assert all(0 <= r["probability"] <= 1 for r in scores)
    assert area([(r["probability"], r["fraudulent"]) for r in scores]) > 0.75
    ranked = training.forest_importance(spark, folder).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 13))
    assert sorted(ranked, key=lambda r: (-r["importance"], r["feature"])) == ranked and 0 < sum(r["importance"] for r in ranked) <= 1
    weights = {(r["job_id"], r["term"]): r["weight"] for r in scoring.tfidf_weights(spark, folder).collect()}
    found = {}
    for r in training.forest_posting_keywords(spark, folder).orderBy("job_id", "rank").collect():
        assert abs(r["contribution"] - 1000 * r["importance"] * weights[r["job_id"], r["keyword"]]) < 1e-4
        found.setdefault(r["job_id"], []).append(r)
    importances = {r["keyword"]: r["importance"] for rows in found.values() for r in rows}
    assert all(importances.get(r["feature"], r["importance"]) == pytest.approx(r["importance"]) for r in ranked)
    for rows in found.values():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 8
        assert all(a["contribution"] >= b["contribution"] for a, b in zip(rows, rows[1:]))


def test_cross_validation_scores_each_training_posting_once(spark):
    folder = data_dir(FOLDER)
    table = training.cross_validate_models(spark, folder, folds=3).collect()
    assert len(table) == 9 and {r["fold"] for r in table} == {0, 1, 2}
    for model in {r["model"] for r in table}:
        own = [r for r in table if r["model"] == model]
        f1 = [r["f1"] for r in own]
        assert all(abs(r["mean_f1"] - fmean(f1)) < 1e-12 and abs(r["std_f1"] - pstdev(f1)) < 1e-12 for r in own)


def test_every_posting_is_scored_by_a_model_that_never_saw_it(spark):
    folder = data_dir(FOLDER)
    rows = training.tokenised_postings(spark, folder)
    found = training.validation_predictions(spark, folder, folds=3).collect()
    assert {r["job_id"]: r["fraudulent"] for r in found} == {r["job_id"]: r["fraudulent"] for r in rows.collect()}
    for label in (0, 1):
        sizes = [sum(r["fold"] == fold and r["fraudulent"] == label for r in found) for fold in range(3)]
        assert max(sizes) - min(sizes) <= 1
    # With the labels of one fold turned round, that fold's scores stay the same.
    fold = spark.createDataFrame([(r["job_id"], r["fold"]) for r in found], "job_id long, fold int")
    turned = rows.drop("fold", "split").join(fold, "job_id").withColumn("fraudulent", F.when(F.col("fold") == 1, 1 - F.col("fraudulent")).otherwise(F.col("fraudulent")))
    again = training.cross_fitted_scores(turned, list(training.NUMERIC_FEATURES), "turned", (training.LOGISTIC,)).where("fold = 1").collect()
    before = {r["job_id"]: r["probability"] for r in found if r["fold"] == 1}
    assert len(again) == len(before) and all(abs(before[r["job_id"]] - r["probability"]) < 1e-3 for r in again)
