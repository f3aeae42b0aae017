"""Sampling, oversampling, model fitting and attribution laws, checked against brute force on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from jobsift.operators import text_features
from jobsift.plans import training
from jobsift.sources.postings import load_curated
from jobsift.sources.tables import Tables
from tests.conftest import data_dir


def _long_rows(spark, folder):
    t = Tables(spark, folder)
    rows = text_features.training_rows(load_curated(spark, folder))
    vocab = text_features.model_vocabulary(t.model_terms).select("term", "idf")
    return rows, text_features.feature_rows(rows, vocab, training.model_features(t.model_terms))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_logistic_matches_dense_solution(spark, size):
    folder = data_dir(size)
    got = {r["feature"]: r["coefficient"] for r in training.train_logistic(spark, folder).collect()}
    rows, long_rows = _long_rows(spark, folder)
    names = [f for f in got if f != "(intercept)"]
    index = {f: i for i, f in enumerate(names)}
    pdf = long_rows.toPandas()
    ids = sorted(pdf["job_id"].unique())
    rpos = {j: i for i, j in enumerate(ids)}
    x = np.zeros((len(ids), len(names) + 1))
    x[:, -1] = 1.0
    y = np.zeros(len(ids))
    for job_id, feature, value, label in pdf[["job_id", "feature", "value", "fraudulent"]].itertuples(index=False):
        x[rpos[job_id], index[feature]] = value
        y[rpos[job_id]] = label
    s = 2 * y - 1
    w = np.zeros(x.shape[1])
    reg = np.ones(x.shape[1])
    reg[-1] = 0.0
    for _ in range(100):
        m = s * (x @ w)
        p = 1 / (1 + np.exp(m))
        grad = reg * w - x.T @ (s * p)
        hess = np.diag(reg) + (x.T * (p * (1 - p))) @ x
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    expected = dict(zip(names + ["(intercept)"], w))
    for f, v in expected.items():
        assert abs(got[f] - v) <= max(1e-4, 1e-3 * abs(v)), f
