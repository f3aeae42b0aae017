"""Scores, explanations, vocabulary and profiles against plain Python over the same postings."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from jobsift.operators import  profiling, rules, scoring, text_features
from jobsift.plans import reports, scoring as jobs, training
from jobsift.sources.postings import load_curated
from jobsift.sources.tables import Tables
from tests.conftest import data_dir

FOLDER = "sf0.001"


def terms_of(text: str) -> list[str]:
    """Words of two letters or more and adjacent pairs of them."""
    words = [word for word in text.split() if len(word) > 1]
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


class PlainModel:
    """The linear model applied posting by posting."""

    def __init__(self, spark):
        model = Tables(spark, data_dir(FOLDER)).model_terms.toPandas()
        self.terms = {r.feature: (r.idf, r.coefficient) for r in model[model.kind == "term"].itertuples()}
        self.numerics = dict(model[model.kind == "numeric"][["feature", "coefficient"]].itertuples(index=False))
        self.intercept = float(model[model.kind == "intercept"].coefficient.sum())
        self.rows = text_features.with_text(load_curated(spark, data_dir(FOLDER))).toPandas().set_index("job_id")
        self.weights = {job_id: self.weigh(text) for job_id, text in self.rows.text.items()}

    def weigh(self, text: str) -> dict[str, float]:
        counts = Counter(term for term in terms_of(text) if term in self.terms)
        raw = {term: (math.log(n) + 1) * self.terms[term][0] for term, n in counts.items()}
        norm = math.sqrt(sum(value * value for value in raw.values()))
        return {term: value / norm for term, value in raw.items()}

    def probability(self, job_id: int) -> float:
        row = self.rows.loc[job_id]
        margin = self.intercept + sum(c * float(row[name]) for name, c in self.numerics.items())
        margin += sum(self.terms[term][1] * w for term, w in self.weights[job_id].items())
        return 1 / (1 + math.exp(-margin))


@pytest.fixture(scope="module")
def plain(spark):
    return PlainModel(spark)


def test_batch_scores(spark, plain):
    got = {r["job_id"]: r for r in jobs.score_postings_batch(spark, data_dir(FOLDER)).collect()}
    assert set(got) == set(plain.rows.index)
    for job_id, row in got.items():
        expected = plain.probability(job_id)
        assert row["probability"] == pytest.approx(expected, abs=1e-9)
        assert row["is_fraud"] == (expected >= 0.35)


def test_top_scores_with_flags_and_keywords(spark, plain):
    got = jobs.top_scored_postings(spark, data_dir(FOLDER)).collect()
    expected = sorted(plain.rows.index, key=lambda job_id: (-round(plain.probability(job_id), 12), job_id))[:25]
    assert [r["job_id"] for r in got] == expected and [r["rank"] for r in got] == list(range(1, 26))
    flags = {r["job_id"]: r["triggered"] for r in rules.red_flags(load_curated(spark, data_dir(FOLDER))).collect()}
    for row in got:
        parts = {term: plain.terms[term][1] * w for term, w in plain.weights[row["job_id"]].items()}
        best = sorted((-value, term) for term, value in parts.items() if value > 0)[:8]
        assert row["keywords"] == [term for _, term in best]
        assert row["title"] == plain.rows.title[row["job_id"]] and row["triggered"] == flags[row["job_id"]]


def test_crosstab_and_industry_rates_count_each_posting_once(spark, plain):
    flagged = {job_id: plain.probability(job_id) >= 0.35 for job_id in plain.rows.index}
    cells = jobs.model_vs_rules_crosstab(spark, data_dir(FOLDER)).collect()
    assert sum(r["postings"] for r in cells) == len(flagged)
    assert sum(r["fraud_jobs"] for r in cells) == int(plain.rows.fraudulent.sum())
    assert sum(r["postings"] for r in cells if r["risk_level"] == scoring.VERDICT_HIGH) == sum(flagged.values())
    by_industry = jobs.flagged_rate_by_industry(spark, data_dir(FOLDER), min_rows=1).collect()
    assert sum(r["total_jobs"] for r in by_industry) == len(flagged)
    assert sum(r["flagged"] for r in by_industry) == sum(flagged.values())


def test_vocabulary(spark, plain):
    texts = [text for text in plain.rows.text if len(text) > 10]
    counts = [Counter(terms_of(text)) for text in texts]
    total, df = sum(counts, Counter()), Counter(term for c in counts for term in c)
    kept = [term for term in total if 2 <= df[term] <= 0.95 * len(texts)]
    expected = sorted(sorted(kept, key=lambda term: (-total[term], term))[:5000])
    got = jobs.fit_vocabulary(spark, data_dir(FOLDER)).orderBy("index").collect()
    assert [r["term"] for r in got] == expected
    for row in got:
        term = row["term"]
        assert (row["df"], row["total"]) == (df[term], total[term])
        assert row["idf"] == pytest.approx(math.log((1 + len(texts)) / (1 + df[term])) + 1)


def test_column_profile_matches_pandas(spark, plain):
    got = {r["column_name"]: r for r in reports.describe_columns(spark, data_dir(FOLDER)).collect()}
    assert set(got) == {*profiling.DESCRIBE_NUMERIC, *profiling.DESCRIBE_CATEGORIES}
    for name in set(profiling.DESCRIBE_NUMERIC) & set(plain.rows.columns):
        expected = pd.to_numeric(plain.rows[name]).astype(float).describe()
        assert [got[name][c] for c in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")] == pytest.approx(list(expected))
    raw = Tables(spark, data_dir(FOLDER)).job_ads.toPandas().sort_values("line_no").drop_duplicates("job_id")
    for name in profiling.DESCRIBE_CATEGORIES:
        values = Counter(raw[name].dropna())
        top, freq = min(values.items(), key=lambda item: (-item[1], item[0]))
        assert tuple(got[name])[-3:] == (len(values), top, freq)


def test_naive_bayes_parameters(spark, plain):
    got = {(r["fraudulent"], r["feature"]): r["log_prob"] for r in training.train_naive_bayes(spark, data_dir(FOLDER)).collect()}
    rows = plain.rows[plain.rows.text.str.len() > 10]
    for label in (0, 1):
        chosen = rows[rows.fraudulent == label]
        assert got[label, "(prior)"] == pytest.approx(math.log(len(chosen) / len(rows)))
        sums = dict.fromkeys([*plain.terms, *plain.numerics], 0.1)
        for job_id in chosen.index:
            for term, weight in plain.weights[job_id].items():
                sums[term] += weight
        for name in plain.numerics:
            sums[name] += float(chosen[name].sum())
        whole = sum(sums.values())
        for name, value in sums.items():
            assert got[label, name] == pytest.approx(math.log(value / whole), abs=1e-9)
