"""Scoring postings and checker requests with a linear (logistic) fraud model.

A model is a table of ``feature, kind, idf, coefficient`` rows: one per term, one
per numeric feature and one intercept. Term weights are sublinear TF times IDF,
L2-normalised per posting; numerics enter unscaled. A model is a bounded table and goes to every task, so that each posting
is scored inside its own row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import clean_text, has_text, joined_text, urgency_flag
from jobsift.operators.curate import NUMERIC_FEATURES
from jobsift.operators.rules import RED_FLAGS, red_flag_count
from jobsift.operators.text_features import Weigher, posting_tokens

# Production cut-off: a posting is flagged from this probability on.
FLAG_THRESHOLD = 0.35
# Lower edge of the medium band of the verdict.
MEDIUM_THRESHOLD = 0.20

VERDICT_HIGH = "HIGH RISK – LIKELY FRAUD"
VERDICT_MEDIUM = "MEDIUM RISK"
VERDICT_LOW = "LOW RISK – LIKELY LEGITIMATE"

def numeric_coefficients(model_terms: DataFrame) -> tuple[float, dict[str, float]]:
    """Intercept and the coefficients of the known numeric features, whatever else the model table holds."""
    known = (F.col("kind") == "numeric") & F.col("feature").isin(*NUMERIC_FEATURES)
    name = F.when(F.col("kind") == "numeric", F.col("feature"))
    rows = model_terms.where(known | (F.col("kind") == "intercept")).groupBy(name.alias("name")).agg(F.sum("coefficient").alias("total"))
    found = {r["name"]: r["total"] for r in rows.collect()}
    return found.pop(None, 0.0), found


def term_model(model_terms: DataFrame) -> DataFrame:
    """``term, idf, coefficient`` of the term rows."""
    return model_terms.where(F.col("kind") == "term").select(F.col("feature").alias("term"), "idf", "coefficient")


def text_margin(postings: DataFrame, model_terms: DataFrame, keywords: int = 0) -> Column:
    """``margin``, the sum of coefficient * weight over a posting's model terms, 0 without any, and ``keywords``.

    These are that many terms with the largest positive products, largest first, ties by term; those without IDF lead.
    """
    weigher = Weigher(term_model(model_terms))

    @F.arrow_udf("struct<margin: double, keywords: array<string>>")
    def margins(words: pa.Array) -> pa.Array:
        row, code, _, weight = weigher.weights(words)
        coefficient = weigher.numbers["coefficient"][code]
        push = coefficient * weight
        margin = np.bincount(row, np.nan_to_num(push), len(words))
        row, code, push = (values[coefficient > 0] for values in (row, code, np.nan_to_num(push, nan=np.inf)))
        order = np.lexsort((code, -push, row))  # terms are numbered in their own order
        best = order[np.arange(len(row)) - np.searchsorted(row, row) < keywords]
        starts = pa.array(np.searchsorted(row[best], np.arange(len(words) + 1)).astype(np.int32))
        names = pa.array(weigher.terms, pa.string()).take(pa.array(code[best]))
        return pa.StructArray.from_arrays([pa.array(margin, pa.float64()), pa.ListArray.from_arrays(starts, names)], ["margin", "keywords"])

    return margins(posting_tokens(postings))


def numeric_margin(intercept: float, numerics: dict[str, float]) -> Column:
    total = F.lit(float(intercept))
    for name, coef in numerics.items():
        total = total + F.lit(float(coef)) * F.col(name).cast("double")
    return total


def verdict(probability: Column) -> Column:
    return (
        F.when(probability >= FLAG_THRESHOLD, F.lit(VERDICT_HIGH))
        .when(probability >= MEDIUM_THRESHOLD, F.lit(VERDICT_MEDIUM))
        .otherwise(F.lit(VERDICT_LOW))
    )


def verdict_reason(probability: Column, flag_count: Column) -> Column:
    """One-line explanation of a verdict from its probability and red-flag count.

    A high-risk posting with three or more red flags names the first two; with
    fewer, the text features are what pushed it over the threshold.
    """
    pct = F.format_number(probability * 100, 1)
    first_two = F.array_join(F.slice(F.col("triggered"), 1, 2), ", ")
    return (
        F.when(
            (probability >= FLAG_THRESHOLD) & (flag_count >= 3),
            F.format_string("%s%% fraud probability, above the %d%% threshold; %d of 6 red flags, including %s",
                            pct, F.lit(int(FLAG_THRESHOLD * 100)), flag_count, first_two),
        )
        .when(
            probability >= FLAG_THRESHOLD,
            F.format_string("%s%% fraud probability, above the %d%% threshold with %d red flag(s); the text contributed strongly",
                            pct, F.lit(int(FLAG_THRESHOLD * 100)), flag_count),
        )
        .when(
            probability >= MEDIUM_THRESHOLD,
            F.format_string("%s%% fraud probability, below the %d%% threshold; %d red flag(s); verify the employer",
                            pct, F.lit(int(FLAG_THRESHOLD * 100)), flag_count),
        )
        .otherwise(F.format_string("%s%% fraud probability; %d of 6 red flags", pct, flag_count))
    )


def with_verdict(scored: DataFrame) -> DataFrame:
    """Add the names of ``triggered`` and ``clear`` red flags and the ``reason`` to scored postings (needs curated flag columns)."""
    triggered = F.array_compact(F.array(*[F.when(F.expr(c), F.lit(n)) for n, _, c in RED_FLAGS]))
    clear = F.array_compact(F.array(*[F.when(~F.expr(c), F.lit(ok)) for _, ok, c in RED_FLAGS]))
    out = scored.withColumns({"triggered": triggered, "clear": clear})
    return out.withColumn("reason", verdict_reason(F.col("probability"), F.col("red_flag_count")))


def with_scores(postings: DataFrame, model_terms: DataFrame, keywords: int = 0) -> DataFrame:
    """Add ``margin, probability, is_fraud, risk_level, red_flag_count`` (and ``keywords``) to postings with curated features."""
    intercept, numerics = numeric_coefficients(model_terms)
    texted = postings.withColumn("_text", text_margin(postings, model_terms, keywords))
    found = {"margin": numeric_margin(intercept, numerics) + F.col("_text.margin")} | ({"keywords": F.col("_text.keywords")} if keywords else {})
    return (
        texted.withColumns(found)
        .drop("_text")
        .withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
        .withColumn("is_fraud", F.col("probability") >= FLAG_THRESHOLD)
        .withColumn("risk_level", verdict(F.col("probability")))
        .withColumn("red_flag_count", red_flag_count())
    )


def score_postings(curated: DataFrame, model_terms: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``job_id, probability, is_fraud, risk_level, red_flag_count`` (plus ``keep`` columns) for every posting, in one pass.

    Each posting is scored inside its own row, so nothing but the postings themselves is ever moved.
    """
    intercept, numerics = numeric_coefficients(model_terms)
    per = curated.select(
        "job_id",
        *keep,
        (numeric_margin(intercept, numerics) + text_margin(curated, model_terms)["margin"]).alias("_margin"),
        red_flag_count().alias("red_flag_count"),
    )
    margin = F.col("_margin")
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return per.select(
        "job_id",
        probability.alias("probability"),
        (probability >= FLAG_THRESHOLD).alias("is_fraud"),
        verdict(probability).alias("risk_level"),
        "red_flag_count",
        *keep,
    )


def request_features(requests: DataFrame) -> DataFrame:
    """Model features of checker requests, with ``job_id`` set to ``request_id`` for scoring.

    Text is title, company, description and requirements; urgency is tested on
    all four; benefits, questions and telecommuting are 0, so completeness is at
    most 4.
    """
    fields = ("title", "company", "descr", "reqs")
    out = requests.withColumns(
        {
            "job_id": F.col("request_id"),
            "text": clean_text(joined_text(*fields)),
            "has_salary": F.col("has_sal").cast("int"),
            "has_company_logo": F.col("has_logo").cast("int"),
            "has_company_profile": has_text("company"),
            "has_requirements": has_text("reqs"),
            "has_urgency_words": urgency_flag(*fields),
            "desc_length": F.length(F.coalesce(F.col("descr"), F.lit(""))).cast("int"),
            "has_benefits": F.lit(0),
            "has_questions": F.lit(0),
            "telecommuting": F.lit(0),
        }
    )
    completeness = F.col("has_salary") + F.col("has_company_profile") + F.col("has_requirements") + F.col("has_company_logo")
    return out.withColumn("profile_completeness", completeness.cast("int"))
