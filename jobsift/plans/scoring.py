"""Text-feature, scoring, explanation and evaluation jobs over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.numeric import ratio_half_up
from jobsift.operators import evaluation, explain, geo, reports, rules, scoring, text_features
from jobsift.sources.postings import load_curated
from jobsift.sources.tables import Tables
from jobsift.sources.writers import append_run, shared_dir, write_snapshot


def _model_numeric_features(model_terms: DataFrame) -> list[str]:
    _, numerics = scoring.numeric_coefficients(model_terms)
    return [f for f in text_features.NUMERIC_FEATURES if f in numerics]


# ---------------------------------------------------------------- text features

def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_features.term_counts(load_curated(spark, tables_dir))


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return text_features.tfidf_weights(load_curated(spark, tables_dir), text_features.model_vocabulary(t.model_terms))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_features.fit_vocabulary(text_features.training_rows(load_curated(spark, tables_dir)))


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    training = text_features.training_rows(load_curated(spark, tables_dir))
    vocab = text_features.model_vocabulary(t.model_terms)
    return text_features.feature_rows(training, vocab, _model_numeric_features(t.model_terms))


# ---------------------------------------------------------------- scoring

def score_postings_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every curated posting and append the scores to ``output_dir`` as a new run.

    The default output is ``posting_scores`` under the session's shared folder.
    Returns the rows of this run, read back from the written table.
    """
    t = Tables(spark, tables_dir)
    scores = scoring.score_postings(load_curated(spark, tables_dir), t.model_terms)
    return append_run(scores, output_dir or os.path.join(shared_dir(spark), "posting_scores"))


def posting_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.posting_keywords(load_curated(spark, tables_dir), Tables(spark, tables_dir).model_terms)


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.top_terms(Tables(spark, tables_dir).model_terms)


def export_top_fraud_features(spark: SparkSession, tables_dir: str, folder: str | None = None, k: int = 50) -> DataFrame:
    """Write the model's top fraud terms as a CSV snapshot with a header; return the rows written."""
    top = explain.top_fraud_features(Tables(spark, tables_dir).model_terms, k)
    target = folder or os.path.join(shared_dir(spark), "exports", "top_fraud_features")
    path = write_snapshot(top.coalesce(1), target, fmt="csv", header="true")
    return spark.read.schema(top.schema).option("header", "true").csv(path)


def linear_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.linear_attributions(load_curated(spark, tables_dir), Tables(spark, tables_dir).model_terms)


def attribution_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.attribution_importance(load_curated(spark, tables_dir), Tables(spark, tables_dir).model_terms)


def top_scored_postings(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` highest-probability postings with red flags and keywords.

    All postings are scored once. Titles, flags and keywords are then looked up for the ``k`` chosen ids only.
    """
    t = Tables(spark, tables_dir)
    curated = load_curated(spark, tables_dir)
    scores = scoring.score_postings(curated, t.model_terms).select("job_id", "probability", "risk_level")
    best = scores.orderBy(F.col("probability").desc(), "job_id").limit(k).collect()
    top = spark.createDataFrame(
        [(rank, *row) for rank, row in enumerate(best, 1)], "rank int, job_id long, probability double, risk_level string"
    )
    chosen = curated.where(F.col("job_id").isin([row["job_id"] for row in best]))
    details = chosen.select("job_id", "title").join(rules.red_flags(chosen).select("job_id", "triggered"), "job_id")
    words = explain.posting_keywords(chosen, t.model_terms).groupBy("job_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "keyword"))), lambda s: s["keyword"]).alias("keywords")
    )
    out = top.join(details, "job_id").join(words, "job_id", "left")
    return out.select(
        "rank", "job_id", "title", "probability", "risk_level", "triggered",
        F.coalesce(F.col("keywords"), F.array().cast("array<string>")).alias("keywords"),
    ).orderBy("rank")


def model_vs_rules_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    curated = load_curated(spark, tables_dir).withColumn("risk_category", rules.risk_tier())
    scored = scoring.score_postings(curated, t.model_terms, keep=("fraudulent", "risk_category"))
    out = scored.groupBy("risk_category", "risk_level").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("fraudulent") == 1).alias("fraud_jobs")
    )
    return out.withColumn("fraud_rate_pct", ratio_half_up("fraud_jobs", "postings", 2)).orderBy(
        rules.tier_severity("risk_category"), "risk_level"
    )


def flagged_rate_by_industry(spark: SparkSession, tables_dir: str, min_rows: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    scored = scoring.score_postings(load_curated(spark, tables_dir), t.model_terms, keep=("fraudulent", "industry"))
    out = (
        scored.groupBy(reports.label("industry", "Unknown").alias("industry"))
        .agg(
            F.count(F.lit(1)).alias("total_jobs"),
            F.count_if(F.col("is_fraud")).alias("flagged"),
            F.count_if(F.col("fraudulent") == 1).alias("_fraud"),
            F.avg("probability").alias("mean_probability"),
        )
        .where(F.col("total_jobs") >= min_rows)
    )
    return out.select(
        "industry",
        "total_jobs",
        "flagged",
        ratio_half_up("flagged", "total_jobs", 2).alias("flagged_pct"),
        ratio_half_up("_fraud", "total_jobs", 2).alias("fraud_rate_pct"),
        "mean_probability",
    ).orderBy(F.col("flagged_pct").desc(), "industry")


def bias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For which industries, countries and employment types the model wrongly flags or misses postings most."""
    t = Tables(spark, tables_dir)
    named = {
        "industry": reports.label("industry", "Unknown"),
        "employment_type": reports.label("employment_type", "Not Specified"),
        "country": F.col("country_name"),
    }
    postings = geo.resolve_country(load_curated(spark, tables_dir), t.geo_codes).withColumns(named)
    return evaluation.verdict_errors(scoring.score_postings(postings, t.model_terms, keep=("fraudulent", *named)), tuple(named))


# ---------------------------------------------------------------- evaluation of stored scores

def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return evaluation.labelled_scores(t.ad_scores, t.job_ads)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_labelled(spark, tables_dir))


def metrics_at_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.metrics_at_threshold(_labelled(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_labelled(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_curve(_labelled(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(_labelled(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.compare_models(_labelled(spark, tables_dir))


def choose_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's whole precision-recall curve, with the cut-off that balances both best."""
    return evaluation.threshold_curve(_labelled(spark, tables_dir))


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each model's probabilities can be read as percentages."""
    return evaluation.calibration(_labelled(spark, tables_dir))
