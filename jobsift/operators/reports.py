"""Fraud-rate reports over curated postings: overviews, rates by segment, top-k lists.

Each report is a pruned scan of a few flag columns, a partial (map-side)
aggregate, one shuffle of the partial rows and a final aggregate. Top-k lists
limit before numbering, so no step sends all rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.frames import top_ranked
from jobsift.functions.numeric import mean_half_up, ratio_half_up, round_half_even
from jobsift.functions.text import COMBINED_TEXT_FIELDS, link_hosts
from jobsift.operators.rules import MATRIX_TIER_NAMES, TIER_NAMES, risk_tier, risk_tiers, tier_severity, with_risk_score


def label(c: str, default: str) -> Column:
    """Report label of a category: spaces trimmed, '' replaced by ``default``."""
    return F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit(default))


def _fraud() -> Column:
    return F.sum(F.when(F.col("fraudulent") == 1, 1).otherwise(0))


def rate_report(
    df: DataFrame,
    key: Column,
    key_name: str,
    min_rows: int | None = None,
    fraud_name: str = "fraud_jobs",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Rows, fraudulent rows and fraud rate (half up, 2 places) per key, with a minimum group size."""
    aggs = [F.count(F.lit(1)).alias("total_jobs"), _fraud().alias(fraud_name)]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    out = df.groupBy(key.alias(key_name)).agg(*aggs)
    if min_rows is not None:
        out = out.where(F.col("total_jobs") >= min_rows)
    return out.withColumn("fraud_rate_pct", ratio_half_up(fraud_name, "total_jobs", 2))


def _by_rate(df: DataFrame, key_name: str) -> DataFrame:
    return df.orderBy(F.col("fraud_rate_pct").desc(), F.col("total_jobs").desc(), F.col(key_name).asc())


# ---------------------------------------------------------------- overviews

def fraud_overview(curated: DataFrame) -> DataFrame:
    """Headline counts, fraud rate and mean description length per class."""
    fraud = F.col("fraudulent") == 1
    real = F.col("fraudulent") == 0
    agg = curated.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.sum(F.when(fraud, 1).otherwise(0)).alias("total_fraud_jobs"),
        F.sum(F.when(real, 1).otherwise(0)).alias("total_real_jobs"),
        F.sum(F.when(fraud, F.col("desc_length"))).alias("_fake_len"),
        F.sum(F.when(real, F.col("desc_length"))).alias("_real_len"),
    )
    return agg.select(
        "total_jobs",
        F.col("total_fraud_jobs").cast("long").alias("total_fraud_jobs"),
        F.col("total_real_jobs").cast("long").alias("total_real_jobs"),
        ratio_half_up("total_fraud_jobs", "total_jobs", 2).alias("fraud_rate_pct"),
        mean_half_up("_fake_len", "total_fraud_jobs", 0).alias("avg_fake_desc_len"),
        mean_half_up("_real_len", "total_real_jobs", 0).alias("avg_real_desc_len"),
    )


def fraud_summary(curated: DataFrame) -> DataFrame:
    """The summary view: counts, rate, mean lengths and completeness by class."""
    fraud = F.col("fraudulent") == 1
    real = F.col("fraudulent") == 0
    agg = curated.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.sum(F.when(fraud, 1).otherwise(0)).alias("total_fraud"),
        F.sum(F.when(real, 1).otherwise(0)).alias("total_legit"),
        F.sum(F.when(fraud, F.col("desc_length"))).alias("_fake_len"),
        F.sum(F.when(real, F.col("desc_length"))).alias("_real_len"),
        F.sum(F.when(fraud & (F.col("has_urgency_words") == 1), 1).otherwise(0)).alias("urgency_fraud_count"),
        F.sum(F.when(fraud & (F.col("has_salary") == 0), 1).otherwise(0)).alias("no_salary_fraud_count"),
        F.sum(F.when(fraud, F.col("profile_completeness"))).alias("_fake_cpl"),
        F.sum(F.when(real, F.col("profile_completeness"))).alias("_real_cpl"),
    )
    return agg.select(
        "total_jobs",
        F.col("total_fraud").cast("long").alias("total_fraud"),
        F.col("total_legit").cast("long").alias("total_legit"),
        ratio_half_up("total_fraud", "total_jobs", 2).alias("fraud_rate_pct"),
        mean_half_up("_fake_len", "total_fraud", 0).alias("avg_fake_desc_len"),
        mean_half_up("_real_len", "total_legit", 0).alias("avg_real_desc_len"),
        F.col("urgency_fraud_count").cast("long").alias("urgency_fraud_count"),
        F.col("no_salary_fraud_count").cast("long").alias("no_salary_fraud_count"),
        mean_half_up("_fake_cpl", "total_fraud", 2).alias("avg_fraud_completeness"),
        mean_half_up("_real_cpl", "total_legit", 2).alias("avg_legit_completeness"),
    )


# ---------------------------------------------------------------- rates by segment

def rate_by_employment_type(curated: DataFrame, min_rows: int = 20) -> DataFrame:
    out = rate_report(curated, label("employment_type", "Not Specified"), "employment_type", min_rows)
    return _by_rate(out.select("employment_type", "total_jobs", "fraud_jobs", "fraud_rate_pct"), "employment_type")


def rate_by_industry(curated: DataFrame, min_rows: int = 30) -> DataFrame:
    out = rate_report(curated, label("industry", "Unknown"), "industry", min_rows)
    return _by_rate(out.select("industry", "total_jobs", "fraud_jobs", "fraud_rate_pct"), "industry")


def rate_by_country(curated: DataFrame, min_rows: int = 20) -> DataFrame:
    """Rate per stored country (the last part of the location, not a resolved name)."""
    out = rate_report(curated, label("country", "Unknown"), "country", min_rows)
    return _by_rate(out.select("country", "total_jobs", "fraud_jobs", "fraud_rate_pct"), "country")


def industry_risk(curated: DataFrame, min_rows: int = 30) -> DataFrame:
    """Industry risk view: industry as stored ('' is its own group), rate, urgency share, completeness."""
    out = rate_report(
        curated.where(F.col("industry").isNotNull()),
        F.col("industry"),
        "industry",
        min_rows,
        fraud_name="fraud_count",
        extra={"_urg": F.sum("has_urgency_words"), "_cpl": F.sum("profile_completeness")},
    )
    return _by_rate(
        out.select(
            "industry",
            "total_jobs",
            "fraud_count",
            "fraud_rate_pct",
            ratio_half_up("_urg", "total_jobs", 1).alias("urgency_word_pct"),
            mean_half_up("_cpl", "total_jobs", 2).alias("avg_completeness"),
        ),
        "industry",
    )


def _binary_rate(curated: DataFrame, flag: str, status_name: str, yes: str, no: str, extra=None) -> DataFrame:
    key = F.when(F.col(flag) == 1, F.lit(yes)).otherwise(F.lit(no))
    return rate_report(curated, key, status_name, extra=extra)


def rate_by_salary(curated: DataFrame) -> DataFrame:
    out = _binary_rate(
        curated, "has_salary", "salary_status", "Salary Disclosed", "Salary Not Disclosed",
        extra={"real_jobs": F.sum(F.when(F.col("fraudulent") == 0, 1).otherwise(0))},
    )
    return out.select(
        "salary_status", "total_jobs", F.col("fraud_jobs").cast("long").alias("fraud_jobs"), "fraud_rate_pct",
        F.col("real_jobs").cast("long").alias("real_jobs"),
    ).orderBy(F.col("fraud_rate_pct").desc(), "salary_status")


def rate_by_company_profile(curated: DataFrame) -> DataFrame:
    out = _binary_rate(
        curated, "has_company_profile", "company_profile_status", "Company Profile Available", "Company Profile Missing",
        extra={"_cpl": F.sum("profile_completeness"), "_len": F.sum("desc_length")},
    )
    return out.select(
        "company_profile_status", "total_jobs", F.col("fraud_jobs").cast("long").alias("fraud_jobs"), "fraud_rate_pct",
        mean_half_up("_cpl", "total_jobs", 2).alias("avg_profile_completeness"),
        mean_half_up("_len", "total_jobs", 0).alias("avg_description_length"),
    ).orderBy(F.col("fraud_rate_pct").desc(), "company_profile_status")


def rate_by_urgency(curated: DataFrame) -> DataFrame:
    out = _binary_rate(curated, "has_urgency_words", "urgency_word_status", "Urgency Words Present", "No Urgency Words")
    return out.select(
        "urgency_word_status", "total_jobs", F.col("fraud_jobs").cast("long").alias("fraud_jobs"), "fraud_rate_pct"
    ).orderBy(F.col("fraud_rate_pct").desc(), "urgency_word_status")


def rate_by_remote(curated: DataFrame) -> DataFrame:
    out = _binary_rate(curated, "telecommuting", "remote_status", "Remote / Telecommuting", "Non-Remote / On-site")
    return out.select(
        "remote_status", "total_jobs", F.col("fraud_jobs").cast("long").alias("fraud_jobs"), "fraud_rate_pct"
    ).orderBy(F.col("fraud_rate_pct").desc(), "remote_status")


def rate_by_completeness(curated: DataFrame) -> DataFrame:
    """Rate per completeness score with a band: up to 1 higher, up to 3 medium, else lower risk."""
    out = rate_report(curated, F.col("profile_completeness"), "profile_completeness", fraud_name="fraud_count")
    band = (
        F.when(F.col("profile_completeness") <= 1, F.lit("Higher Risk"))
        .when(F.col("profile_completeness") <= 3, F.lit("Medium Risk"))
        .otherwise(F.lit("Lower Risk"))
    )
    return out.select(
        "profile_completeness", "total_jobs", F.col("fraud_count").cast("long").alias("fraud_count"), "fraud_rate_pct",
        band.alias("risk_level"),
    ).orderBy("profile_completeness")


def risk_matrix(curated: DataFrame) -> DataFrame:
    """Rate per combined salary/logo/urgency tier, most severe first."""
    out = rate_report(curated, risk_tier(MATRIX_TIER_NAMES), "risk_category", fraud_name="actual_fraud")
    order = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(MATRIX_TIER_NAMES))):
        order = F.when(F.col("risk_category") == name, F.lit(i)).otherwise(order)
    return out.select(
        "risk_category", "total_jobs", F.col("actual_fraud").cast("long").alias("actual_fraud"), "fraud_rate_pct"
    ).orderBy(order)


def risk_category_counts(curated: DataFrame) -> DataFrame:
    """Postings per tier of the high-risk view."""
    return (
        curated.groupBy(risk_tier(TIER_NAMES).alias("risk_category"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(tier_severity("risk_category"))
    )


# ---------------------------------------------------------------- top-k lists

def top_fraud_titles(curated: DataFrame, k: int = 15, min_rows: int = 5, collation: str | None = None) -> DataFrame:
    """Titles with the most fraudulent postings among titles used ``min_rows`` times or more.

    Grouping is exact by default. With a collation such as ``UNICODE_CI_AI_RTRIM``,
    titles differing only in case, accents or trailing spaces form one group,
    labelled with its smallest title in binary order.
    """
    key = label("title", "Unknown Title")
    if collation:
        grouped = curated.groupBy(F.collate(key, collation).alias("_k")).agg(
            F.min(key.cast("string collate UTF8_BINARY")).alias("job_title"),
            F.count(F.lit(1)).alias("total_jobs"),
            _fraud().alias("fraud_jobs"),
        )
        out = grouped.where(F.col("total_jobs") >= min_rows).drop("_k")
        out = out.withColumn("fraud_rate_pct", ratio_half_up("fraud_jobs", "total_jobs", 2))
    else:
        out = rate_report(curated, key, "job_title", min_rows)
    out = out.select("job_title", "total_jobs", F.col("fraud_jobs").cast("long").alias("fraud_jobs"), "fraud_rate_pct")
    order = [F.col("fraud_jobs").desc(), F.col("fraud_rate_pct").desc(), F.col("total_jobs").desc(), F.col("job_title").asc()]
    return top_ranked(out, order, k)


def review_queue(curated: DataFrame, k: int = 25) -> DataFrame:
    """Postings an analyst should review first: tier severity, fraud first, least complete, job_id."""
    tiers = risk_tiers(curated)
    order = [
        tier_severity("risk_category").asc(),
        F.col("fraudulent").desc(),
        F.col("profile_completeness").asc(),
        F.col("job_id").asc(),
    ]
    return top_ranked(tiers, order, k, rank_name="position")


def top_groups_by_rate(curated: DataFrame, k: int = 15) -> DataFrame:
    """Top-k industries, countries and employment types by rate, from their report views."""
    def ranked(report: str, df: DataFrame, key: str, fraud: str) -> DataFrame:
        rows = df.select(
            F.col(key).alias("group_label"), "total_jobs", F.col(fraud).cast("long").alias("fraud_jobs"), "fraud_rate_pct"
        )
        order = [F.col("fraud_rate_pct").desc(), F.col("total_jobs").desc(), F.col("group_label").asc()]
        return top_ranked(rows, order, k).select(F.lit(report).alias("report"), "*")

    return (
        ranked("industry", industry_risk(curated), "industry", "fraud_count")
        .unionByName(ranked("country", rate_by_country(curated), "country", "fraud_jobs"))
        .unionByName(ranked("employment_type", rate_by_employment_type(curated), "employment_type", "fraud_jobs"))
    )


def industry_leaderboard(curated: DataFrame, k: int = 10, min_rows: int = 30) -> DataFrame:
    out = rate_report(curated, F.col("industry"), "industry", min_rows, fraud_name="fraud_count")
    out = out.select("industry", "total_jobs", F.col("fraud_count").cast("long").alias("fraud_count"), "fraud_rate_pct")
    return top_ranked(out, [F.col("fraud_rate_pct").desc(), F.col("industry").asc()], k)


def top_countries_by_volume(resolved: DataFrame, k: int = 15, min_rows: int = 20, include_unknown: bool = False) -> DataFrame:
    """Resolved countries with the most fraudulent postings (rate rounded half to even)."""
    rows = resolved if include_unknown else resolved.where(F.col("country") != "Unknown")
    out = (
        rows.groupBy("country")
        .agg(F.count(F.lit(1)).alias("total"), _fraud().cast("long").alias("fraud"))
        .where(F.col("total") >= min_rows)
        .withColumn("fraud_rate", round_half_even(F.col("fraud") * 100.0 / F.col("total"), 2))
    )
    return top_ranked(out, [F.col("fraud").desc(), F.col("country").asc()], k)


def fraud_hotspot(resolved: DataFrame) -> DataFrame:
    """Resolved country with the most fraudulent postings; 'N/A' and 0 when there are none."""
    spark = resolved.sparkSession
    counts = resolved.where(F.col("fraudulent") == 1).groupBy("country").agg(F.count(F.lit(1)).alias("fraud_jobs"))
    best = counts.orderBy(F.col("fraud_jobs").desc(), F.col("country").asc()).limit(1)
    fallback = spark.range(1).select(F.lit("N/A").alias("hotspot"), F.lit(0).cast("long").alias("fraud_jobs"))
    found = best.select(F.col("country").alias("hotspot"), "fraud_jobs")
    # The fallback row only survives when no country was found.
    return (
        found.unionByName(fallback)
        .orderBy(F.col("fraud_jobs").desc(), F.col("hotspot").asc())
        .limit(1)
    )


def high_risk_sample(curated: DataFrame, k: int = 15) -> DataFrame:
    """First postings of the two top tiers, sorted by tier name (binary) then job_id."""
    tiers = risk_tiers(curated).where(F.col("risk_category").isin(TIER_NAMES[0], TIER_NAMES[1]))
    return top_ranked(tiers, [F.col("risk_category").asc(), F.col("job_id").asc()], k, rank_name="position")


def risk_ranking(curated: DataFrame, k: int = 25) -> DataFrame:
    """Top-k postings by weighted risk score, numbered 1..k."""
    scored = with_risk_score(curated).select(
        "job_id",
        "title",
        label("country", "Unknown").alias("country"),
        label("industry", "Unknown").alias("industry"),
        label("employment_type", "Not Specified").alias("employment_type"),
        "fraud_risk_score",
        "risk_level",
        "fraudulent",
        "profile_completeness",
    )
    order = [F.col("fraud_risk_score").desc(), F.col("profile_completeness").asc(), F.col("job_id").asc()]
    return top_ranked(scored, order, k, rank_name="risk_rank").drop("profile_completeness")


# ---------------------------------------------------------------- links

def link_host_report(curated: DataFrame, requests: DataFrame) -> DataFrame:
    """Postings, fraudulent ones and checker requests that link to each web host; one posting or request counts once.

    Redelivered requests are dropped by hashing hosts and ids only, so no text is shuffled for them.
    """
    linked = curated.select("fraudulent", F.explode(link_hosts(*COMBINED_TEXT_FIELDS)).alias("host"))
    postings = linked.groupBy("host").agg(F.count(F.lit(1)).alias("postings"), F.count_if(F.col("fraudulent") == 1).alias("fraud_jobs"))
    asked = requests.select("request_id", F.explode(link_hosts("title", "company", "descr", "reqs")).alias("host")).distinct()
    counts = postings.join(asked.groupBy("host").agg(F.count(F.lit(1)).alias("requests")), "host", "full")
    counts = counts.na.fill(0, ["postings", "fraud_jobs", "requests"])
    return counts.select("host", "postings", "fraud_jobs", ratio_half_up("fraud_jobs", "postings", 2).alias("fraud_rate_pct"), "requests")
