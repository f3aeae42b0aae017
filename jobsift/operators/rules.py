"""Rule-based risk: tiers, weighted scores, red flags, and checks on checker requests.

All rules are per-row column expressions with no shuffle, so they run the same on
a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import has_text, stripped_length

# Risk tier names, most severe first, as the high-risk view shows them.
TIER_NAMES = ("VERY HIGH RISK", "HIGH RISK", "MEDIUM RISK", "LOW RISK")
# The same tiers as the notebook's risk matrix names them.
MATRIX_TIER_NAMES = ("Higher Risk", "Moderate Risk", "Medium Risk", "Lower Risk")

# Weighted rules of the risk score: (points, condition over curated columns).
SCORE_RULES = (
    (30, "has_salary = 0"),
    (20, "has_company_profile = 0"),
    (15, "has_company_logo = 0"),
    (15, "has_urgency_words = 1"),
    (10, "has_requirements = 0"),
    (10, "profile_completeness <= 1"),
    (10, "desc_length < 200"),
    (5, "telecommuting = 1"),
)

# Red flags in display order: (name when it fires, label when clear, condition).
RED_FLAGS = (
    ("No salary disclosed", "Salary disclosed", "has_salary = 0"),
    ("No company profile provided", "Company profile available", "has_company_profile = 0"),
    ("No requirements listed", "Requirements listed", "has_requirements = 0"),
    ("Contains urgency language", "No urgency language", "has_urgency_words = 1"),
    ("Very short description (<300)", "Description length OK (≥300 chars)", "desc_length < 300"),
    ("No company logo", "Company logo present", "has_company_logo = 0"),
)


def risk_tier(names=TIER_NAMES) -> Column:
    """Tier from salary, logo and urgency flags: all three, salary and logo, either, none."""
    no_salary = F.col("has_salary") == 0
    no_logo = F.col("has_company_logo") == 0
    urgent = F.col("has_urgency_words") == 1
    return (
        F.when(no_salary & no_logo & urgent, F.lit(names[0]))
        .when(no_salary & no_logo, F.lit(names[1]))
        .when(no_salary | urgent, F.lit(names[2]))
        .otherwise(F.lit(names[3]))
    )


def tier_severity(c: Column | str = "risk_category") -> Column:
    """0 for the most severe tier name, 3 for the least."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(TIER_NAMES))):
        expr = F.when(col == name, F.lit(i)).otherwise(expr)
    return expr


RISK_TIER_COLUMNS = (
    "job_id",
    "title",
    "country",
    "industry",
    "employment_type",
    "salary_status",
    "has_urgency_words",
    "has_company_logo",
    "has_company_profile",
    "profile_completeness",
    "risk_category",
    "fraudulent",
)


def risk_tiers(curated: DataFrame) -> DataFrame:
    """Every curated posting with its salary status and risk tier (none dropped)."""
    return curated.select(
        "job_id",
        "title",
        "country",
        "industry",
        "employment_type",
        F.when(F.col("has_salary") == 1, F.lit("Disclosed")).otherwise(F.lit("Not Disclosed")).alias("salary_status"),
        "has_urgency_words",
        "has_company_logo",
        "has_company_profile",
        "profile_completeness",
        risk_tier().alias("risk_category"),
        "fraudulent",
    )


def risk_score() -> Column:
    """Sum of the weighted rules, 0-115."""
    total = F.lit(0)
    for points, cond in SCORE_RULES:
        total = total + F.when(F.expr(cond), F.lit(points)).otherwise(F.lit(0))
    return total.cast("int")


def risk_band(score: Column) -> Column:
    return F.when(score >= 60, F.lit("High Risk")).when(score >= 35, F.lit("Medium Risk")).otherwise(F.lit("Low Risk"))


def with_risk_score(curated: DataFrame) -> DataFrame:
    return curated.withColumn("fraud_risk_score", risk_score()).withColumn(
        "risk_level", risk_band(F.col("fraud_risk_score"))
    )


def risk_scores(curated: DataFrame) -> DataFrame:
    """Weighted rule score and band for every curated posting."""
    return with_risk_score(curated).select("job_id", "fraud_risk_score", "risk_level", "fraudulent")


def red_flag_count() -> Column:
    total = F.lit(0)
    for _, _, cond in RED_FLAGS:
        total = total + F.when(F.expr(cond), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")


def red_flags(curated: DataFrame) -> DataFrame:
    """Six explainable flags per posting: count, fired names and clear labels, in order."""
    triggered = F.array_compact(F.array(*[F.when(F.expr(c), F.lit(n)) for n, _, c in RED_FLAGS]))
    clear = F.array_compact(F.array(*[F.when(~F.expr(c), F.lit(ok)) for _, ok, c in RED_FLAGS]))
    return curated.select("job_id", red_flag_count().alias("flag_count"), triggered.alias("triggered"), clear.alias("clear"))


# ---------------------------------------------------------------- checker requests

def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request; redeliveries are identical rows, so a distinct removes them.

    A hash aggregate on all columns with map-side combine, so a request delivered
    many times collapses before the shuffle. Where only checks are wanted, take them first: then no text is shuffled.
    """
    return requests.distinct()


def request_checks(requests: DataFrame) -> DataFrame:
    """Add the six input-quality checks of a checker request as 0/1 columns."""
    return requests.withColumns(
        {
            "chk_title": (stripped_length("title") >= 5).cast("int"),
            "chk_company": has_text("company"),
            "chk_descr": (stripped_length("descr") >= 100).cast("int"),
            "chk_reqs": (stripped_length("reqs") >= 20).cast("int"),
            "chk_salary": F.col("has_sal").cast("int"),
            "chk_logo": F.col("has_logo").cast("int"),
        }
    )


def request_completeness(requests: DataFrame) -> DataFrame:
    """Score (checks passed), truncated percent and status for each request."""
    checked = request_checks(requests)
    score = (
        F.col("chk_title") + F.col("chk_company") + F.col("chk_descr") + F.col("chk_reqs") + F.col("chk_salary") + F.col("chk_logo")
    )
    both = (F.col("chk_title") == 1) & (F.col("chk_descr") == 1)
    either = (F.col("chk_title") == 1) | (F.col("chk_descr") == 1)
    return (
        checked.withColumn("score", score.cast("int"))
        .withColumn("percent", F.floor(F.col("score") * 100 / 6).cast("int"))
        .withColumn(
            "status",
            F.when(both & (F.col("percent") >= 80), F.lit("Ready to Analyze ✓"))
            .when(both & (F.col("percent") >= 50), F.lit("Partially Complete"))
            .when(either, F.lit("Needs More Detail"))
            .otherwise(F.lit("Required Fields Missing")),
        )
        .select("request_id", "score", "percent", "status")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add title_chars, descr_chars, errors (title, description) and is_valid."""
    out = requests.withColumns({"title_chars": stripped_length("title"), "descr_chars": stripped_length("descr")})
    errors = F.array_compact(
        F.array(
            F.when(F.col("title_chars") < 5, F.lit("title")),
            F.when(F.col("descr_chars") < 100, F.lit("description")),
        )
    )
    return out.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)
