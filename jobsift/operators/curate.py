"""Curation of raw postings: first row per job, derived flags and lengths, conformed strings.

The plan is one shuffle on ``job_id``: ``row_number() == 1`` over ``line_no`` lets
Spark put a partial group limit before the exchange, so a job_id repeated a
billion times still ships at most one row per map task. Derived columns are
computed before that exchange, so column pruning keeps text out of it when a
report needs only flags. Every later per-posting step (features, terms, scores)
keeps the ``job_id`` partitioning and runs without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.numeric import whole_number
from jobsift.functions.text import URGENCY_PHRASES, has_text, strip_ws, urgency_flag

# Curated string columns with their maximum length in characters; NULL becomes ''.
CONFORMED_STRINGS = (
    ("title", 500),
    ("location", 500),
    ("country", 200),
    ("department", 500),
    ("salary_range", 300),
    ("employment_type", 150),
    ("required_experience", 200),
    ("required_education", 200),
    ("industry", 500),
    ("function", 500),
)

# Long text fields, kept as they are (NULL included).
TEXT_FIELDS = ("company_profile", "description", "requirements", "benefits")

RAW_COLUMNS = (
    "job_id",
    "title",
    "location",
    "department",
    "salary_range",
    "company_profile",
    "description",
    "requirements",
    "benefits",
    "telecommuting",
    "has_company_logo",
    "has_questions",
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "function",
    "fraudulent",
)

FLAG_COLUMNS = (
    "telecommuting",
    "has_company_logo",
    "has_questions",
    "has_salary",
    "has_company_profile",
    "has_requirements",
    "has_benefits",
    "has_department",
    "has_urgency_words",
)

LENGTH_COLUMNS = ("desc_length", "req_length", "title_length")

# The ten numeric model inputs, in model column order.
NUMERIC_FEATURES = (
    "has_salary",
    "has_company_profile",
    "has_requirements",
    "has_benefits",
    "has_company_logo",
    "has_questions",
    "telecommuting",
    "has_urgency_words",
    "profile_completeness",
    "desc_length",
)

CURATED_COLUMNS = (
    ("job_id",)
    + tuple(c for c, _ in CONFORMED_STRINGS)
    + TEXT_FIELDS
    + FLAG_COLUMNS
    + LENGTH_COLUMNS
    + ("profile_completeness", "fraudulent", "inserted_at")
)


def first_per_key(df: DataFrame, key: str = "job_id", order: str = "line_no") -> DataFrame:
    """Keep the row with the smallest ``order`` per ``key`` (ties: any one row)."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def derive_features(df: DataFrame) -> DataFrame:
    """Add presence flags, lengths, urgency, completeness and stored country to raw rows."""
    flags = {
        "has_salary": F.col("salary_range").isNotNull().cast("int"),
        "has_company_profile": has_text("company_profile"),
        "has_requirements": has_text("requirements"),
        "has_benefits": has_text("benefits"),
        "has_department": has_text("department"),
        "telecommuting": F.coalesce(F.col("telecommuting"), F.lit(0)),
        "has_company_logo": F.coalesce(F.col("has_company_logo"), F.lit(0)),
        "has_questions": F.coalesce(F.col("has_questions"), F.lit(0)),
        "has_urgency_words": urgency_flag("title", "description"),
        "desc_length": F.length(F.coalesce(F.col("description"), F.lit(""))).cast("int"),
        "req_length": F.length(F.coalesce(F.col("requirements"), F.lit(""))).cast("int"),
        "title_length": F.length(F.coalesce(F.col("title"), F.lit(""))).cast("int"),
        "country": F.when(F.col("location").isNull(), F.lit("Unknown")).otherwise(
            strip_ws(F.substring_index(F.col("location"), ",", -1))
        ),
    }
    out = df.withColumns(flags)
    completeness = (
        F.col("has_salary")
        + F.col("has_company_profile")
        + F.col("has_requirements")
        + F.col("has_benefits")
        + F.col("has_company_logo")
        + F.col("has_questions")
    )
    return out.withColumn("profile_completeness", completeness.cast("int"))


def enriched_postings(job_ads: DataFrame) -> DataFrame:
    """One raw row per job_id (lowest line_no) with derived columns; NULLs kept.

    Flags and lengths are derived before the dedup shuffle, on every raw row: a
    report that reads only flags then ships a few small columns through the
    exchange instead of the posting text.
    """
    return first_per_key(derive_features(job_ads.select(*RAW_COLUMNS, "line_no"))).drop("line_no")


def conform(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated layout (plus ``keep`` columns): NULL strings become '' and are cut to their column width."""
    strings = [
        F.substring(F.coalesce(F.col(c), F.lit("")), 1, n).alias(c) for c, n in CONFORMED_STRINGS
    ]
    return enriched.select(
        F.col("job_id").cast("long").alias("job_id"),
        *strings,
        *[F.col(c) for c in TEXT_FIELDS],
        *[F.col(c).cast("int").alias(c) for c in FLAG_COLUMNS],
        *[F.col(c).cast("int").alias(c) for c in LENGTH_COLUMNS],
        F.col("profile_completeness").cast("int").alias("profile_completeness"),
        F.col("fraudulent").cast("int").alias("fraudulent"),
        F.localtimestamp().alias("inserted_at"),
        *keep,
    )


def conform_schema(df: DataFrame) -> DataFrame:
    """Conform any posting frame to the curated layout (without ``inserted_at``).

    Keeps the known columns and drops the rest; a missing or unparsable number
    becomes 0 (text such as '3.7' is read through a double, giving 3); NULL
    strings become '' and are cut to their width; missing text fields stay NULL.
    """
    present = set(df.columns)

    def num(c: str):
        if c not in present:
            return F.lit(0)
        return F.coalesce(F.col(c).try_cast("double").try_cast("int"), F.lit(0))

    strings = [
        F.substring(F.coalesce(F.col(c).cast("string") if c in present else F.lit(None), F.lit("")), 1, n).alias(c)
        for c, n in CONFORMED_STRINGS
    ]
    texts = [(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in TEXT_FIELDS]
    job_id = F.coalesce(whole_number("job_id"), F.lit(0).cast("long")) if "job_id" in present else F.lit(0).cast("long")
    return df.select(
        job_id.alias("job_id"),
        *strings,
        *texts,
        *[num(c).alias(c) for c in FLAG_COLUMNS + LENGTH_COLUMNS + ("profile_completeness", "fraudulent")],
    )


def backfill_features(df: DataFrame) -> DataFrame:
    """Derive only the feature columns a frame lacks (presence here means "not NULL").

    For frames from other sources that carry some derived columns already; the
    resolved country is added separately (see :func:`jobsift.operators.geo.resolve_country`).
    """
    have = set(df.columns)

    def present(c: str):
        return F.col(c).isNotNull().cast("int") if c in have else F.lit(0)

    def text(c: str):
        return F.coalesce(F.col(c), F.lit("")) if c in have else F.lit("")

    derived = {
        "has_salary": present("salary_range"),
        "has_company_profile": present("company_profile"),
        "has_requirements": present("requirements"),
        "has_benefits": present("benefits"),
        "has_company_logo": F.lit(0),
        "telecommuting": F.lit(0),
        "has_questions": F.lit(0),
        "has_urgency_words": urgency_flag(text("title"), text("description")),
        "desc_length": F.length(text("description")).cast("int"),
        "req_length": F.length(text("requirements")).cast("int"),
        "title_length": F.length(text("title")).cast("int"),
        "department": F.lit(""),
    }
    out = df.withColumns({c: e for c, e in derived.items() if c not in have})
    if "has_department" not in have:
        out = out.withColumn("has_department", has_text("department"))
    if "profile_completeness" not in have:
        total = F.lit(0)
        for c in ("has_salary", "has_company_profile", "has_requirements", "has_benefits", "has_company_logo", "has_questions"):
            total = total + F.coalesce(F.col(c).cast("int"), F.lit(0))
        out = out.withColumn("profile_completeness", total.cast("int"))
    return out


def curated_postings(job_ads: DataFrame) -> DataFrame:
    """Lazy curated postings from raw job_ads: first row per job, derived, conformed."""
    return conform(enriched_postings(job_ads))


# Curated postings for DuckDB over the raw job_ads table, as the CTEs
# ``enriched`` (NULLs kept) and ``curated`` (conformed strings). Used by tests
# to state what each report over curated postings returns.
_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_NWS = r"[^\t-\r\x1c-\x20\x85\p{Z}]"
_URGENCY_SQL = " OR ".join(
    f"contains(lower(coalesce(title, '')) || ' ' || lower(coalesce(description, '')), '{p}')"
    for p in URGENCY_PHRASES
)

CURATED_POSTINGS_SQL = f"""
WITH first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY line_no) AS rn FROM job_ads
  ) WHERE rn = 1
),
flagged AS (
  SELECT job_id, title, location, department, salary_range, company_profile, description,
         requirements, benefits, employment_type, required_experience, required_education,
         industry, "function", fraudulent,
         coalesce(telecommuting, 0) AS telecommuting,
         coalesce(has_company_logo, 0) AS has_company_logo,
         coalesce(has_questions, 0) AS has_questions,
         CASE WHEN salary_range IS NOT NULL THEN 1 ELSE 0 END AS has_salary,
         CASE WHEN regexp_matches(company_profile, '{_NWS}') THEN 1 ELSE 0 END AS has_company_profile,
         CASE WHEN regexp_matches(requirements, '{_NWS}') THEN 1 ELSE 0 END AS has_requirements,
         CASE WHEN regexp_matches(benefits, '{_NWS}') THEN 1 ELSE 0 END AS has_benefits,
         CASE WHEN regexp_matches(department, '{_NWS}') THEN 1 ELSE 0 END AS has_department,
         CASE WHEN {_URGENCY_SQL} THEN 1 ELSE 0 END AS has_urgency_words,
         CAST(length(coalesce(description, '')) AS INTEGER) AS desc_length,
         CAST(length(coalesce(requirements, '')) AS INTEGER) AS req_length,
         CAST(length(coalesce(title, '')) AS INTEGER) AS title_length,
         CASE WHEN location IS NULL THEN 'Unknown'
              ELSE regexp_replace(string_split(location, ',')[-1], '\\A{_WS}+|{_WS}+\\z', '', 'g') END AS country
  FROM first_rows
),
enriched AS (
  SELECT *, CAST(has_salary + has_company_profile + has_requirements + has_benefits
                 + has_company_logo + has_questions AS INTEGER) AS profile_completeness
  FROM flagged
),
curated AS (
  SELECT job_id,
         substring(coalesce(title, ''), 1, 500) AS title,
         substring(coalesce(location, ''), 1, 500) AS location,
         substring(coalesce(country, ''), 1, 200) AS country,
         substring(coalesce(department, ''), 1, 500) AS department,
         substring(coalesce(salary_range, ''), 1, 300) AS salary_range,
         substring(coalesce(employment_type, ''), 1, 150) AS employment_type,
         substring(coalesce(required_experience, ''), 1, 200) AS required_experience,
         substring(coalesce(required_education, ''), 1, 200) AS required_education,
         substring(coalesce(industry, ''), 1, 500) AS industry,
         substring(coalesce("function", ''), 1, 500) AS "function",
         company_profile, description, requirements, benefits,
         telecommuting, has_company_logo, has_questions, has_salary, has_company_profile,
         has_requirements, has_benefits, has_department, has_urgency_words,
         desc_length, req_length, title_length, profile_completeness, fraudulent
  FROM enriched
)
"""
