"""What the report queries return, stated in DuckDB SQL over the raw tables.

Each constant is a complete statement over ``job_ads`` (and ``geo_codes``)
registered as views; tests run it in DuckDB and compare with the Spark job.
Half-up rates use exact integer arithmetic: ``(20000 * f + n) // (2 * n) / 100``.
"""

from __future__ import annotations

from jobsift.operators.curate import CURATED_POSTINGS_SQL
from jobsift.operators.geo import RESOLVED_COUNTRY_SQL


def _half_up(num: str, den: str, places: int = 2, factor: int = 100) -> str:
    scale = 10**places
    return (
        f"CASE WHEN {den} > 0 THEN CAST((CAST({num} AS BIGINT) * {2 * factor * scale} + CAST({den} AS BIGINT))"
        f" // (2 * CAST({den} AS BIGINT)) AS DOUBLE) / {scale} END"
    )


def _half_even(expr: str, places: int) -> str:
    scale = float(10**places)
    return f"CAST(round_even({expr} * {scale}, 0) / {scale} AS DOUBLE)"


_FRAUD = "CAST(sum(CASE WHEN fraudulent = 1 THEN 1 ELSE 0 END) AS BIGINT)"
_REAL = "CAST(sum(CASE WHEN fraudulent = 0 THEN 1 ELSE 0 END) AS BIGINT)"
_TIER = """CASE WHEN has_salary = 0 AND has_company_logo = 0 AND has_urgency_words = 1 THEN '{0}'
     WHEN has_salary = 0 AND has_company_logo = 0 THEN '{1}'
     WHEN has_salary = 0 OR has_urgency_words = 1 THEN '{2}' ELSE '{3}' END"""
_HIGH_RISK_TIER = _TIER.format("VERY HIGH RISK", "HIGH RISK", "MEDIUM RISK", "LOW RISK")
_MATRIX_TIER = _TIER.format("Higher Risk", "Moderate Risk", "Medium Risk", "Lower Risk")
_SCORE = """CAST((CASE WHEN has_salary = 0 THEN 30 ELSE 0 END) + (CASE WHEN has_company_profile = 0 THEN 20 ELSE 0 END)
  + (CASE WHEN has_company_logo = 0 THEN 15 ELSE 0 END) + (CASE WHEN has_urgency_words = 1 THEN 15 ELSE 0 END)
  + (CASE WHEN has_requirements = 0 THEN 10 ELSE 0 END) + (CASE WHEN profile_completeness <= 1 THEN 10 ELSE 0 END)
  + (CASE WHEN desc_length < 200 THEN 10 ELSE 0 END) + (CASE WHEN telecommuting = 1 THEN 5 ELSE 0 END) AS INTEGER)"""


def _rate_by(label_expr: str, key: str, min_rows: int) -> str:
    return CURATED_POSTINGS_SQL + f"""
SELECT {key}, total_jobs, fraud_jobs, {_half_up('fraud_jobs', 'total_jobs')} AS fraud_rate_pct
FROM (SELECT {label_expr} AS {key}, count(*) AS total_jobs, {_FRAUD} AS fraud_jobs FROM curated GROUP BY 1)
WHERE total_jobs >= {min_rows}
ORDER BY fraud_rate_pct DESC, total_jobs DESC, {key}
"""


FRAUD_OVERVIEW_SQL = CURATED_POSTINGS_SQL + f"""
SELECT total_jobs, total_fraud_jobs, total_real_jobs,
       {_half_up('total_fraud_jobs', 'total_jobs')} AS fraud_rate_pct,
       {_half_up('fake_len', 'total_fraud_jobs', 0, 1)} AS avg_fake_desc_len,
       {_half_up('real_len', 'total_real_jobs', 0, 1)} AS avg_real_desc_len
FROM (SELECT count(*) AS total_jobs, {_FRAUD} AS total_fraud_jobs, {_REAL} AS total_real_jobs,
             sum(CASE WHEN fraudulent = 1 THEN desc_length END) AS fake_len,
             sum(CASE WHEN fraudulent = 0 THEN desc_length END) AS real_len
      FROM curated)
"""

FRAUD_SUMMARY_SQL = CURATED_POSTINGS_SQL + f"""
SELECT total_jobs, total_fraud, total_legit,
       {_half_up('total_fraud', 'total_jobs')} AS fraud_rate_pct,
       {_half_up('fake_len', 'total_fraud', 0, 1)} AS avg_fake_desc_len,
       {_half_up('real_len', 'total_legit', 0, 1)} AS avg_real_desc_len,
       urgency_fraud_count, no_salary_fraud_count,
       {_half_up('fake_cpl', 'total_fraud', 2, 1)} AS avg_fraud_completeness,
       {_half_up('real_cpl', 'total_legit', 2, 1)} AS avg_legit_completeness
FROM (SELECT count(*) AS total_jobs, {_FRAUD} AS total_fraud, {_REAL} AS total_legit,
             sum(CASE WHEN fraudulent = 1 THEN desc_length END) AS fake_len,
             sum(CASE WHEN fraudulent = 0 THEN desc_length END) AS real_len,
             CAST(sum(CASE WHEN fraudulent = 1 AND has_urgency_words = 1 THEN 1 ELSE 0 END) AS BIGINT) AS urgency_fraud_count,
             CAST(sum(CASE WHEN fraudulent = 1 AND has_salary = 0 THEN 1 ELSE 0 END) AS BIGINT) AS no_salary_fraud_count,
             sum(CASE WHEN fraudulent = 1 THEN profile_completeness END) AS fake_cpl,
             sum(CASE WHEN fraudulent = 0 THEN profile_completeness END) AS real_cpl
      FROM curated)
"""

RATE_BY_EMPLOYMENT_TYPE_SQL = _rate_by("coalesce(nullif(trim(employment_type), ''), 'Not Specified')", "employment_type", 20)
RATE_BY_INDUSTRY_SQL = _rate_by("coalesce(nullif(trim(industry), ''), 'Unknown')", "industry", 30)
RATE_BY_COUNTRY_SQL = _rate_by("coalesce(nullif(trim(country), ''), 'Unknown')", "country", 20)

INDUSTRY_RISK_SQL = CURATED_POSTINGS_SQL + f"""
SELECT industry, total_jobs, fraud_count, {_half_up('fraud_count', 'total_jobs')} AS fraud_rate_pct,
       {_half_up('urg', 'total_jobs', 1)} AS urgency_word_pct, {_half_up('cpl', 'total_jobs', 2, 1)} AS avg_completeness
FROM (SELECT industry, count(*) AS total_jobs, {_FRAUD} AS fraud_count, sum(has_urgency_words) AS urg,
             sum(profile_completeness) AS cpl
      FROM curated WHERE industry IS NOT NULL GROUP BY industry)
WHERE total_jobs >= 30
"""


def _binary_rate(flag: str, key: str, yes: str, no: str, extra_cols: str = "", extra_aggs: str = "") -> str:
    return CURATED_POSTINGS_SQL + f"""
SELECT {key}, total_jobs, fraud_jobs, {_half_up('fraud_jobs', 'total_jobs')} AS fraud_rate_pct{extra_cols}
FROM (SELECT CASE WHEN {flag} = 1 THEN '{yes}' ELSE '{no}' END AS {key}, count(*) AS total_jobs,
             {_FRAUD} AS fraud_jobs{extra_aggs}
      FROM curated GROUP BY 1)
"""


RATE_BY_SALARY_SQL = _binary_rate(
    "has_salary", "salary_status", "Salary Disclosed", "Salary Not Disclosed", ", real_jobs", f", {_REAL} AS real_jobs"
)
RATE_BY_COMPANY_PROFILE_SQL = _binary_rate(
    "has_company_profile",
    "company_profile_status",
    "Company Profile Available",
    "Company Profile Missing",
    f", {_half_up('cpl', 'total_jobs', 2, 1)} AS avg_profile_completeness, {_half_up('len', 'total_jobs', 0, 1)} AS avg_description_length",
    ", sum(profile_completeness) AS cpl, sum(desc_length) AS len",
)
RATE_BY_URGENCY_SQL = _binary_rate("has_urgency_words", "urgency_word_status", "Urgency Words Present", "No Urgency Words")
RATE_BY_REMOTE_SQL = _binary_rate("telecommuting", "remote_status", "Remote / Telecommuting", "Non-Remote / On-site")

RATE_BY_COMPLETENESS_SQL = CURATED_POSTINGS_SQL + f"""
SELECT profile_completeness, total_jobs, fraud_count, {_half_up('fraud_count', 'total_jobs')} AS fraud_rate_pct,
       CASE WHEN profile_completeness <= 1 THEN 'Higher Risk' WHEN profile_completeness <= 3 THEN 'Medium Risk'
            ELSE 'Lower Risk' END AS risk_level
FROM (SELECT profile_completeness, count(*) AS total_jobs, {_FRAUD} AS fraud_count FROM curated GROUP BY 1)
ORDER BY profile_completeness
"""

RISK_MATRIX_SQL = CURATED_POSTINGS_SQL + f"""
SELECT risk_category, total_jobs, actual_fraud, {_half_up('actual_fraud', 'total_jobs')} AS fraud_rate_pct
FROM (SELECT {_MATRIX_TIER} AS risk_category, count(*) AS total_jobs, {_FRAUD} AS actual_fraud FROM curated GROUP BY 1)
"""

RISK_CATEGORY_COUNTS_SQL = CURATED_POSTINGS_SQL + f"""
SELECT {_HIGH_RISK_TIER} AS risk_category, count(*) AS cnt FROM curated GROUP BY 1
"""

_RISK_TIER_COLUMNS = f"""job_id, title, country, industry, employment_type,
       CASE WHEN has_salary = 1 THEN 'Disclosed' ELSE 'Not Disclosed' END AS salary_status,
       has_urgency_words, has_company_logo, has_company_profile, profile_completeness,
       {_HIGH_RISK_TIER} AS risk_category, fraudulent"""

RISK_TIERS_SQL = CURATED_POSTINGS_SQL + f"SELECT {_RISK_TIER_COLUMNS} FROM curated"

RISK_SCORES_SQL = CURATED_POSTINGS_SQL + f"""
SELECT job_id, fraud_risk_score,
       CASE WHEN fraud_risk_score >= 60 THEN 'High Risk' WHEN fraud_risk_score >= 35 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
       fraudulent
FROM (SELECT job_id, {_SCORE} AS fraud_risk_score, fraudulent FROM curated)
"""

RISK_RANKING_SQL = CURATED_POSTINGS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_risk_score DESC, profile_completeness, job_id) AS INTEGER) AS risk_rank,
       job_id, title, country, industry, employment_type, fraud_risk_score,
       CASE WHEN fraud_risk_score >= 60 THEN 'High Risk' WHEN fraud_risk_score >= 35 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
       fraudulent
FROM (SELECT job_id, title, coalesce(nullif(trim(country), ''), 'Unknown') AS country,
             coalesce(nullif(trim(industry), ''), 'Unknown') AS industry,
             coalesce(nullif(trim(employment_type), ''), 'Not Specified') AS employment_type,
             {_SCORE} AS fraud_risk_score, profile_completeness, fraudulent
      FROM curated)
ORDER BY risk_rank LIMIT 25
"""

TOP_FRAUD_TITLES_SQL = CURATED_POSTINGS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_jobs DESC, fraud_rate_pct DESC, total_jobs DESC, job_title) AS INTEGER) AS rank,
       job_title, total_jobs, fraud_jobs, fraud_rate_pct
FROM (SELECT job_title, total_jobs, fraud_jobs, {_half_up('fraud_jobs', 'total_jobs')} AS fraud_rate_pct
      FROM (SELECT coalesce(nullif(trim(title), ''), 'Unknown Title') AS job_title, count(*) AS total_jobs,
                   {_FRAUD} AS fraud_jobs
            FROM curated GROUP BY 1)
      WHERE total_jobs >= 5)
ORDER BY rank LIMIT 15
"""

REVIEW_QUEUE_SQL = CURATED_POSTINGS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY CASE risk_category WHEN 'VERY HIGH RISK' THEN 0 WHEN 'HIGH RISK' THEN 1
                                            WHEN 'MEDIUM RISK' THEN 2 ELSE 3 END,
                                        fraudulent DESC, profile_completeness, job_id) AS INTEGER) AS position, *
FROM (SELECT {_RISK_TIER_COLUMNS} FROM curated)
ORDER BY position LIMIT 25
"""

HIGH_RISK_SAMPLE_SQL = CURATED_POSTINGS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY risk_category, job_id) AS INTEGER) AS position, *
FROM (SELECT {_RISK_TIER_COLUMNS} FROM curated)
WHERE risk_category IN ('HIGH RISK', 'VERY HIGH RISK')
ORDER BY position LIMIT 15
"""

INDUSTRY_LEADERBOARD_SQL = CURATED_POSTINGS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_rate_pct DESC, industry) AS INTEGER) AS rank, *
FROM (SELECT industry, total_jobs, fraud_count, {_half_up('fraud_count', 'total_jobs')} AS fraud_rate_pct
      FROM (SELECT industry, count(*) AS total_jobs, {_FRAUD} AS fraud_count FROM curated GROUP BY 1)
      WHERE total_jobs >= 30)
ORDER BY rank LIMIT 10
"""

TOP_GROUPS_BY_RATE_SQL = CURATED_POSTINGS_SQL + f""",
groups AS (
  SELECT 'industry' AS report, industry AS group_label, count(*) AS total_jobs, {_FRAUD} AS fraud_jobs
  FROM curated WHERE industry IS NOT NULL GROUP BY industry HAVING count(*) >= 30
  UNION ALL
  SELECT 'country', coalesce(nullif(trim(country), ''), 'Unknown'), count(*), {_FRAUD}
  FROM curated GROUP BY 2 HAVING count(*) >= 20
  UNION ALL
  SELECT 'employment_type', coalesce(nullif(trim(employment_type), ''), 'Not Specified'), count(*), {_FRAUD}
  FROM curated GROUP BY 2 HAVING count(*) >= 20
),
rated AS (SELECT *, {_half_up('fraud_jobs', 'total_jobs')} AS fraud_rate_pct FROM groups)
SELECT report, rank, group_label, total_jobs, fraud_jobs, fraud_rate_pct FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY report ORDER BY fraud_rate_pct DESC, total_jobs DESC, group_label) AS INTEGER) AS rank
  FROM rated)
WHERE rank <= 15
"""

ENRICH_DASHBOARD_POSTINGS_SQL = CURATED_POSTINGS_SQL + RESOLVED_COUNTRY_SQL + """
SELECT job_id, location, country FROM resolved
"""

TOP_COUNTRIES_BY_VOLUME_SQL = CURATED_POSTINGS_SQL + RESOLVED_COUNTRY_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY fraud DESC, country) AS INTEGER) AS rank, country, total, fraud,
       {_half_even('fraud * 100.0 / total', 2)} AS fraud_rate
FROM (SELECT country, count(*) AS total, {_FRAUD} AS fraud FROM resolved WHERE country <> 'Unknown' GROUP BY 1)
WHERE total >= 20
ORDER BY rank LIMIT 15
"""

FRAUD_HOTSPOT_SQL = CURATED_POSTINGS_SQL + RESOLVED_COUNTRY_SQL + """
SELECT hotspot, fraud_jobs FROM (
  SELECT country AS hotspot, count(*) AS fraud_jobs FROM resolved WHERE fraudulent = 1 GROUP BY 1
  UNION ALL SELECT 'N/A', 0
) ORDER BY fraud_jobs DESC, hotspot LIMIT 1
"""
