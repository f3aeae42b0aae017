"""SQL of the published report views over the curated postings table (``{postings}``).

Each returns the rows of the report job of the same purpose.
"""

from __future__ import annotations

from jobsift.operators.rules import TIER_NAMES

# Decimal division and half-up rounding: no rate changes with how doubles round.
RATE = "CAST(ROUND(100 * CAST({part} AS DECIMAL(20, 0)) / COUNT(*), {places}) AS DOUBLE)"
MEAN = "CAST(ROUND(CAST(SUM({value}) AS DECIMAL(20, 0)) / NULLIF(COUNT({value}), 0), {places}) AS DOUBLE)"
FRAUD = "COUNT_IF(fraudulent = 1)"


def mean_of_class(column: str, fraudulent: int, places: int) -> str:
    return MEAN.format(value=f"CASE WHEN fraudulent = {fraudulent} THEN {column} END", places=places)


def rates(key: str, name: str, least: int) -> str:
    """Fraud rate by ``key`` for groups of ``least`` postings or more."""
    return f"""
        SELECT {key} AS {name}, COUNT(*) AS total_jobs, {FRAUD} AS fraud_jobs,
               {RATE.format(part=FRAUD, places=2)} AS fraud_rate_pct
        FROM {{postings}} GROUP BY {key} HAVING COUNT(*) >= {least}"""


REPORT_VIEWS = {
    "vw_fraud_summary": f"""
        SELECT COUNT(*) AS total_jobs, {FRAUD} AS total_fraud, COUNT_IF(fraudulent = 0) AS total_legit,
               {RATE.format(part=FRAUD, places=2)} AS fraud_rate_pct,
               {mean_of_class("desc_length", 1, 0)} AS avg_fake_desc_len,
               {mean_of_class("desc_length", 0, 0)} AS avg_real_desc_len,
               COUNT_IF(fraudulent = 1 AND has_urgency_words = 1) AS urgency_fraud_count,
               COUNT_IF(fraudulent = 1 AND has_salary = 0) AS no_salary_fraud_count,
               {mean_of_class("profile_completeness", 1, 2)} AS avg_fraud_completeness,
               {mean_of_class("profile_completeness", 0, 2)} AS avg_legit_completeness
        FROM {{postings}}""",
    "vw_high_risk_jobs": """
        SELECT job_id, title, country, industry, employment_type,
               CASE WHEN has_salary = 1 THEN 'Disclosed' ELSE 'Not Disclosed' END AS salary_status,
               has_urgency_words, has_company_logo, has_company_profile, profile_completeness,
               CASE WHEN has_salary = 0 AND has_company_logo = 0 AND has_urgency_words = 1 THEN '%s'
                    WHEN has_salary = 0 AND has_company_logo = 0 THEN '%s'
                    WHEN has_salary = 0 OR has_urgency_words = 1 THEN '%s' ELSE '%s' END AS risk_category,
               fraudulent
        FROM {postings}""" % TIER_NAMES,
    "vw_industry_risk": f"""
        SELECT industry, COUNT(*) AS total_jobs, {FRAUD} AS fraud_count, {RATE.format(part=FRAUD, places=2)} AS fraud_rate_pct,
               {RATE.format(part="SUM(has_urgency_words)", places=1)} AS urgency_word_pct,
               {MEAN.format(value="profile_completeness", places=2)} AS avg_completeness
        FROM {{postings}} WHERE industry IS NOT NULL GROUP BY industry HAVING COUNT(*) >= 30""",
    "vw_country_fraud_analysis": rates("COALESCE(NULLIF(TRIM(country), ''), 'Unknown')", "country", 20),
    "vw_employment_type_fraud_analysis": rates("COALESCE(NULLIF(TRIM(employment_type), ''), 'Not Specified')", "employment_type", 20),
    "vw_salary_fraud_analysis": rates("CASE WHEN has_salary = 1 THEN 'Salary Disclosed' ELSE 'Salary Not Disclosed' END", "salary_status", 1),
}
