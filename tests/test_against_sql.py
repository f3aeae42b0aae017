"""Each query against its DuckDB statement, on the regular tables and on the odd ones (nulls, repeats)."""

from __future__ import annotations

import pytest

from jobsift.operators import evaluation_sql, profiling_sql, reports_sql, rules_sql, text_features_sql
from jobsift.plans import curation, reports, scoring
from tests.conftest import assert_same, data_dir

CASES = [
    (reports.fraud_overview, reports_sql.FRAUD_OVERVIEW_SQL),
    (reports.fraud_summary, reports_sql.FRAUD_SUMMARY_SQL),
    (reports.rate_by_employment_type, reports_sql.RATE_BY_EMPLOYMENT_TYPE_SQL),
    (reports.rate_by_industry, reports_sql.RATE_BY_INDUSTRY_SQL),
    (reports.rate_by_country, reports_sql.RATE_BY_COUNTRY_SQL),
    (reports.industry_risk, reports_sql.INDUSTRY_RISK_SQL),
    (reports.rate_by_salary, reports_sql.RATE_BY_SALARY_SQL),
    (reports.rate_by_company_profile, reports_sql.RATE_BY_COMPANY_PROFILE_SQL),
    (reports.rate_by_urgency, reports_sql.RATE_BY_URGENCY_SQL),
    (reports.rate_by_remote, reports_sql.RATE_BY_REMOTE_SQL),
    (reports.rate_by_completeness, reports_sql.RATE_BY_COMPLETENESS_SQL),
    (reports.risk_matrix, reports_sql.RISK_MATRIX_SQL),
    (reports.risk_category_counts, reports_sql.RISK_CATEGORY_COUNTS_SQL),
    (reports.risk_tiers, reports_sql.RISK_TIERS_SQL),
    (reports.risk_scores, reports_sql.RISK_SCORES_SQL),
    (reports.risk_ranking, reports_sql.RISK_RANKING_SQL),
    (reports.top_fraud_titles, reports_sql.TOP_FRAUD_TITLES_SQL),
    (reports.review_queue, reports_sql.REVIEW_QUEUE_SQL),
    (reports.high_risk_sample, reports_sql.HIGH_RISK_SAMPLE_SQL),
    (reports.industry_leaderboard, reports_sql.INDUSTRY_LEADERBOARD_SQL),
    (reports.top_groups_by_rate, reports_sql.TOP_GROUPS_BY_RATE_SQL),
    (reports.enrich_dashboard_postings, reports_sql.ENRICH_DASHBOARD_POSTINGS_SQL),
    (reports.top_countries_by_volume, reports_sql.TOP_COUNTRIES_BY_VOLUME_SQL),
    (reports.fraud_hotspot, reports_sql.FRAUD_HOTSPOT_SQL),
    (reports.red_flags, rules_sql.RED_FLAGS_SQL),
    (reports.class_distribution, profiling_sql.CLASS_DISTRIBUTION_SQL),
    (reports.completeness_crosstab, profiling_sql.COMPLETENESS_CROSSTAB_SQL),
    (reports.salary_label_counts, profiling_sql.SALARY_LABEL_COUNTS_SQL),
    (reports.missing_by_class, profiling_sql.MISSING_BY_CLASS_SQL),
    (reports.feature_availability, profiling_sql.FEATURE_AVAILABILITY_SQL),
    (reports.employment_breakdown, profiling_sql.EMPLOYMENT_BREAKDOWN_SQL),
    (reports.rate_by_experience, profiling_sql.RATE_BY_EXPERIENCE_SQL),
    (reports.missing_profile, profiling_sql.MISSING_PROFILE_SQL),
    (reports.rate_by_education, profiling_sql.RATE_BY_EDUCATION_SQL),
    (reports.repost_report, profiling_sql.REPOST_REPORT_SQL),
    (reports.label_correlation, profiling_sql.LABEL_CORRELATION_SQL),
    (reports.completeness_quartiles, profiling_sql.COMPLETENESS_QUARTILES_SQL),
    (reports.class_profile, profiling_sql.CLASS_PROFILE_SQL),
    (reports.length_histogram_filtered, profiling_sql.LENGTH_HISTOGRAM_FILTERED_SQL),
    (reports.request_completeness, rules_sql.REQUEST_COMPLETENESS_SQL),
    (curation.validate_requests, rules_sql.VALIDATE_REQUESTS_SQL),
    (scoring.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS_SQL),
    (scoring.metrics_at_threshold, evaluation_sql.METRICS_AT_THRESHOLD_SQL),
    (scoring.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (scoring.roc_auc, evaluation_sql.ROC_AUC_SQL),
    (scoring.roc_curve, evaluation_sql.ROC_CURVE_SQL),
    (scoring.term_counts, text_features_sql.TERM_COUNTS_SQL),
    (scoring.tfidf_weights, text_features_sql.TFIDF_WEIGHTS_SQL),
    (scoring.top_terms, text_features_sql.TOP_TERMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    base = data_dir(folder)
    assert_same(job(spark, base), sql, base)
