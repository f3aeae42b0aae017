"""Fraud screening of job postings on Spark: curation, reports, text features, models, scoring and streams."""
