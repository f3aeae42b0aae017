"""What the profiling tables return, stated in DuckDB SQL over the raw tables (for tests)."""

from __future__ import annotations

from jobsift.operators.curate import CURATED_POSTINGS_SQL

_FRAUD = "CAST(sum(CASE WHEN fraudulent = 1 THEN 1 ELSE 0 END) AS BIGINT)"

CLASS_DISTRIBUTION_SQL = CURATED_POSTINGS_SQL + """
SELECT l.fraudulent, CAST(coalesce(c.jobs, 0) AS BIGINT) AS jobs,
       CASE WHEN t.n > 0 THEN coalesce(c.jobs, 0) * 100.0 / t.n END AS share_pct
FROM (SELECT 0 AS fraudulent UNION ALL SELECT 1) l
LEFT JOIN (SELECT fraudulent, count(*) AS jobs FROM enriched GROUP BY 1) c ON l.fraudulent = c.fraudulent
CROSS JOIN (SELECT count(*) AS n FROM enriched) t
"""

COMPLETENESS_CROSSTAB_SQL = CURATED_POSTINGS_SQL + """
SELECT profile_completeness,
       CAST(sum(CASE WHEN fraudulent = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legit,
       CAST(sum(CASE WHEN fraudulent = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud
FROM enriched GROUP BY 1
"""

SALARY_LABEL_COUNTS_SQL = CURATED_POSTINGS_SQL + """
SELECT has_salary, fraudulent, count(*) AS rows FROM enriched GROUP BY 1, 2
"""

MISSING_BY_CLASS_SQL = CURATED_POSTINGS_SQL + """
SELECT fraudulent, field, missing * 100.0 / n AS missing_pct FROM (
  SELECT fraudulent, count(*) AS n,
         count(*) FILTER (WHERE salary_range IS NULL) AS salary_range,
         count(*) FILTER (WHERE company_profile IS NULL) AS company_profile,
         count(*) FILTER (WHERE requirements IS NULL) AS requirements,
         count(*) FILTER (WHERE benefits IS NULL) AS benefits
  FROM enriched GROUP BY 1
) UNPIVOT (missing FOR field IN (salary_range, company_profile, requirements, benefits))
"""

FEATURE_AVAILABILITY_SQL = CURATED_POSTINGS_SQL + """
SELECT fraudulent, feature, CAST(round_even(m * 100.0 * 10.0, 0) / 10.0 AS DOUBLE) AS pct FROM (
  SELECT fraudulent, avg(has_salary) AS has_salary, avg(has_company_profile) AS has_company_profile,
         avg(has_requirements) AS has_requirements, avg(has_benefits) AS has_benefits,
         avg(has_company_logo) AS has_company_logo
  FROM enriched GROUP BY 1
) UNPIVOT (m FOR feature IN (has_salary, has_company_profile, has_requirements, has_benefits, has_company_logo))
"""

EMPLOYMENT_BREAKDOWN_SQL = CURATED_POSTINGS_SQL + """
SELECT employment_type, total_jobs, CAST(round_even(m * 100.0 * 100.0, 0) / 100.0 AS DOUBLE) AS fraud_rate_pct
FROM (SELECT employment_type, count(*) AS total_jobs, avg(fraudulent) AS m
      FROM enriched WHERE employment_type IS NOT NULL GROUP BY 1)
WHERE total_jobs > 50
"""

RATE_BY_EXPERIENCE_SQL = CURATED_POSTINGS_SQL + f"""
SELECT required_experience, total_jobs, fraud_jobs,
       CAST(round_even(fraud_jobs * 100.0 / total_jobs * 10.0, 0) / 10.0 AS DOUBLE) AS fraud_rate_pct
FROM (SELECT required_experience, count(*) AS total_jobs, {_FRAUD} AS fraud_jobs
      FROM enriched WHERE required_experience IS NOT NULL GROUP BY 1)
WHERE total_jobs > 30
"""

MISSING_PROFILE_SQL = CURATED_POSTINGS_SQL + """
SELECT column_name, missing, CAST(round_even(missing * 100.0 / n * 100.0, 0) / 100.0 AS DOUBLE) AS missing_pct
FROM (
  SELECT * FROM (
    SELECT count(*) AS n,
      count(*) FILTER (WHERE job_id IS NULL) AS job_id, count(*) FILTER (WHERE title IS NULL) AS title,
      count(*) FILTER (WHERE location IS NULL) AS location, count(*) FILTER (WHERE department IS NULL) AS department,
      count(*) FILTER (WHERE salary_range IS NULL) AS salary_range,
      count(*) FILTER (WHERE company_profile IS NULL) AS company_profile,
      count(*) FILTER (WHERE description IS NULL) AS description,
      count(*) FILTER (WHERE requirements IS NULL) AS requirements,
      count(*) FILTER (WHERE benefits IS NULL) AS benefits,
      count(*) FILTER (WHERE telecommuting IS NULL) AS telecommuting,
      count(*) FILTER (WHERE has_company_logo IS NULL) AS has_company_logo,
      count(*) FILTER (WHERE has_questions IS NULL) AS has_questions,
      count(*) FILTER (WHERE employment_type IS NULL) AS employment_type,
      count(*) FILTER (WHERE required_experience IS NULL) AS required_experience,
      count(*) FILTER (WHERE required_education IS NULL) AS required_education,
      count(*) FILTER (WHERE industry IS NULL) AS industry,
      count(*) FILTER (WHERE "function" IS NULL) AS "function",
      count(*) FILTER (WHERE fraudulent IS NULL) AS fraudulent
    FROM first_rows
  ) UNPIVOT (missing FOR column_name IN (job_id, title, location, department, salary_range, company_profile,
             description, requirements, benefits, telecommuting, has_company_logo, has_questions, employment_type,
             required_experience, required_education, industry, "function", fraudulent))
)
WHERE missing > 0
ORDER BY missing DESC, column_name
"""

LABEL_CORRELATION_SQL = CURATED_POSTINGS_SQL + """
SELECT feature, CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
                     THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM (
  SELECT CAST(fraudulent AS DOUBLE) AS y, * EXCLUDE (fraudulent) FROM (
    SELECT fraudulent, has_salary, has_company_profile, has_requirements, has_benefits, has_company_logo,
           has_questions, telecommuting, has_urgency_words, profile_completeness, desc_length FROM enriched)
  UNPIVOT (x FOR feature IN (has_salary, has_company_profile, has_requirements, has_benefits, has_company_logo,
           has_questions, telecommuting, has_urgency_words, profile_completeness, desc_length))
)
GROUP BY feature
"""

COMPLETENESS_QUARTILES_SQL = CURATED_POSTINGS_SQL + """,
stats AS (
  SELECT fraudulent, CAST(min(profile_completeness) AS DOUBLE) AS min,
         quantile_cont(profile_completeness, 0.25) AS q1, quantile_cont(profile_completeness, 0.5) AS median,
         quantile_cont(profile_completeness, 0.75) AS q3, CAST(max(profile_completeness) AS DOUBLE) AS max
  FROM enriched GROUP BY 1
)
SELECT s.fraudulent, s.min, s.q1, s.median, s.q3, s.max,
       CAST(min(e.profile_completeness) FILTER (WHERE e.profile_completeness >= s.q1 - 1.5 * (s.q3 - s.q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(e.profile_completeness) FILTER (WHERE e.profile_completeness <= s.q3 + 1.5 * (s.q3 - s.q1)) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE e.profile_completeness < s.q1 - 1.5 * (s.q3 - s.q1)
                          OR e.profile_completeness > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers
FROM stats s JOIN enriched e ON e.fraudulent = s.fraudulent
GROUP BY s.fraudulent, s.min, s.q1, s.median, s.q3, s.max
"""

CLASS_PROFILE_SQL = CURATED_POSTINGS_SQL + """
SELECT fraudulent, jobs, jobs * 100.0 / sum(jobs) OVER () AS share_pct, salary_pct, urgency_pct,
       mean_desc_length, mean_completeness, CAST(max(mx) OVER () AS INTEGER) AS max_completeness
FROM (SELECT fraudulent, count(*) AS jobs, avg(has_salary) * 100.0 AS salary_pct,
             avg(has_urgency_words) * 100.0 AS urgency_pct, avg(desc_length) AS mean_desc_length,
             avg(profile_completeness) AS mean_completeness, max(profile_completeness) AS mx
      FROM enriched GROUP BY 1)
"""

LENGTH_HISTOGRAM_FILTERED_SQL = CURATED_POSTINGS_SQL + """,
labels AS (SELECT fraudulent, avg(desc_length) AS mean_desc_length FROM enriched GROUP BY 1),
binned AS (
  SELECT fraudulent, CAST(least(greatest(floor(desc_length / (5000.0 / 60)), 0), 59) AS INTEGER) AS bin, count(*) AS rows
  FROM enriched WHERE desc_length < 5000 GROUP BY 1, 2
)
SELECT l.fraudulent, CAST(b.bin AS INTEGER) AS bin, b.bin * (5000.0 / 60) AS bin_start, (b.bin + 1) * (5000.0 / 60) AS bin_end,
       coalesce(x.rows, 0) AS rows, l.mean_desc_length
FROM labels l CROSS JOIN (SELECT range AS bin FROM range(60)) b
LEFT JOIN binned x ON x.fraudulent = l.fraudulent AND x.bin = b.bin
"""


RATE_BY_EDUCATION_SQL = RATE_BY_EXPERIENCE_SQL.replace("required_experience", "required_education")

REPOST_REPORT_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY line_no) AS rn FROM job_ads),
first_rows AS (SELECT * FROM ranked WHERE rn = 1),
later AS (
  SELECT l.job_id,
         (l.title IS NOT DISTINCT FROM f.title AND l.location IS NOT DISTINCT FROM f.location
          AND l.department IS NOT DISTINCT FROM f.department AND l.salary_range IS NOT DISTINCT FROM f.salary_range
          AND l.company_profile IS NOT DISTINCT FROM f.company_profile AND l.description IS NOT DISTINCT FROM f.description
          AND l.requirements IS NOT DISTINCT FROM f.requirements AND l.benefits IS NOT DISTINCT FROM f.benefits
          AND l.telecommuting IS NOT DISTINCT FROM f.telecommuting AND l.has_company_logo IS NOT DISTINCT FROM f.has_company_logo
          AND l.has_questions IS NOT DISTINCT FROM f.has_questions AND l.employment_type IS NOT DISTINCT FROM f.employment_type
          AND l.required_experience IS NOT DISTINCT FROM f.required_experience
          AND l.required_education IS NOT DISTINCT FROM f.required_education
          AND l.industry IS NOT DISTINCT FROM f.industry AND l."function" IS NOT DISTINCT FROM f."function"
          AND l.fraudulent IS NOT DISTINCT FROM f.fraudulent) AS same,
         l.title IS DISTINCT FROM f.title AS t, l.description IS DISTINCT FROM f.description AS d,
         l.requirements IS DISTINCT FROM f.requirements AS r
  FROM ranked l JOIN first_rows f ON l.job_id = f.job_id
  WHERE l.rn > 1
)
SELECT job_id, count(*) + 1 AS rows, count(*) FILTER (WHERE same) AS exact_copies,
       count(*) FILTER (WHERE NOT same) AS edited, count(*) FILTER (WHERE t) AS title_changed,
       count(*) FILTER (WHERE d) AS description_changed, count(*) FILTER (WHERE r) AS requirements_changed
FROM later GROUP BY job_id
"""
