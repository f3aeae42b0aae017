"""What the rule outputs on checker requests and postings return, in DuckDB SQL (for tests)."""

from __future__ import annotations

from jobsift.operators.curate import CURATED_POSTINGS_SQL

_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_NWS = r"[^\t-\r\x1c-\x20\x85\p{Z}]"


def _stripped_len(c: str) -> str:
    return f"CAST(length(regexp_replace(coalesce({c}, ''), '\\A{_WS}+|{_WS}+\\z', '', 'g')) AS INTEGER)"


_CHECKS = f"""
WITH requests AS (SELECT DISTINCT * FROM check_requests),
checks AS (
  SELECT request_id,
         CASE WHEN {_stripped_len('title')} >= 5 THEN 1 ELSE 0 END AS c_title,
         CASE WHEN regexp_matches(coalesce(company, ''), '{_NWS}') THEN 1 ELSE 0 END AS c_company,
         CASE WHEN {_stripped_len('descr')} >= 100 THEN 1 ELSE 0 END AS c_descr,
         CASE WHEN {_stripped_len('reqs')} >= 20 THEN 1 ELSE 0 END AS c_reqs,
         CASE WHEN has_sal THEN 1 ELSE 0 END AS c_sal,
         CASE WHEN has_logo THEN 1 ELSE 0 END AS c_logo,
         {_stripped_len('title')} AS title_chars,
         {_stripped_len('descr')} AS descr_chars
  FROM requests
)
"""

REQUEST_COMPLETENESS_SQL = _CHECKS + """
SELECT request_id, score, percent,
       CASE WHEN c_title = 1 AND c_descr = 1 AND percent >= 80 THEN 'Ready to Analyze ✓'
            WHEN c_title = 1 AND c_descr = 1 AND percent >= 50 THEN 'Partially Complete'
            WHEN c_title = 1 OR c_descr = 1 THEN 'Needs More Detail'
            ELSE 'Required Fields Missing' END AS status
FROM (SELECT *, CAST(c_title + c_company + c_descr + c_reqs + c_sal + c_logo AS INTEGER) AS score,
             CAST(floor((c_title + c_company + c_descr + c_reqs + c_sal + c_logo) * 100 / 6) AS INTEGER) AS percent
      FROM checks)
"""

VALIDATE_REQUESTS_SQL = _CHECKS + """
SELECT request_id, len(errors) = 0 AS is_valid, errors, title_chars, descr_chars
FROM (SELECT *, list_filter([CASE WHEN title_chars < 5 THEN 'title' END,
                             CASE WHEN descr_chars < 100 THEN 'description' END], lambda x: x IS NOT NULL) AS errors
      FROM checks)
"""

RED_FLAGS_SQL = CURATED_POSTINGS_SQL + """
SELECT job_id,
       CAST((has_salary = 0)::INT + (has_company_profile = 0)::INT + (has_requirements = 0)::INT
            + (has_urgency_words = 1)::INT + (desc_length < 300)::INT + (has_company_logo = 0)::INT AS INTEGER) AS flag_count,
       list_filter([CASE WHEN has_salary = 0 THEN 'No salary disclosed' END,
                    CASE WHEN has_company_profile = 0 THEN 'No company profile provided' END,
                    CASE WHEN has_requirements = 0 THEN 'No requirements listed' END,
                    CASE WHEN has_urgency_words = 1 THEN 'Contains urgency language' END,
                    CASE WHEN desc_length < 300 THEN 'Very short description (<300)' END,
                    CASE WHEN has_company_logo = 0 THEN 'No company logo' END], lambda x: x IS NOT NULL) AS triggered,
       list_filter([CASE WHEN has_salary <> 0 THEN 'Salary disclosed' END,
                    CASE WHEN has_company_profile <> 0 THEN 'Company profile available' END,
                    CASE WHEN has_requirements <> 0 THEN 'Requirements listed' END,
                    CASE WHEN has_urgency_words <> 1 THEN 'No urgency language' END,
                    CASE WHEN desc_length >= 300 THEN 'Description length OK (≥300 chars)' END,
                    CASE WHEN has_company_logo <> 0 THEN 'Company logo present' END], lambda x: x IS NOT NULL) AS clear
FROM curated
"""
