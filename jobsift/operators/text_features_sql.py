"""What the term and TF-IDF queries return, in DuckDB SQL over ``job_ads`` and ``model_terms`` (for tests)."""

from __future__ import annotations

from jobsift.operators.curate import CURATED_POSTINGS_SQL

_NWS = r"[^\t-\r\x1c-\x20\x85\p{Z}]"

_CLEAN = (
    "trim(regexp_replace(regexp_replace(regexp_replace(lower("
    "coalesce(title, '') || ' ' || coalesce(company_profile, '') || ' ' || coalesce(description, '') || ' ' || "
    "coalesce(requirements, '') || ' ' || coalesce(benefits, '')), "
    "'<[^>\\n]*>', ' ', 'g'), "
    f"'(?:http|www\\.){_NWS}+', ' ', 'g'), "
    "'[^a-z]+', ' ', 'g'))"
)

_TERMS = CURATED_POSTINGS_SQL + f""",
texts AS (SELECT job_id, {_CLEAN} AS text FROM curated),
toks AS (SELECT job_id, list_filter(string_split(text, ' '), lambda x: length(x) >= 2) AS w FROM texts),
occurrences AS (
  SELECT job_id, unnest(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term FROM toks
),
counts AS (SELECT job_id, term, CAST(count(*) AS INTEGER) AS count FROM occurrences GROUP BY 1, 2)
"""

TERM_COUNTS_SQL = _TERMS + "SELECT job_id, term, count FROM counts"

TFIDF_WEIGHTS_SQL = _TERMS + """,
vocab AS (SELECT feature AS term, idf FROM model_terms WHERE kind = 'term'),
raw AS (SELECT c.job_id, c.term, c.count, (1 + ln(c.count)) * v.idf AS r FROM counts c JOIN vocab v USING (term))
SELECT job_id, term, count, r / sqrt(sum(r * r) OVER (PARTITION BY job_id)) AS weight FROM raw
"""

TOP_TERMS_SQL = """
SELECT direction, CAST(rank AS INTEGER) AS rank, keyword, weight FROM (
  SELECT 'fraud' AS direction, row_number() OVER (ORDER BY coefficient DESC, feature) AS rank,
         feature AS keyword, abs(coefficient) AS weight FROM model_terms WHERE kind = 'term'
  UNION ALL
  SELECT 'legit', row_number() OVER (ORDER BY coefficient, feature), feature, abs(coefficient)
  FROM model_terms WHERE kind = 'term'
) WHERE rank <= 20
"""
