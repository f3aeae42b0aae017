"""Country resolution for dashboard reports.

The stored ``country`` column is the last comma-separated part of the location,
which is usually a city. Dashboard reports instead resolve a country name from
the country or US state codes in the first and last parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import strip_ws


def code_lookup(geo_codes: DataFrame) -> DataFrame:
    """One row per code: its country name (if it is a country code) and whether it is a US state."""
    return geo_codes.groupBy("code").agg(
        F.min(F.when(F.col("kind") == "country", F.col("name"))).alias("country_name"),
        F.max((F.col("kind") == "us_state").cast("int")).alias("is_state"),
    )


def resolve_country(postings: DataFrame, geo_codes: DataFrame, location: str = "location") -> DataFrame:
    """Add ``country_name`` resolved from ``location``.

    First match wins: blank or 'nan' gives 'Unknown'; a country code in the first,
    then the last part gives its name; a US state code in either gives 'United
    States'; a first part of exactly two letters is returned as it is; else
    'Unknown'. A code of both kinds resolves as a country.
    """
    lookup = code_lookup(geo_codes)
    loc = F.coalesce(F.col(location), F.lit(""))
    parts = F.split(loc, ",")
    first = F.upper(strip_ws(F.element_at(parts, 1)))
    last = F.upper(strip_ws(F.element_at(parts, -1)))
    base = postings.withColumns({"_first": first, "_last": last, "_loc": F.lower(strip_ws(loc))})
    lf = lookup.select(
        F.col("code").alias("_f_code"), F.col("country_name").alias("_f_country"), F.col("is_state").alias("_f_state")
    )
    ll = lookup.select(
        F.col("code").alias("_l_code"), F.col("country_name").alias("_l_country"), F.col("is_state").alias("_l_state")
    )
    joined = base.join(lf, base["_first"] == lf["_f_code"], "left").join(ll, base["_last"] == ll["_l_code"], "left")
    name = (
        F.when(F.col("_loc").isin("", "nan"), F.lit("Unknown"))
        .when(F.col("_f_country").isNotNull(), F.col("_f_country"))
        .when(F.col("_l_country").isNotNull(), F.col("_l_country"))
        .when((F.col("_f_state") == 1) | (F.col("_l_state") == 1), F.lit("United States"))
        .when(F.col("_first").rlike(r"\A\p{L}{2}\z"), F.col("_first"))
        .otherwise(F.lit("Unknown"))
    )
    return joined.withColumn("country_name", name).drop(
        "_first", "_last", "_loc", "_f_code", "_f_country", "_f_state", "_l_code", "_l_country", "_l_state"
    )


def enrich_dashboard_postings(curated: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """job_id, curated location and resolved country of each posting."""
    return resolve_country(curated.select("job_id", "location"), geo_codes).select(
        "job_id", "location", F.col("country_name").alias("country")
    )


_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Resolved country per curated posting, for DuckDB (appended to the curated CTEs).
RESOLVED_COUNTRY_SQL = f""",
lookup AS (
  SELECT code, min(CASE WHEN kind = 'country' THEN name END) AS country_name,
         max(CASE WHEN kind = 'us_state' THEN 1 ELSE 0 END) AS is_state
  FROM geo_codes GROUP BY code
),
parts AS (
  SELECT job_id, location, fraudulent,
         upper(regexp_replace(string_split(location, ',')[1], '\\A{_WS}+|{_WS}+\\z', '', 'g')) AS f,
         upper(regexp_replace(string_split(location, ',')[-1], '\\A{_WS}+|{_WS}+\\z', '', 'g')) AS l,
         lower(regexp_replace(location, '\\A{_WS}+|{_WS}+\\z', '', 'g')) AS loc
  FROM curated
),
resolved AS (
  SELECT p.job_id, p.location, p.fraudulent,
         CASE WHEN p.loc IN ('', 'nan') THEN 'Unknown'
              WHEN lf.country_name IS NOT NULL THEN lf.country_name
              WHEN ll.country_name IS NOT NULL THEN ll.country_name
              WHEN lf.is_state = 1 OR ll.is_state = 1 THEN 'United States'
              WHEN regexp_full_match(p.f, '\\p{{L}}{{2}}') THEN p.f
              ELSE 'Unknown' END AS country
  FROM parts p LEFT JOIN lookup lf ON p.f = lf.code LEFT JOIN lookup ll ON p.l = ll.code
)
"""
