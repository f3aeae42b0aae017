"""Edge cases of the column rules on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsift.functions.numeric import ratio_half_up, round_half_even
from jobsift.functions.text import clean_text, terms, urgency_flag
from jobsift.operators import curate, geo, reports, rules, scoring
from jobsift.sources.tables import JOB_ADS_SCHEMA, Tables
from tests.conftest import data_dir


def _one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def _job_rows(spark, rows):
    """Raw job_ads rows from dicts; unspecified fields are NULL, the label defaults to 0."""
    names = [f.name for f in JOB_ADS_SCHEMA.fields]
    out = []
    for i, r in enumerate(rows):
        base = {"job_id": i + 1, "fraudulent": 0, "line_no": i + 1}
        base.update(r)
        out.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(out, JOB_ADS_SCHEMA)


def test_clean_text_cases(spark):
    cases = {
        None: "",
        "<b>Earn</b> $500 at http://x.io/a NOW!": "earn at now",
        "Café &amp; bar": "caf amp bar",
        "a<x\ny>b": "a x y b",
        "a<x\ry>b": "a b",
        "www.x.io\u00a0apply": "apply",
    }
    df = _one_col(spark, list(cases)).select("x", clean_text("x").alias("c"))
    got = {r["x"]: r["c"] for r in df.collect()}
    assert got == cases


def test_terms_are_unigrams_then_bigrams(spark):
    df = _one_col(spark, ["be a nurse", "", "x"]).select("x", terms(F.col("x")).alias("t"))
    got = {r["x"]: r["t"] for r in df.collect()}
    assert got["be a nurse"] == ["be", "nurse", "be nurse"]
    assert got[""] == [] and got["x"] == []


def test_urgency_phrases_are_substrings(spark):
    df = spark.createDataFrame(
        [("Unlimited leave", None), ("100% remote", ""), ("Contract", "now open"), ("Clerk", "plain text")],
        "title string, description string",
    )
    got = [r[0] for r in df.select(urgency_flag("title", "description")).collect()]
    assert got == [1, 1, 1, 0]


def test_presence_flags_and_stored_country(spark):
    raw = _job_rows(
        spark,
        [
            {"salary_range": " ", "company_profile": " ", "location": "US, NY, New York"},
            {"location": "US, , ", "company_profile": "\t "},
            {"location": None, "title": "T" * 501},
        ],
    )
    rows = {r["job_id"]: r for r in curate.curated_postings(raw).collect()}
    assert rows[1]["has_salary"] == 1 and rows[1]["has_company_profile"] == 0
    assert rows[1]["country"] == "New York"
    assert rows[2]["country"] == "" and rows[2]["has_company_profile"] == 0
    assert rows[3]["country"] == "Unknown" and len(rows[3]["title"]) == 500
    assert rows[3]["location"] == "" and rows[3]["description"] is None


def test_first_row_per_job_wins(spark):
    raw = _job_rows(
        spark,
        [
            {"job_id": 7, "line_no": 5, "title": "later edit (Updated)"},
            {"job_id": 7, "line_no": 2, "title": "original"},
            {"job_id": 8, "line_no": 3, "title": "other"},
        ],
    )
    got = {r["job_id"]: r["title"] for r in curate.curated_postings(raw.repartition(3)).collect()}
    assert got == {7: "original", 8: "other"}


def test_resolved_country(spark):
    geo_codes = Tables(spark, data_dir("sf0.001")).geo_codes
    locs = ["US, NY, New York", "US, , ", "San Jose, CA", "Austin, TX", "zz, , X", "Remote", None, " nan "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(locs)], "job_id long, location string")
    got = {r["job_id"]: r["country_name"] for r in geo.resolve_country(df, geo_codes).collect()}
    assert [got[i] for i in range(len(locs))] == [
        "United States", "United States", "Canada", "United States", "ZZ", "Unknown", "Unknown", "Unknown",
    ]


def test_half_up_and_half_even(spark):
    df = spark.createDataFrame([(1, 32)], "f long, n long")
    row = df.select(ratio_half_up("f", "n", 2).alias("up"), round_half_even(F.col("f") * 100.0 / F.col("n"), 2).alias("even")).first()
    assert row["up"] == 3.13 and row["even"] == 3.12


def _flags(**kw):
    base = dict(
        job_id=1, has_salary=1, has_company_profile=1, has_company_logo=1, has_urgency_words=0,
        has_requirements=1, profile_completeness=4, desc_length=1000, telecommuting=0, fraudulent=0,
    )
    base.update(kw)
    return base


def test_risk_score_rules_and_bands(spark):
    rows = [
        _flags(job_id=1, has_salary=0, has_company_profile=0, has_company_logo=0, has_urgency_words=1,
               has_requirements=0, profile_completeness=0, desc_length=10, telecommuting=1),
        _flags(job_id=2, has_salary=0, has_company_profile=0, has_company_logo=1, has_urgency_words=0, desc_length=150),
        _flags(job_id=3, has_salary=0, has_company_logo=0, has_urgency_words=0, desc_length=150),
        _flags(job_id=4, has_salary=0, desc_length=199),
        _flags(job_id=5, has_salary=0, desc_length=200),
    ]
    df = spark.createDataFrame(rows)
    got = {r["job_id"]: (r["fraud_risk_score"], r["risk_level"]) for r in rules.risk_scores(df).collect()}
    assert got[1] == (115, "High Risk")
    assert got[2] == (60, "High Risk")
    assert got[3] == (55, "Medium Risk")
    assert got[4] == (40, "Medium Risk")
    assert got[5] == (30, "Low Risk")


def test_red_flag_description_boundary(spark):
    rows = [_flags(job_id=i, desc_length=d) for i, d in enumerate([199, 200, 299, 300])]
    got = {r["job_id"]: r for r in rules.red_flags(spark.createDataFrame(rows)).collect()}
    assert [got[i]["flag_count"] for i in range(4)] == [1, 1, 1, 0]
    assert got[3]["clear"][-2] == "Description length OK (≥300 chars)"


def test_request_completeness_statuses(spark):
    long_descr = "d" * 120
    rows = [
        (1, "Data clerk", "Acme", long_descr, "Five years of practice", True, False),
        (2, "Data clerk", "Acme", long_descr, "short", False, False),
        (3, "Data clerk", None, long_descr, None, False, False),
        (4, "abc", " ", "short", None, False, False),
    ]
    df = spark.createDataFrame(rows, "request_id long, title string, company string, descr string, reqs string, has_sal boolean, has_logo boolean")
    got = {r["request_id"]: (r["percent"], r["status"]) for r in rules.request_completeness(df).collect()}
    assert got[1] == (83, "Ready to Analyze ✓")
    assert got[2] == (50, "Partially Complete")
    assert got[3] == (33, "Needs More Detail")
    assert got[4] == (0, "Required Fields Missing")


def test_verdict_thresholds(spark):
    df = spark.createDataFrame([(0.35,), (0.20,), (0.1999,)], "p double")
    assert [r[0] for r in df.select(scoring.verdict(F.col("p"))).collect()] == [
        "HIGH RISK – LIKELY FRAUD", "MEDIUM RISK", "LOW RISK – LIKELY LEGITIMATE",
    ]


def test_empty_summary_is_zero_then_nulls(spark):
    empty = curate.curated_postings(spark.createDataFrame([], JOB_ADS_SCHEMA))
    row = reports.fraud_summary(empty).first()
    assert row["total_jobs"] == 0
    assert all(row[c] is None for c in row.asDict() if c != "total_jobs")


def test_verdict_reason_names_first_two_flags(spark):
    rows = [
        _flags(job_id=1, has_salary=0, has_company_profile=0, has_requirements=0),
        _flags(job_id=2, has_salary=0),
        _flags(job_id=3),
    ]
    df = spark.createDataFrame(rows).withColumns(
        {"probability": F.when(F.col("job_id") < 3, F.lit(0.9)).otherwise(F.lit(0.05)), "red_flag_count": rules.red_flag_count()}
    )
    got = {r["job_id"]: r["reason"] for r in scoring.with_verdict(df).collect()}
    assert "3 of 6 red flags, including No salary disclosed, No company profile provided" in got[1]
    assert got[1].startswith("90.0% fraud probability")
    assert "the text contributed strongly" in got[2]
    assert got[3] == "5.0% fraud probability; 0 of 6 red flags"


def test_title_groups_binary_or_collated(spark):
    titles = ["Clerk"] * 3 + ["CLERK"] * 2 + ["Cook"] * 5
    df = spark.createDataFrame([(t, 1 if i % 2 else 0) for i, t in enumerate(titles)], "title string, fraudulent int")
    binary = {r["job_title"]: r["total_jobs"] for r in reports.top_fraud_titles(df).collect()}
    assert binary == {"Cook": 5}
    collated = {r["job_title"]: r["total_jobs"] for r in reports.top_fraud_titles(df, collation="UNICODE_CI_AI_RTRIM").collect()}
    assert collated == {"CLERK": 5, "Cook": 5}


def test_word_frequencies_count_every_posting(spark):
    from jobsift.operators import profiling

    rows = [(i, i % 2, f"alpha beta w{i}", None, None, None, None) for i in range(40)]
    df = spark.createDataFrame(rows, "job_id long, fraudulent int, title string, company_profile string, description string, requirements string, benefits string")
    top = {(r["fraudulent"], r["word"]): r["occurrences"] for r in profiling.word_frequencies(df).collect()}
    assert top[0, "alpha"] == top[1, "beta"] == 20


def test_top_fraud_features_export(spark):
    from jobsift.plans import scoring as scoring_jobs

    rows = scoring_jobs.export_top_fraud_features(spark, data_dir("sf0.001"), k=50).collect()
    coefs = [r["coefficient"] for r in rows]
    assert len(rows) == 50 and coefs == sorted(coefs, reverse=True)


def test_correlation_matrix_matches_numpy(spark):
    import numpy as np

    from jobsift.operators import profiling
    from jobsift.sources.postings import load_enriched

    enriched = load_enriched(spark, data_dir("sf0.001"))
    feats = list(curate.NUMERIC_FEATURES) + ["fraudulent"]
    got = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in profiling.correlation_matrix(enriched).collect()}
    x = np.array([[float(r[f]) for f in feats] for r in enriched.select(*feats).collect()])
    expected = np.corrcoef(x, rowvar=False)
    for i, a in enumerate(feats):
        for j, b in enumerate(feats):
            if np.isfinite(expected[i, j]):
                assert abs(got[(a, b)] - expected[i, j]) < 1e-9
            else:
                assert got[(a, b)] is None
