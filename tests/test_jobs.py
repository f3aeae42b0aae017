"""Jobs that write: curation, CSV export, report views, quarantine, and streams restarted from a checkpoint."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobsift.operators import reports as report_operators
from jobsift.operators import rules, scoring
from jobsift.operators.curate import curated_postings, first_per_key
from jobsift.plans import curation, reports
from jobsift.plans.view_definitions import REPORT_VIEWS
from jobsift.sources.csv import NA_TOKENS, read_postings_csv
from jobsift.sources.postings import load_curated
from jobsift.sources.tables import Tables
from jobsift.streaming import scoring as streams
from tests.conftest import data_dir


def _rows(df, drop=("inserted_at",)):
    return sorted(tuple(r) for r in df.drop(*[c for c in drop if c in df.columns]).collect())


def test_curate_twice_gives_same_rows(spark):
    folder = data_dir("odd")
    first = curation.curate_postings(spark, folder)
    second = curation.curate_postings(spark, folder)
    assert first.count() == Tables(spark, folder).job_ads.select("job_id").distinct().count()
    assert _rows(first) == _rows(second)
    assert _rows(spark.table(curation.CURATED_TABLE)) == _rows(second)
    from_table = reports.enrich_dashboard_postings(spark, folder, curation.CURATED_TABLE)
    assert from_table.count() == second.count()
    other = reports.enrich_dashboard_postings(spark, data_dir("sf0.001"), curation.CURATED_TABLE)
    assert other.count() == load_curated(spark, data_dir("sf0.001")).count()


def test_csv_export_round_trip(spark):
    folder = data_dir("odd")
    target = tempfile.mkdtemp(prefix="export-")
    curation.export_postings_csv(spark, folder, target)
    back = curation.export_postings_csv(spark, folder, target)
    expected = load_curated(spark, folder).drop("inserted_at")
    assert back.columns == expected.columns
    assert _rows(back) == _rows(expected)
    # The second export took the place of the first.
    assert _rows(curation.read_postings_export(spark, target, expected.schema)) == _rows(expected)
    assert not [name for name in os.listdir(target) if os.path.isdir(os.path.join(target, name))]


def test_export_refuses_a_folder_with_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        curation.export_postings_csv(spark, data_dir("sf0.001"), str(tmp_path))
    assert os.listdir(tmp_path) == ["notes.txt"]


def _written_csv(spark, folder: str, path: str, drop: str = "") -> str:
    Tables(spark, folder).job_ads.drop(drop).write.options(**curation.CSV_WRITE_OPTIONS).csv(path)
    return path


def test_imported_csv_equals_curated_table(spark, tmp_path):
    folder = data_dir("odd")
    path = _written_csv(spark, folder, str(tmp_path / "csv"))
    imported = curation.import_postings_csv(spark, path)
    missing = F.udf(lambda text: None if text in NA_TOKENS else text)
    raw = Tables(spark, folder).job_ads
    raw = raw.select(*[missing(c).alias(c) if kind == "string" else c for c, kind in raw.dtypes])
    assert _rows(imported) == _rows(curated_postings(raw))
    assert _rows(curation.import_postings_csv(spark, path)) == _rows(spark.table(curation.IMPORTED_TABLE))


def test_rows_without_line_numbers_keep_the_order_of_their_files(spark, tmp_path):
    # Made-up rows: the larger file comes later by name, and Spark reads larger files first.
    os.makedirs(tmp_path / "csv")
    (tmp_path / "csv/a.csv").write_text('title,job_id\n"first\nrow",1\nfirst,2\n')
    (tmp_path / "csv/b c.csv").write_text("title,job_id\n" + "later,1\n" * 3000 + "later,3\nlast,3\n")
    found = {r["job_id"]: r["title"] for r in first_per_key(read_postings_csv(spark, str(tmp_path / "csv"))).collect()}
    assert found == {1: "first\nrow", 2: "first", 3: "later"}


def test_reports_run_from_a_folder_with_only_a_csv(spark, tmp_path):
    folder = data_dir("sf0.001")
    _written_csv(spark, folder, str(tmp_path / "job_ads.csv"), "line_no")
    assert reports.fraud_overview(spark, str(tmp_path)).collect() == reports.fraud_overview(spark, folder).collect()


def test_dashboard_columns_are_derived_only_where_they_lack(spark):
    # Made-up rows.
    rows = [(7, " US, NY, New York ", None, " ", "pay 100%", None, 1, 5), (7, "DE", "x", "x", "x", "x", 0, 6), (8, None, "1-2", None, None, "HR", None, 7)]
    columns = "job_id bigint, location string, salary_range string, benefits string, description string, department string, has_questions int, line_no bigint"
    geo = Tables(spark, data_dir("sf0.001")).geo_codes
    prepared = curation.prepare_dashboard_data(spark.createDataFrame(rows, columns), geo)
    found = {r["job_id"]: r for r in prepared.collect()}
    us, unknown = found[7], found[8]
    assert (us["country"], us["has_benefits"], us["has_salary"], us["has_urgency_words"], us["profile_completeness"]) == ("United States", 1, 0, 1, 2)
    assert (unknown["country"], unknown["has_questions"], unknown["has_department"], unknown["profile_completeness"]) == ("Unknown", None, 1, 1)
    again = curation.prepare_dashboard_data(prepared.withColumn("line_no", F.lit(1)), geo)
    assert _rows(again) == _rows(prepared) and again.columns == prepared.columns


def test_views_serve_other_sessions_and_equal_their_reports(spark):
    folder = data_dir("sf0.01")
    counts = {r["view_name"]: r["row_count"] for r in curation.publish_report_views(spark, folder).collect()}
    assert set(counts) == set(REPORT_VIEWS) and counts["vw_fraud_summary"] == 1
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM vw_industry_risk WHERE total_jobs >= :n", args={"n": 10**9}).first()[0] == 0
    curated = load_curated(spark, folder)
    expected = {
        "vw_fraud_summary": report_operators.fraud_summary(curated),
        "vw_high_risk_jobs": rules.risk_tiers(curated),
        "vw_industry_risk": report_operators.industry_risk(curated),
        "vw_country_fraud_analysis": report_operators.rate_by_country(curated),
        "vw_employment_type_fraud_analysis": report_operators.rate_by_employment_type(curated),
        "vw_salary_fraud_analysis": report_operators.rate_by_salary(curated).drop("real_jobs"),
    }
    for name, report in expected.items():
        assert other.table(name).columns == report.columns
        assert sorted(map(repr, other.table(name).collect())) == sorted(map(repr, report.collect())), name


def test_reports_follow_replaced_input(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = pq.read_table(os.path.join(data_dir("sf0.001"), "job_ads.parquet"))
    pq.write_table(rows, os.path.join(folder, "job_ads.parquet"))
    curation.curate_postings(spark, folder)
    before = reports.fraud_overview(spark, folder).first()["total_jobs"]
    pq.write_table(rows.slice(0, 40), os.path.join(folder, "job_ads.parquet"))
    spark.catalog.refreshByPath(folder)
    after = reports.fraud_overview(spark, folder).first()["total_jobs"]
    assert after == len(set(rows.slice(0, 40)["job_id"].to_pylist())) < before


def test_invalid_requests_are_quarantined(spark):
    quarantine = tempfile.mkdtemp(prefix="quarantine-")
    checked = curation.validate_requests(spark, data_dir("sf0.01"), quarantine)
    invalid = checked.where(~F.col("is_valid")).count()
    assert spark.read.parquet(quarantine).count() == invalid > 0


def _split_table(src: str, dest: str, parts: int, order: str) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files in ``order`` (arrival order of a stream)."""
    table = pq.read_table(src).sort_by(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_posting_stream_restart_equals_batch(spark):
    folder = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    parts = _split_table(os.path.join(folder, "job_ads.parquet"), staged, 3, "line_no")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    model_terms = Tables(spark, folder).model_terms
    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    streams.score_postings_stream_job(spark, source, model_terms, out, ckpt, files_per_batch=1)
    os.rename(parts[2], os.path.join(source, os.path.basename(parts[2])))
    final = streams.score_postings_stream_job(spark, source, model_terms, out, ckpt, files_per_batch=1)
    batch = scoring.score_postings(load_curated(spark, folder), model_terms)
    assert final.count() == final.select("job_id").distinct().count() == batch.count()
    joined = final.alias("s").join(batch.alias("b"), "job_id")
    assert joined.count() == batch.count()
    assert joined.where(F.abs(F.col("s.probability") - F.col("b.probability")) > 1e-12).count() == 0
    assert joined.where(F.col("s.red_flag_count") != F.col("b.red_flag_count")).count() == 0
    # What was scored is known from the stream's state, not from its output.
    pq.write_table(pq.read_table(os.path.join(source, "part-0.parquet")), os.path.join(source, "part-9.parquet"))
    elsewhere = streams.score_postings_stream_job(spark, source, model_terms, os.path.join(work, "elsewhere"), ckpt)
    assert elsewhere.count() == 0


def test_request_stream_and_daily_counts_after_restart(spark):
    folder = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    parts = _split_table(os.path.join(folder, "check_requests.parquet"), staged, 4, "received_at")
    out, quarantine, ckpt = (os.path.join(work, n) for n in ("out", "quarantine", "ckpt"))
    daily = os.path.join(work, "daily")
    model_terms = Tables(spark, folder).model_terms
    for i, p in enumerate(parts):
        os.rename(p, os.path.join(source, os.path.basename(p)))
        if i in (1, 3):  # two files, and so two batches, a run
            scored = streams.score_requests_stream_job(
                spark, source, model_terms, out, quarantine, ckpt, files_per_batch=1, daily_dir=daily
            )
    counts = streams.verdict_counts(spark.read.parquet(daily))
    requests = rules.distinct_requests(Tables(spark, folder).check_requests)
    valid = rules.validate_requests(requests).where("is_valid")
    assert scored.count() == scored.select("request_id").distinct().count() == valid.count()
    expected = (
        scored.groupBy(F.to_date("submitted_at").alias("submit_date"), "risk_level").agg(F.count("*").alias("requests"))
    )
    assert sorted(counts.collect()) == sorted(expected.select("submit_date", "risk_level", "requests").collect())
