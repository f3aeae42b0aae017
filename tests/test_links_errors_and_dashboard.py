"""Link hosts, verdict errors, the dashboard refresh and model promotion, against plain Python and each other."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobsift.functions.text import COMBINED_TEXT_FIELDS, link_hosts
from jobsift.plans import curation, dashboard, reports, scoring, training
from jobsift.sources.csv import read_postings_csv
from jobsift.sources.postings import load_curated
from jobsift.sources.tables import Tables
from tests.conftest import data_dir

HOST_CHARS = set("abcdefghijklmnopqrstuvwxyz0123456789.-")


def hosts_in(text: str | None) -> set[str]:
    """Hosts of all links of a text, found letter by letter."""
    text, found = "".join(c.lower() if c.isascii() else c for c in text or ""), set()
    for at in range(len(text)):
        start = next((at + len(scheme) for scheme in ("http://", "https://") if text.startswith(scheme, at)), None)
        if start is None and text.startswith("www.", at) and (at == 0 or text[at - 1] not in HOST_CHARS):
            start = at
        if start is not None:
            end = start
            while end < len(text) and text[end] in HOST_CHARS:
                end += 1
            host = text[start:end].strip(".-").removeprefix("www.")
            if "." in host:
                found.add(host)
    return found


def test_hosts_of_odd_links(spark):
    texts = [
        "See HTTP://WWW.Example.com/a?b and www.example.com.", "http://http://a.b", "xwww.no.example é www.yes.example", "https://localhost www.com",
        "http://-a.b-.:80 https://www.www.x.y", "http://", None, "", "a@www.b.c//www.d.e-www.f.g", "httphttp://q.r\nwww.s.t\n" * 3,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", link_hosts("text", F.lit("")).alias("hosts")).collect()
    assert {r["id"]: sorted(r["hosts"]) for r in rows} == {i: sorted(hosts_in(text)) for i, text in enumerate(texts)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_hosts_against_plain_python(spark, folder):
    base = data_dir(folder)
    postings, fraud, requests = Counter(), Counter(), defaultdict(set)
    for row in load_curated(spark, base).select("fraudulent", *COMBINED_TEXT_FIELDS).toLocalIterator():
        for host in set().union(*(hosts_in(row[name]) for name in COMBINED_TEXT_FIELDS)):
            postings[host] += 1
            fraud[host] += row["fraudulent"]
    for row in Tables(spark, base).check_requests.toLocalIterator():
        for host in set().union(*(hosts_in(row[name]) for name in ("title", "company", "descr", "reqs"))):
            requests[host].add(row["request_id"])
    found = {r["host"]: r for r in reports.link_host_report(spark, base).collect()}
    assert found and set(found) == set(postings) | set(requests)
    for host, row in found.items():
        assert (row["postings"], row["fraud_jobs"], row["requests"]) == (postings[host], fraud[host], len(requests[host]))
        rate = (20000 * fraud[host] + postings[host]) // (2 * postings[host]) / 100 if postings[host] else None
        assert row["fraud_rate_pct"] == rate


def test_verdict_errors_add_up_and_have_wilson_bounds(spark):
    base = data_dir("sf0.001")
    table = scoring.bias_report(spark, base).collect()
    scores = scoring.score_postings_batch(spark, base).join(load_curated(spark, base).select("job_id", "fraudulent", "industry"), "job_id").collect()
    counts = ("legitimate", "fraud_jobs", "false_alarms", "missed")
    expected = [sum(r["fraudulent"] == 0 for r in scores), sum(r["fraudulent"] for r in scores)]
    expected += [sum(r["is_fraud"] and r["fraudulent"] == 0 for r in scores), sum(not r["is_fraud"] and r["fraudulent"] == 1 for r in scores)]
    for attribute in ("all", "industry", "employment_type", "country"):
        assert [sum(r[name] for r in table if r["attribute"] == attribute) for name in counts] == expected
    industries = Counter((r["industry"] or "").strip(" ") or "Unknown" for r in scores)
    assert {r["value"]: r["legitimate"] + r["fraud_jobs"] for r in table if r["attribute"] == "industry"} == industries
    for row in table:
        for kind, k, n in (("false_alarm", row["false_alarms"], row["legitimate"]), ("miss", row["missed"], row["fraud_jobs"])):
            got = [row[f"{kind}_{name}"] for name in ("rate", "low", "high")]
            if not n:
                assert got == [None] * 3
                continue
            assert got[0] == k / n
            # The bounds are the rates from which k / n is exactly 1.96 standard errors away.
            for bound in got[1:]:
                assert abs(k / n - bound) == pytest.approx(1.96 * math.sqrt(max(bound * (1 - bound), 0) / n), abs=1e-7)


def _export(spark, folder: str, path: str) -> str:
    Tables(spark, data_dir(folder)).job_ads.write.options(**curation.CSV_WRITE_OPTIONS).csv(path)
    return path


def test_dashboard_shows_one_export_throughout(spark, tmp_path):
    codes = Tables(spark, data_dir("sf0.01")).geo_codes
    path = _export(spark, "sf0.01", str(tmp_path / "csv"))
    first = sorted(map(tuple, dashboard.refresh_dashboard(spark, path, codes).collect()))
    assert first == sorted(map(tuple, dashboard.refresh_dashboard(spark, path, codes).collect()))
    assert {row[0] for row in first} == set(dashboard.REPORTS)
    jobs = read_postings_csv(spark, path).select("job_id", "fraudulent").distinct()
    everything = (jobs.count(), jobs.where("fraudulent = 1").count())
    names = list(dashboard.REPORTS)
    for name in ["fraud_overview", *names[names.index("rate_by_salary") :]]:
        assert tuple(sum(row[i] for row in first if row[0] == name) for i in (2, 3)) == everything
    rates = {tuple(r) for r in spark.table("vw_employment_type_fraud_analysis").collect()}
    assert rates == {row[1:] for row in first if row[0] == "rate_by_employment_type"}

    # A made-up export with a broken report leaves every table as it was.
    with pytest.raises(Exception):
        dashboard.refresh_dashboard(spark, _export(spark, "odd", str(tmp_path / "other")), codes.drop("kind"))
    assert spark.table(dashboard.DASHBOARD_TABLE).count() == everything[0]
    assert spark.table("dashboard_fraud_overview").first()["total_jobs"] == everything[0]


def test_the_better_model_is_deployed(spark):
    base = data_dir("sf0.001")
    rows = {r["model"]: r for r in training.retrain_and_promote(spark, base).collect()}
    assert set(rows) == {"new", "deployed"}
    new, old = rows["new"], rows["deployed"]
    assert (new["tp"] + new["fn"], new["fp"] + new["tn"]) == (old["tp"] + old["fn"], old["fp"] + old["tn"])
    better = (new["recall"], new["f1_score"]) > (old["recall"], old["f1_score"])
    assert (new["active"], old["active"]) == (better, not better)
    test = training.stratified_split(spark, base).where("split = 'test'").select("job_id")
    scored = training.score_with_active_model(spark, load_curated(spark, base)).join(test, "job_id")
    labelled = scored.join(load_curated(spark, base).select("job_id", "fraudulent"), "job_id").collect()
    chosen = new if better else old
    flagged = [r["fraudulent"] for r in labelled if r["probability"] >= 0.35]
    assert (sum(flagged), len(flagged) - sum(flagged)) == (chosen["tp"], chosen["fp"])

    # Of two equal models the deployed one stays, and an earlier version can be deployed again.
    earlier = training.active_version(spark)
    same = training.load_fraud_model(spark, earlier)["model"]
    training.deploy(spark, training.save_version(same, training.model_features(same), None))
    assert training.active_version(spark) != earlier
    training.deploy(spark, earlier)
    assert training.active_version(spark) == earlier
