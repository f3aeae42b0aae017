"""CSV input, schema conforming and a saved model reloaded from disk (rows are made up for the tests)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from jobsift.operators import curate
from jobsift.sources.csv import read_postings_csv

# A made-up export: missing-value tokens, a quoted cell with a line break and a
# doubled quote, unparsable ids and a fractional number.
CSV_TEXT = (
    'job_id,title,description,telecommuting,fraudulent,extra\n'
    'x,N/A,"Line one\nsays ""hi""",1,0,a\n'
    'y,None,plain,2,1,b\n'
    '7,Clerk,first,3.7,0,c\n'
    '7,Clerk (Updated),second,0,0,d\n'
)


def test_csv_tokens_quotes_and_lenient_numbers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "postings.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    raw = read_postings_csv(spark, path)
    rows = raw.orderBy("line_no").collect()
    assert rows[0]["title"] is None and rows[1]["title"] is None
    assert rows[0]["description"] == 'Line one\nsays "hi"'
    assert [r["job_id"] for r in rows] == [None, None, 7, 7]
    assert rows[2]["telecommuting"] == 3
    conformed = curate.conform_schema(raw).collect()
    assert "extra" not in curate.conform_schema(raw).columns
    assert sorted(r["job_id"] for r in conformed) == [0, 0, 7, 7]
    first = curate.first_per_key(raw.withColumn("job_id", F.coalesce("job_id", F.lit(0)))).collect()
    kept = {r["job_id"]: r["description"] for r in first}
    assert kept == {0: 'Line one\nsays "hi"', 7: "first"}


def test_conform_cuts_long_strings(spark):
    df = spark.createDataFrame([("1", "T" * 501, "3.7")], "job_id string, title string, desc_length string")
    row = curate.conform_schema(df).first()
    assert len(row["title"]) == 500 and row["desc_length"] == 3 and row["location"] == "" and row["description"] is None


def test_backfill_uses_not_null_presence(spark):
    df = spark.createDataFrame([(" ", " ", "Urgent hire", None)], "salary_range string, company_profile string, title string, description string")
    row = curate.backfill_features(df).first()
    assert row["has_salary"] == 1 and row["has_company_profile"] == 1
    assert row["has_urgency_words"] == 1 and row["profile_completeness"] == 2
