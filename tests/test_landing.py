"""Landed-file jobs against a plain-Python statement of the rules, on real and made-up lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadkit.operators import landing as L
from loadkit.plans import landings
from tests import landing_reference as R
from tests.compare import norm

SCHEMA = "file_name string, target string, line_no int, line string, landed_at timestamp"


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def python_lines(folder):
    t = pq.read_table(f"{folder}/landed_lines.parquet").to_pylist()
    return [(r["file_name"], r["target"], r["line_no"], r["line"], _naive(r["landed_at"])) for r in t]


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df):
    return bag(df.collect())


# Made-up landed lines covering quoting, field counts, ids, dates and corrections.
MADE_UP = [
    ("h/a.csv", "hired_employees", 1, "id,name,datetime,department_id,job_id\r", dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 2, '1,"Ruiz, Ana",2021-11-07T02:48:42Z,3,47\r', dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 3, '2,"Kim Lee,2021-11-07T02:48:42Z,3,47', dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 4, "3,Sam,2021-02-30T00:00:00Z,7.0,12a", dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 5, " 4 ,Noor, 2021-01-01T00:00:00Z , 5 ,", dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 6, "\r", dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 7, "", dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 8, "5,,,,", dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 9, "6,a,b,c", dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 10, "99999999999999999999,x,,,", dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 11, '7,"q"r",2021-11-07T02:48:42Z,1,2', dt.datetime(2021, 1, 1)),
    ("h/a.csv", "hired_employees", 12, "8,x,2021-11-07T02:48:42Z,3000000000,1\r\r", dt.datetime(2021, 1, 1)),
    ("h/b.csv", "hired_employees", 1, "1,Ana R,2021-11-07T02:48:42Z,,48", dt.datetime(2021, 6, 1)),
    ("h/b.csv", "hired_employees", 2, "1,Ana S,2021-11-07T02:48:42Z,4,49", dt.datetime(2021, 6, 1)),
    ("h/c.csv", "hired_employees", 1, "1,Ana R,2021-11-07T02:48:42Z,,48", dt.datetime(2022, 6, 1)),
    ("j/jobs.csv", "jobs", 1, "1,Clerk\r", dt.datetime(2020, 1, 1)),
    ("j/jobs.csv", "jobs", 2, '2,"Lead, Data"\r', dt.datetime(2020, 1, 1)),
    ("j/jobs.csv", "jobs", 3, "3,\r", dt.datetime(2020, 1, 1)),
    ("j/jobs2.csv", "jobs", 1, "1,Clerk II ", dt.datetime(2021, 1, 1)),
    ("j/jobs2.csv", "jobs", 2, "x,Nobody", dt.datetime(2021, 1, 1)),
    ("d/d.csv", "departments", 1, "1,Ops,extra", dt.datetime(2020, 1, 1)),
    ("d/d.csv", "departments", 2, '2,"Ops', dt.datetime(2020, 1, 1)),
    ("d/d.csv", "departments", 3, "3,Sales", dt.datetime(2020, 1, 1)),
]

JOBS = {
    "quarantine": (L.quarantine, R.quarantine),
    "accepted": (L.accepted_hires, R.accepted),
    "counts_by_file": (L.counts_by_file, R.counts_by_file),
    "upsert_hires": (L.upsert_hires, R.upsert_hires),
    "upsert_dimensions": (L.upsert_dimensions, R.upsert_dimensions),
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_made_up_lines(spark, job):
    spark_job, python_job = JOBS[job]
    df = spark.createDataFrame(MADE_UP, SCHEMA)
    assert spark_bag(spark_job(df)) == bag(python_job(MADE_UP))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_given_tables(spark, data_root, folder, job):
    spark_job, python_job = JOBS[job]
    path = f"{data_root}/{folder}"
    df = landings.landed_lines(spark, path)
    assert spark_bag(spark_job(df)) == bag(python_job(python_lines(path)))


def test_landed_since(spark, sf001):
    want = bag(R.landed_since(python_lines(sf001), dt.datetime(2022, 1, 1)))
    assert spark_bag(landings.load_hires_landed_since(spark, sf001)) == want


def test_expected_reasons(spark):
    df = spark.createDataFrame(MADE_UP, SCHEMA)
    got = {(r.file_name, r.line_no): (r.reason, r.rejected) for r in L.quarantine(df).collect()}
    assert got[("h/a.csv", 1)] == ("bad_id", True)
    assert got[("h/a.csv", 3)] == ("unclosed_quote", True)
    assert got[("h/a.csv", 4)] == ("bad_datetime", False)
    assert got[("h/a.csv", 9)] == ("field_count", True)
    assert got[("h/a.csv", 10)] == ("bad_id", True)
    assert got[("h/a.csv", 12)] == ("bad_department_id", False)
    assert ("h/a.csv", 5) not in got and ("h/a.csv", 8) not in got


def test_counts_laws(spark, sf001):
    counts = landings.load_counts_by_file(spark, sf001).collect()
    assert all(r.lines >= r.records == r.loaded + r.rejected for r in counts)
    ingested = landings.accepted_landed_hires(spark, sf001).count()
    assert sum(r.loaded for r in counts) == ingested


def test_upsert_is_order_free(spark, sf001):
    """Merging file by file gives the same table as merging all files at once."""
    lines = landings.landed_lines(spark, sf001)
    whole = spark_bag(L.upsert_hires(lines))
    files = [r.file_name for r in lines.where("target = 'hired_employees'").select("file_name").distinct().collect()]
    current = None
    for f in sorted(files, reverse=True):
        part = L.accepted_hires(lines.where(lines.file_name == f))
        merged = part if current is None else current.unionByName(part)
        current = merged
    stepwise = L.latest_per_key(
        current, ["id"], L.LANDING_ORDER, ["name", "datetime", "department_id", "job_id", "file_name", "landed_at"]
    ).select("id", "name", "datetime", "department_id", "job_id", "file_name", "landed_at")
    assert spark_bag(stepwise) == whole


def test_table_merges_file_by_file_and_again(spark, odd, scratch):
    """Merging into the hires table file by file, then everything again, gives the one-pass table."""
    lines = landings.landed_lines(spark, odd)
    whole = spark_bag(L.upsert_hires(lines))
    files = [r.file_name for r in lines.select("file_name", "landed_at").distinct().orderBy("landed_at", "file_name").collect()]
    table = f"{scratch}/current"
    for f in files:
        landings.merge_hires_into(spark, lines.where(F.col("file_name") == f), table)
    assert spark_bag(landings.merge_hires_into(spark, lines, table)) == whole
    dims = f"{scratch}/dims"
    landings.merge_dimensions_into(spark, lines, dims)
    again = landings.merge_dimensions_into(spark, lines, dims)
    assert spark_bag(again) == spark_bag(L.upsert_dimensions(lines))


def test_incremental_load_reruns_and_records(spark, sf001, scratch):
    lines = landings.landed_lines(spark, sf001)
    table, loads = f"{scratch}/hires", f"{scratch}/loads"
    after = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    first = spark_bag(landings.load_landed_since(spark, lines, table, loads, after))
    second = spark_bag(landings.load_landed_since(spark, lines, table, loads, after))
    assert first == second == bag(R.landed_since(python_lines(sf001), dt.datetime(2022, 1, 1)))
    assert spark.read.parquet(table).count() == sum(first.values())
    nothing_new = landings.load_landed_since(spark, lines, table, loads)
    assert nothing_new.count() == 0
    marks = spark.read.parquet(loads).collect()
    assert max(r.loaded_through for r in marks) == max(r.landed_at for r in lines.select("landed_at").collect())


@pytest.mark.parametrize("source", ["made_up", "sf0.01"])
def test_current_dimension_orphans(spark, sf001, source):
    if source == "made_up":
        got, lines = spark_bag(landings.landing_orphans(spark.createDataFrame(MADE_UP, SCHEMA))), MADE_UP
    else:
        got, lines = spark_bag(landings.current_dimension_orphans(spark, sf001)), python_lines(sf001)
    dims = {(t, i) for t, i, _, _ in R.upsert_dimensions(lines)}
    want = []
    for ident, name, when, dept, job, f, landed in R.upsert_hires(lines):
        bad_dept = dept is not None and ("departments", dept) not in dims
        bad_job = job is not None and ("jobs", job) not in dims
        if bad_dept or bad_job:
            want.append((ident, name, when, dept, job, f, landed, bad_dept, bad_job))
    assert got == bag(want)
    if source == "made_up":
        assert want


def test_repeated_files_are_compared_line_by_line(spark, monkeypatch):
    """Made-up files whose hashes all agree: only the one with equal lines repeats the first."""
    monkeypatch.setattr(L.F, "xxhash64", lambda *columns: F.lit(1).cast("long"))
    files = {"a.csv": ["1,x", "2,y"], "b.csv": ["1,x", "2,z"], "c.csv": ["1,x", "2,y"], "d.csv": ["1,x"]}
    rows = [
        (name, L.HIRES, i, line, dt.datetime(2024, 1, 1 + day))
        for day, (name, lines) in enumerate(files.items())
        for i, line in enumerate(lines, 1)
    ]
    lines = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in L.repeated_files(lines).collect()] == [("c.csv", "a.csv")]
