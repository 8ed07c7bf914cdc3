"""CSV exports, round trips, counted loads, catalog tables and text files."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from loadkit.plans import exports
from loadkit.sources import csv as CSV
from loadkit.sources.loads import ManifestEntry, counted_load, load_tables
from loadkit.sources.tables import ensure_catalog_database, overwrite_table, read_table
from tests.compare import spark_rows


def _data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "part-*")) if not p.endswith(".crc")]


def _digest(folder):
    h = hashlib.sha256()
    for p in sorted(glob.glob(os.path.join(folder, "*"))):
        h.update(os.path.basename(p).encode())
        with open(p, "rb") as f:
            h.update(f.read())
    return h.hexdigest()


# Made-up values that default CSV options would alter: spaces, empty text, the
# text null, line breaks, quotes, commas, tabs, carriage returns and emoji.
AWKWARD = [
    (1, "null ", dt.datetime(2021, 1, 1, 0, 0, 0, 123456)),
    (2, " x", dt.datetime(1969, 12, 31, 23, 59, 59, 500000)),
    (3, "", None),
    (4, None, dt.datetime(2100, 1, 1)),
    (5, "a\nb", dt.datetime(2021, 1, 1)),
    (6, 'q"r,s', dt.datetime(2021, 1, 1)),
    (7, "\ttab\r", dt.datetime(2021, 1, 1)),
    (8, "null", dt.datetime(2021, 1, 1)),
    (9, "e\U0001F600 ", dt.datetime(2021, 1, 1)),
]


def test_lossless_round_trip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "id int, s string, t timestamp")
    folder = CSV.write_csv_lossless(df.repartition(3), f"{scratch}/rt")
    back = CSV.read_csv_lossless(spark, folder, df.schema)
    assert spark_rows(back) == spark_rows(df)


def test_default_options_lose_values(spark, scratch):
    df = spark.createDataFrame(AWKWARD[:3], "id int, s string, t timestamp")
    folder = CSV.write_csv_single(df.select("id", "s"), f"{scratch}/plain")
    back = {r._c0: r._c1 for r in spark.read.csv(folder).collect()}
    assert back == {"1": "null", "2": "x", "3": None}


def test_hires_round_trip(spark, odd, scratch):
    got = exports.csv_round_trip_hires(spark, odd, scratch)
    want = spark.read.parquet(f"{odd}/hired_employees.parquet")
    assert spark_rows(got) == spark_rows(want)


def test_single_export_has_one_file(spark, sf001, scratch):
    out = exports.write_csv_single_export(spark, sf001, scratch)
    assert len(_data_files(f"{scratch}/departments")) == 1
    want = spark.read.parquet(f"{sf001}/departments.parquet").select(
        F.col("id").cast("string").alias("_c0"), F.col("department").alias("_c1")
    )
    assert spark_rows(out) == spark_rows(want)


def test_no_clobber_keeps_first_export(spark, sf001, scratch):
    jobs = spark.read.parquet(f"{sf001}/jobs.parquet")
    first = CSV.write_csv_no_clobber(jobs, scratch, "dims")
    before = _digest(first)
    second = CSV.write_csv_no_clobber(jobs.limit(3), scratch, "dims")
    assert first == f"{scratch}/dims.csv" and second != first and second.startswith(f"{scratch}/dims-")
    assert _digest(first) == before
    both = exports.write_csv_no_clobber(spark, sf001, f"{scratch}/again")
    assert both.where("export_no = 1").count() == jobs.count()
    assert both.where("export_no = 2").count() == spark.read.parquet(f"{sf001}/departments.parquet").count()


def test_no_clobber_keeps_labels_as_they_are(spark, scratch):
    labels = ['VP "East", Asia', '"', 'a\\"b', "\\N", " padded ", "", None, "two\nlines", "x,y"]  # made up for the test
    for table, column in (("jobs", "job"), ("departments", "department")):
        rows = spark.createDataFrame(list(enumerate(labels)), f"id int, {column} string")
        rows.write.parquet(f"{scratch}/in/{table}.parquet")
    got = exports.write_csv_no_clobber(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted(got) == [(n, i, label) for n in (1, 2) for i, label in enumerate(labels)]


def test_counted_load(spark, odd, scratch):
    hires = spark.read.parquet(f"{odd}/hired_employees.parquet")
    read, written = counted_load(
        hires,
        lambda df: df.where(F.col("department_id").isNotNull()),
        lambda df: CSV.write_csv_lossless(df, f"{scratch}/counted"),
    )
    assert read == hires.count()
    assert written == hires.where("department_id IS NOT NULL").count()
    assert spark.read.csv(f"{scratch}/counted", multiLine=True).count() == written


def test_catalog_overwrite_replaces_rows(spark, sf001, scratch):
    ensure_catalog_database(spark, "loadkit_test", f"{scratch}/db")
    jobs = spark.read.parquet(f"{sf001}/jobs.parquet")
    overwrite_table(jobs.select((F.col("id") + 1000).alias("id"), "job"), "loadkit_test.jobs")
    overwrite_table(jobs, "loadkit_test.jobs")
    assert spark_rows(read_table(spark, "loadkit_test.jobs")) == spark_rows(jobs)


def test_load_tables_from_csv(spark, scratch):
    spark.sql("DROP DATABASE IF EXISTS loadkit_load CASCADE")
    ensure_catalog_database(spark, "loadkit_load", f"{scratch}/db")
    # Made-up landed files: CRLF line ends, a quoted comma, an empty line, no final
    # line end, and a department file with too many and too few fields.
    os.makedirs(f"{scratch}/in/jobs")
    with open(f"{scratch}/in/jobs/jobs.csv", "wb") as f:
        f.write(b"1,Clerk\r\n2,\"Lead, Data\"\r\n\r\n3,Analyst")
    os.makedirs(f"{scratch}/in/depts")
    with open(f"{scratch}/in/depts/d.csv", "wb") as f:
        f.write(b"1,Ops,extra\n2\n")
    entries = [
        ManifestEntry("jobs", 1, ["id", "job"], "loadkit_load", [f"{scratch}/in/jobs"]),
        ManifestEntry("departments", 2, ["id", "department"], "loadkit_load", [f"{scratch}/in/depts"]),
    ]
    result = {r.table_name: (r.rows_read, r.rows_written) for r in load_tables(spark, entries).collect()}
    assert result == {"jobs": (3, 3), "departments": (2, 2)}
    jobs = read_table(spark, "loadkit_load.jobs")
    assert jobs.columns == ["id", "job"]
    assert sorted(jobs.collect()) == [(1, "Clerk"), (2, "Lead, Data"), (3, "Analyst")]
    again = {r.table_name: r.rows_written for r in load_tables(spark, entries).collect()}
    assert again == {"jobs": 3, "departments": 2}
    for load_id in ("a", "b", "b"):
        load_tables(spark, entries, history=f"{scratch}/history", load_id=load_id)
    logged = spark.read.parquet(f"{scratch}/history")
    assert sorted((r.load_id, r.table_name, r.rows_read) for r in logged.collect()) == [
        ("a", "departments", 2), ("a", "jobs", 3), ("b", "departments", 2), ("b", "jobs", 3)
    ]
    with pytest.raises(Exception):
        load_tables(spark, [ManifestEntry("x", 1, ["a"], "loadkit_load", [f"{scratch}/missing"])])


def test_single_export_in_order(spark, sf001, scratch):
    jobs = spark.read.parquet(f"{sf001}/jobs.parquet")
    folder = CSV.write_csv_single(jobs.repartition(4), f"{scratch}/ordered", order_by=["id"])
    with open(_data_files(folder)[0], encoding="utf-8") as f:
        ids = [int(line.split(",", 1)[0]) for line in f.read().splitlines()]
    assert ids == sorted(r.id for r in jobs.collect())


def test_load_resolves_inputs_before_writing(spark, scratch):
    """A missing input fails the load before any table is replaced."""
    spark.sql("DROP DATABASE IF EXISTS loadkit_resolve CASCADE")
    ensure_catalog_database(spark, "loadkit_resolve", f"{scratch}/db")
    # Made-up landed file for the one table that exists.
    os.makedirs(f"{scratch}/in/jobs")
    with open(f"{scratch}/in/jobs/jobs.csv", "wb") as f:
        f.write(b"1,Clerk\n2,Analyst\n")
    jobs = ManifestEntry("jobs", 1, ["id", "job"], "loadkit_resolve", [f"{scratch}/in/jobs"])
    load_tables(spark, [jobs])
    before = spark_rows(read_table(spark, "loadkit_resolve.jobs"))
    with open(f"{scratch}/in/jobs/jobs.csv", "wb") as f:
        f.write(b"9,Changed\n")
    missing = ManifestEntry("departments", 2, ["id", "department"], "loadkit_resolve", [f"{scratch}/none"])
    with pytest.raises(Exception):
        load_tables(spark, [jobs, missing])
    assert spark_rows(read_table(spark, "loadkit_resolve.jobs")) == before
