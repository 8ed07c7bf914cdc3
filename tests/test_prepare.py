"""Preparing raw hire records for a load: cleaning, stamping, typing, drift, export and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadkit.plans.prepare import LOAD_TARGET, prepare_for_load

# Made-up raw records as a headerless CSV read gives them: a header, dirty text,
# the text null, a bad date, a float-looking id and missing fields.
RAW = [
    ("id", "name", "datetime", "department_id", "job_id"),
    ("1", "Ana\x07 Ruiz", "2021-11-07T02:48:42Z", "3", "47"),
    (" 2 ", "null", " 2021-11-07T02:48:42Z ", "7.0", None),
    ("3", "nu​ll", "2021-02-30T00:00:00Z", "12a", "5"),
    ("4", None, None, None, None),
]
LOAD_TIME = dt.datetime(2024, 1, 15, 10, 30, 0, 987654, tzinfo=dt.timezone.utc)


def test_prepare_for_load(spark, scratch):
    raw = spark.createDataFrame(RAW, "id string, name string, datetime string, department_id string, job_id string")
    first = prepare_for_load(spark, raw, scratch, LOAD_TIME)
    rows = {r.id: r for r in first.rows.collect()}
    assert first.rows.schema.fieldNames() == LOAD_TARGET.fieldNames()
    assert first.rows_read == first.rows_written == len(RAW)
    assert None in rows and rows[None].name == "name"
    assert rows[1].name == "Ana Ruiz" and rows[1].department_id == 3 and rows[1].job_id == 47
    assert rows[2].name == "null " and rows[2].department_id is None
    assert rows[2].datetime == dt.datetime(2021, 11, 7, 2, 48, 42)
    assert rows[3].name == "null " and rows[3].datetime is None and rows[3].department_id is None
    assert {r.JOB_TS for r in rows.values()} == {dt.datetime(2024, 1, 15, 10, 30, 0)}
    before = {(r.side, r.column_name, r.data_type) for r in first.drift_before.collect()}
    assert ("source", "id", "string") in before and ("target", "id", "bigint") in before
    assert first.drift_after.count() == 0
    second = prepare_for_load(spark, raw, scratch, LOAD_TIME)
    assert first.export_path == f"{scratch}/hired_employees.csv" and second.export_path != first.export_path
    assert second.rows.count() == len(RAW)
    assert first.rows.where(F.col("id") == 1).count() == 1
