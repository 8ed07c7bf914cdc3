"""Landed CSV files read as numbered lines, in batch and as a stream, with many splits per file."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loadkit.operators import landing as L
from loadkit.sources.landing import landed_text_stream, number_landed_lines, read_landed_files
from loadkit.streaming import hires as SH
from tests.compare import spark_rows

# Made-up landed hire files: CRLF and LF line ends, a header, an empty line, a
# quoted comma, an unclosed quote and a correction in a later file.
FILES = {
    "2021/11/07/hires_1.csv": (
        dt.datetime(2021, 11, 8, 1, 0, 0),
        "id,name,datetime,department_id,job_id\r\n"
        + "".join(f"{i},Name {i},2021-11-07T02:48:{i % 60:02d}Z,{i % 12 + 1},{i % 183 + 1}\r\n" for i in range(1, 400))
        + '400,"Ruiz, Ana",2021-11-07T02:48:42Z,3,47\r\n\r\n401,"Kim,2021-11-07T02:48:42Z,3,47',
    ),
    "2021/11/09/hires_2.csv": (
        dt.datetime(2021, 11, 10, 1, 0, 0),
        "".join(f"{i},Other {i},,,\n" for i in range(300, 700)),
    ),
}


def _write(root):
    expected = []
    for name, (landed, text) in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(text.encode())
        stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
        parts = text.split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        expected += [(name, "hired_employees", i + 1, line, landed) for i, line in enumerate(parts)]
    return expected


@pytest.fixture()
def small_splits(spark):
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    for k in keys:
        spark.conf.set(k, "1024")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_numbered_lines_match_files(spark, scratch, small_splits):
    expected = _write(f"{scratch}/landing")
    got = read_landed_files(spark, f"{scratch}/landing/*/*/*/*.csv", "hired_employees", root=f"file:{scratch}/landing")
    assert spark_rows(got) == spark_rows(spark.createDataFrame(expected, got.schema))


def test_stream_of_csv_files(spark, scratch, small_splits):
    expected = _write(f"{scratch}/landing")
    want = L.accepted_hires(spark.createDataFrame(expected, "file_name string, target string, line_no int, line string, landed_at timestamp"))
    root = f"file:{scratch}/landing"
    stream = landed_text_stream(spark, f"{scratch}/landing/*/*/*/*.csv", max_files_per_trigger=1)
    SH.ingest_hires(
        stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck",
        prepare=lambda batch: number_landed_lines(batch, "hired_employees", root),
    )
    assert spark_rows(SH.read_ingested(spark, f"{scratch}/t")) == spark_rows(want.drop("landed_at"))
