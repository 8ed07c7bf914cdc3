"""Everyday inputs at the edges of the landing, loading and export rules. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from loadkit.functions.timestamps import utc_date
from loadkit.operators import cleaning, landing
from loadkit.plans import catalog, landings
from loadkit.plans.hires import validate_hires_against_target
from loadkit.sources import csv
from loadkit.streaming import hires as stream

LINES = "file_name string, target string, line_no int, line string, landed_at timestamp"


def lines(spark, rows):
    day = dt.datetime(2021, 3, 1, 12, 0, 0, 500_000)
    return spark.createDataFrame([(f, t, n, x, day) for f, t, n, x in rows], LINES)


def test_csv_records_follow_one_rule(spark, scratch):
    with open(f"{scratch}/a.csv", "wb") as file:
        file.write(b'1\r\n   \r\n\r\n\n2,b\rc,3,x\n"a\\",1\n"","q,r"\n')
    rows = [tuple(r) for r in csv.read_csv_raw(spark, f"{scratch}/a.csv", num_columns=3).collect()]
    assert rows == [
        ("1", None, None),
        ("   ", None, None),
        ("2", "b\rc", "3"),
        ("a\\", "1", None),
        (None, "q,r", None),
    ]
    assert len(csv.read_csv_raw(spark, f"{scratch}/a.csv").columns) == 4


def test_types_come_from_all_records(spark, scratch):
    with open(f"{scratch}/b.csv", "w") as file:
        file.write("1\n2,b,3,1.5\n3000000000,c,4,2,2021-01-02,2021-01-02T03:04:05Z,true\n")
    schema = csv.infer_csv_schema(spark, f"{scratch}/b.csv")
    assert [f.dataType.simpleString() for f in schema] == [
        *("bigint", "string", "int", "double", "date", "timestamp", "boolean")
    ]
    typed = csv.read_csv_inferred(spark, f"{scratch}/b.csv", names=["a", "b", "c"])
    assert [tuple(r) for r in typed.collect()] == [(1, None, None), (2, "b", 3), (3000000000, "c", 4)]


def test_quote_inside_a_quoted_field_rejects_the_record(spark):
    rows = landing.quarantine(lines(spark, [("f", "hired_employees", 1, '1,"q"r",,1,2')])).collect()
    assert [(r.reason, r.rejected) for r in rows] == [("unclosed_quote", True)]


def test_empty_writes_can_be_read(spark, scratch):
    good = lines(spark, [("f", "hired_employees", 1, "1,a,,1,2")])
    none = landings.load_landed_since(
        spark, good, f"{scratch}/t", f"{scratch}/l", dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    )
    assert none.collect() == [] and "id" in none.columns
    for name, line in (("good", "1,a,,1,2"), ("bad", "x")):
        source = f"{scratch}/{name}"
        lines(spark, [("f", "hired_employees", 1, line)]).write.parquet(source)
        table, rejects = f"{scratch}/{name}-table", f"{scratch}/{name}-rejects"
        stream.ingest_hires(stream.read_landed_stream(spark, source), table, rejects, f"{scratch}/{name}-c")
        assert stream.read_ingested(spark, table).count() == (name == "good")
        assert stream.read_ingested(spark, rejects, stream.QUARANTINE_SCHEMA).count() == (name == "bad")


def test_late_instants_keep_their_day(spark):
    text = ["9999-12-31 23:59:59.999999", "2400-01-01 23:59:59.999999", "1969-12-31 23:59:59.5", "1970-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in text], "t string").select("t", utc_date(F.col("t").cast("timestamp")).cast("string").alias("d"))
    assert all(r.d == r.t[:10] for r in df.collect())


def test_backslash_texts_survive_csv(spark, scratch):
    values = ["\\N", "\\\\N", "\\", "", None, "N"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string")
    csv.write_csv_lossless(df, f"{scratch}/lossless")
    back = csv.read_csv_lossless(spark, f"{scratch}/lossless", df.schema)
    assert [r.s for r in back.orderBy("i").collect()] == values


def test_database_name_is_exact(spark):
    df = spark.createDataFrame([("null",)], "s string")
    for change in (cleaning.escape_null_literal, cleaning.clean_strings):
        assert [change(df, name).first().s for name in ("netezza", "NETEZZA")] == ["null ", "null"]


def test_files_repeat_whatever_their_line_numbers(spark):
    rows = [("a", 0, "x"), ("a", 1, "y"), ("b", 1, "x"), ("b", 5, "y"), ("c", 1, "y"), ("c", 2, "x")]
    found = landing.repeated_files(lines(spark, [(f, "jobs", n, x) for f, n, x in rows])).collect()
    assert [(r.file_name, r.same_as) for r in found] == [("b", "a")]


def test_earlier_results_outlive_later_merges(spark, scratch):
    first = landings.merge_hires_into(spark, lines(spark, [("f1", "hired_employees", 1, "1,a,,1,2")]), f"{scratch}/m")
    for i in (2, 3, 4):
        last = landings.merge_hires_into(
            spark, lines(spark, [(f"f{i}", "hired_employees", 1, f"{i},a,,1,2")]), f"{scratch}/m"
        )
    assert (first.count(), last.count()) == (1, 4)


def test_hires_by_month_and_latency(spark):
    rows = [
        ("h1", "hired_employees", 1, "1,a,2021-02-28T23:59:59Z,1,2"),
        ("h1", "hired_employees", 2, "2,b,2021-02-01T00:00:00Z,1,2"),
        ("h1", "hired_employees", 3, "3,c,,77,2"),
        ("h1", "hired_employees", 4, "x,c,2022-02-01T00:00:00Z,1,2"),
        ("h2", "hired_employees", 1, "4,d,2021-03-01T12:00:01Z,,2"),
        ("h3", "hired_employees", 1, "id,name,datetime,department_id,job_id"),
        ("d", "departments", 1, "1,Ops"),
    ]
    found = {tuple(r) for r in landings.hires_by_month(lines(spark, rows)).collect()}
    assert found == {
        (1, dt.date(2021, 2, 1), True, "Ops", 2),
        (77, None, False, None, 1),
        (None, dt.date(2021, 3, 1), False, None, 1),
    }
    late = {r.file_name: r.latency_seconds for r in landings.file_latency(lines(spark, rows)).collect()}
    assert late == {"h1": 43201, "h2": -1, "h3": None}


def test_catalog_lists_every_column(spark, scratch):
    columns = {"hired_employees": "id long, n string", "jobs": "id int", "departments": "id int", "landed_lines": "line string"}
    for name, schema in {**columns, "people": "name struct<first: string>"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    found = {tuple(r)[:4] for r in catalog.build_column_catalog(spark, scratch).collect()}
    nested = next(r for r in found if r[0] == "people")
    assert json.loads(nested[3])["fields"] == [{"name": "first", "type": "string", "nullable": True, "metadata": {}}]
    assert found - {nested} == {
        ("hired_employees", 1, "id", '"long"'),
        ("hired_employees", 2, "n", '"string"'),
        ("jobs", 1, "id", '"integer"'),
        ("departments", 1, "id", '"integer"'),
        ("landed_lines", 1, "line", '"string"'),
    }


def test_hires_differ_from_their_target_in_the_id_type(spark, sf0001):
    rows = validate_hires_against_target(spark, sf0001).collect()
    assert {(r.side, r.column_name, r.data_type, r.names_ok, r.fields_ok) for r in rows} == {
        ("source", "id", "bigint", True, False),
        ("target", "id", "int", True, False),
    }
