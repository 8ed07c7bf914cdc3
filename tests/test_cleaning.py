"""String cleaning, null escaping, timestamp flooring and load stamps on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadkit.operators import cleaning as C
from loadkit.plans.hires import instant_literal

DIRTY = StructType(
    [
        StructField("id", IntegerType()),
        StructField("s", StringType()),
        StructField("nested", StructType([StructField("inner", StringType())])),
    ]
)

# Made-up strings with control, format and whitespace characters.
ROWS = [
    (1, "a\x07b", "ab", "ab"),
    (2, "a​b", "ab", "ab"),
    (3, "a\tb\nc", "abc", "abc"),
    (4, "a\U0001F600b", "a\U0001F600b", "a\U0001F600b"),
    (5, "null", "null", "null "),
    (6, "nu​ll", "null", "null "),
    (7, "NULL", "NULL", "NULL"),
    (8, "", "", ""),
    (9, None, None, None),
    (10, "a b", "a b", "a b"),
]


def _dirty(spark):
    return spark.createDataFrame([(i, s, (s,)) for i, s, _, _ in ROWS], DIRTY)


def test_strip_non_printable(spark):
    out = {r.id: r for r in C.strip_non_printable(_dirty(spark)).collect()}
    for i, _, stripped, _ in ROWS:
        assert out[i].s == stripped
        assert out[i].nested.inner == [r for r in ROWS if r[0] == i][0][1]


def test_keep_whitespace(spark):
    out = {r.id: r.s for r in C.strip_non_printable(_dirty(spark), keep_whitespace=True).collect()}
    assert out[3] == "a\tb\nc"
    assert out[1] == "ab"


def test_clean_strings_netezza(spark):
    out = {r.id: r.s for r in C.clean_strings(_dirty(spark), "netezza").collect()}
    for i, _, _, cleaned in ROWS:
        assert out[i] == cleaned


def test_clean_strings_is_idempotent(spark):
    once = C.clean_strings(_dirty(spark), "netezza")
    twice = C.clean_strings(once, "netezza")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.columns == _dirty(spark).columns


def test_escape_only_for_netezza(spark):
    df = _dirty(spark)
    assert C.escape_null_literal(df, "sqlserver") is df
    out = {r.id: r.s for r in C.escape_null_literal(df, "netezza").collect()}
    assert out[5] == "null " and out[7] == "NULL" and out[9] is None and out[6] == "nu​ll"


TIMES = StructType(
    [
        StructField("t", TimestampType()),
        StructField("n", TimestampNTZType()),
        StructField("d", DateType()),
    ]
)


def _times(spark):
    rows = [
        (instant_literal(dt.datetime(2021, 11, 7, 2, 48, 42, 987654, tzinfo=dt.timezone.utc)),
         "2024-03-10 02:30:00.5", "2021-01-01"),
        (instant_literal(dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc)),
         "1969-12-31 23:59:59.5", "1969-12-31"),
        (F.lit(None).cast("timestamp"), None, None),
    ]
    frames = [
        spark.range(1).select(t.alias("t"), F.lit(n).cast("timestamp_ntz").alias("n"), F.lit(d).cast("date").alias("d"))
        for t, n, d in rows
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unix(ts):
    return None if ts is None else ts.replace(tzinfo=dt.timezone.utc).timestamp()


def _check_truncation(spark):
    out = C.truncate_timestamps(_times(spark))
    assert out.schema == _times(spark).schema
    rows = out.select(F.unix_micros("t").alias("t"), F.col("n").cast("string").alias("n"), "d").collect()
    got = sorted(rows, key=lambda r: (r.t is None, r.t or 0))
    assert got[0].t == -1_000_000 and got[0].n == "1969-12-31 23:59:59"
    assert got[1].t == 1636253322_000_000 and got[1].n == "2024-03-10 02:30:00"
    assert got[2].t is None and got[2].n is None
    assert str(got[0].d) == "1969-12-31"


def test_truncate_timestamps_in_utc(spark):
    _check_truncation(spark)


def test_truncate_timestamps_in_another_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        _check_truncation(spark)
        text = C.truncate_timestamps(_times(spark), as_string=True).collect()
        assert sorted(r.t for r in text if r.t) == ["1969-12-31 23:59:59", "2021-11-07 02:48:42"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_truncate_is_idempotent(spark):
    once = C.truncate_timestamps(_times(spark))
    assert sorted(map(str, once.collect())) == sorted(map(str, C.truncate_timestamps(once).collect()))


def test_add_job_ts(spark):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    ts = dt.datetime(2024, 1, 15, 10, 30, 0, 123456, tzinfo=dt.timezone.utc)
    out = C.add_job_ts(df, instant_literal(ts))
    assert out.columns == ["id", "JOB_TS"]
    assert {r[0] for r in out.select(F.unix_micros("JOB_TS")).collect()} == {1705314600123456}
    has = spark.createDataFrame([(1, None)], "id int, Job_Ts timestamp")
    assert C.add_job_ts(has) is has
    clock = C.add_job_ts(df).select("JOB_TS").distinct().count()
    assert clock == 1
