"""Physical plans: pruned and filtered scans, one parse per record, partial steps, broadcasts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from loadkit.functions.records import csv_fields, has_unclosed_quote
from loadkit.operators import landing as L
from loadkit.plans import hires, landings, words
from loadkit.plans.hires import instant_literal
from tests import landing_reference as R


def _plan(df):
    """The final adaptive plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_landed_since_pushes_filter_to_scan(spark, sf0001):
    after = instant_literal(dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc))
    df = L.landed_since(landings.landed_lines(spark, sf0001), after)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(landed_at)" in plan and "GreaterThan(landed_at" in plan


def test_record_parsed_once(spark, sf0001):
    plan = _plan(landings.quarantine_landed_hire_lines(spark, sf0001))
    assert plan.count("regexp_extract_all") == 1


def test_per_book_top_words_limits_before_shuffle(spark, sf0001):
    plan = _plan(words.top_words_per_book(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_orphans_broadcast_small_references(spark, sf0001):
    plan = _plan(hires.orphan_hire_references(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 2


def test_word_count_has_partial_aggregate_and_no_python(spark, sf0001):
    plan = _plan(words.word_count_all(spark, sf0001))
    assert "partial_count" in plan
    assert "Python" not in plan


def test_hires_jobs_read_only_needed_columns(spark, sf0001):
    plan = _plan(hires.latest_hire_time(spark, sf0001))
    assert "ReadSchema: struct<datetime:timestamp>" in plan


def test_field_splitting_on_random_records(spark):
    """Random records over a small alphabet split the same way as the plain-Python rules."""
    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', '\r', 'é']
    records = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, r string")
    got = {
        row.i: (list(row.f), row.u)
        for row in df.select("i", csv_fields(F.col("r")).alias("f"), has_unclosed_quote(csv_fields(F.col("r"))).alias("u")).collect()
    }
    for i, rec in enumerate(records):
        fields, unclosed = R.split_fields(rec)
        assert got[i][1] == unclosed, rec
        if not unclosed:
            values = [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in got[i][0]]
            assert values == fields, rec
