"""Headcounts and held hires kept from streams, against plain Python over all records at once."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from loadkit.operators import landing as L
from loadkit.streaming import headcount as SC
from loadkit.streaming import held as SD
from loadkit.streaming import hires as SH
from tests.test_streams import _forget_last_batch, _stage

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _made_up_files(spark, seed=3, files=12):
    """Hire and department files made up for the test, with resent, rejected and unknown records."""
    rng = random.Random(seed)
    rows = []
    for number in range(files):
        landed = START + dt.timedelta(hours=number // 2, microseconds=number // 2)
        for line_no in range(1, 15):
            department = rng.choice(["", "1", "2", "3", "4", "99", "x"])
            line = f"{rng.randrange(9)},N,2024-01-01T00:00:00Z,{department},1" if rng.random() > 0.1 else "bad,line"
            rows.append((f"h{number:02}.csv", L.HIRES, line_no, line, landed))
        if number % 2:
            for line_no in range(1, 6):
                line = rng.choice([f"{rng.randrange(1, 5)},D{number}-{line_no}", "2,", "header,name"])
                rows.append((f"d{number:02}.csv", "departments", line_no, line, landed))
    rows.append(("d_jobs.csv", "jobs", 1, "1,Not a department", START))
    return spark.createDataFrame(rows, SH.LANDED_LINES_SCHEMA)


def _names(lines, target):
    rows = lines.where(F.col("target") == target).select("file_name", "landed_at").distinct()
    return [r.file_name for r in rows.orderBy("landed_at", "file_name").collect()]


def _headcount(lines):
    current, begun, moved_in, moved_out = {}, Counter(), Counter(), Counter()
    for r in L.accepted_hires(lines).orderBy(*L.LANDING_ORDER).collect():
        if r.id not in current:
            begun[r.department_id] += 1
        elif current[r.id] != r.department_id:
            moved_in[r.department_id] += 1
            moved_out[current[r.id]] += 1
        current[r.id] = r.department_id
    now = Counter(current.values())
    return {(d, now[d], begun[d], moved_in[d], moved_out[d]) for d in {*begun, *moved_in}}


def test_headcount_in_any_order_with_replays(spark, scratch, monkeypatch):
    monkeypatch.setattr(SC, "BLOCK_LINES", 4)
    lines = _made_up_files(spark)
    files = _names(lines, L.HIRES)
    for case, waves in enumerate(([files[:5], files[5:]], [files[7:], files[:7]])):
        source, table, checkpoint = (f"{scratch}/{case}-{x}" for x in ("src", "t", "ck"))
        for wave, chunk in enumerate(waves):
            _stage(lines, chunk, source, wave)
            SC.keep_headcount(SH.read_landed_stream(spark, f"{source}/*", 4), table, checkpoint, keep_snapshots=2)
        _forget_last_batch(checkpoint)
        SC.keep_headcount(SH.read_landed_stream(spark, f"{source}/*", 4), table, checkpoint)
        assert {tuple(r) for r in SC.read_headcount(spark, table).collect()} == _headcount(lines)
    assert SC.read_headcount(spark, f"{scratch}/never_written").count() == 0


def test_a_new_file_changes_only_the_steps_next_to_it(spark):
    schema = "id long, landed_at timestamp, file_name string, first int, last int, new boolean"
    files = [(1, START + dt.timedelta(hours=n), f"f{n}", n, n, n == 5) for n in range(8)]
    steps = SC._changed_steps(spark.createDataFrame(files, schema)).collect()
    assert sorted((r.first, r.before.last, r.sign) for r in steps) == [(5, 4, 1), (6, 4, -1), (6, 5, 1)]


def _released(lines):
    records = L.parse_dimension_records(lines.where("target = 'departments'")).orderBy(*L.LANDING_ORDER).collect()
    rows = []
    for hire in L.accepted_hires(lines).collect():
        named = [r for r in records if r.id == hire.department_id]
        if named:
            at = max(hire.landed_at, named[0].landed_at)
            name = [r.name for r in named if r.landed_at <= at][-1]
            rows.append((hire.file_name, hire.line_no, hire.id, hire.department_id, name, at))
    return sorted(rows, key=lambda row: row[:2])


def test_hires_are_held_whichever_stream_is_ahead(spark, scratch):
    lines = _made_up_files(spark)
    hires, departments = _names(lines, L.HIRES), _names(lines, "departments")
    last = lines.agg(F.max("landed_at")).first()[0]
    want = _released(lines)
    assert want and len({row[4] for row in want}) > 4
    for case, (h, d) in enumerate(((6, 2), (len(hires), 1), (1, len(departments)))):
        folder = f"{scratch}/{case}-held"
        for wave, through in ((0, None), (1, last), (2, last)):
            for name, files, cut, take in (
                ("h", hires, h, SD.take_in_hires),
                ("d", departments, d, SD.take_in_departments),
            ):
                source = f"{scratch}/{case}-{name}"
                _stage(lines, [files[:cut], files[cut:], []][wave], source, wave)
                take(SH.read_landed_stream(spark, f"{source}/*", 3), folder)
                if wave == 1:
                    _forget_last_batch(f"{folder}/progress/{'hires' if name == 'h' else 'departments'}")
            SD.release_hires(spark, folder, through)
            if wave == 0:
                early = {tuple(r) for r in SD.read_released_hires(spark, folder).collect()}
                assert early <= set(want) and len(early) < len(want)
        assert sorted((tuple(r) for r in SD.read_released_hires(spark, folder).collect()), key=lambda row: row[:2]) == want


def test_nothing_to_release(spark, scratch):
    SD.release_hires(spark, f"{scratch}/held")
    SD.release_hires(spark, f"{scratch}/held", START)
    assert SD.read_released_hires(spark, f"{scratch}/held").count() == 0
