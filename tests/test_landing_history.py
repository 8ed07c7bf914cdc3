"""Histories, published names, lost hires, column profiles and nightly loads against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadkit.operators import landing as L
from loadkit.plans import landings, nightly
from loadkit.sources.snapshots import read_snapshot
from loadkit.streaming.hires import SNAPSHOT_SCHEMA
from tests import landing_reference as R
from tests.test_landing import MADE_UP, SCHEMA, bag, python_lines, spark_bag

MANIFEST = [("hired_employees", L.HIRE_COLUMNS), ("jobs", ["id", "job"]), ("departments", ["id", "department"]), ("none", ["a"])]


@pytest.fixture(params=["made_up", "sf0.01", "odd"])
def landing(request, spark, data_root):
    """The landing zone as a DataFrame and as Python tuples."""
    if request.param == "made_up":
        return spark.createDataFrame(MADE_UP, SCHEMA), MADE_UP
    folder = f"{data_root}/{request.param}"
    return landings.landed_lines(spark, folder), python_lines(folder)


def dimension_records(lines):
    """(target, id, landed_at, file_name, line_no, name) of accepted records, and the rejected count per key."""
    accepted, rejected = [], []
    for file_name, target, line_no, line, landed in lines:
        if target in L.DIMENSIONS and R.record(line) != "":
            fields, unclosed = R.split_fields(R.record(line))
            ident = None if unclosed or len(fields) != 2 else R.as_int(fields[0], R.INT32)
            if ident is None:
                rejected.append((target, landed))
            else:
                accepted.append((target, ident, landed, file_name, line_no, fields[1] or None))
    return accepted, rejected


def history(lines):
    records = defaultdict(dict)
    for file_name, line_no, landed, ident, *values in sorted(R.accepted(lines), key=lambda r: (r[2], r[0], r[1])):
        records[ident][landed] = values
    out = []
    for ident, landed in records.items():
        kept = []
        for when, values in sorted(landed.items()):
            if not kept or kept[-1][1] != values:
                kept.append((when, values))
        ends = [when for when, _ in kept[1:]] + [None]
        out += [(ident, when, end, *values) for (when, values), end in zip(kept, ends, strict=True)]
    return out


def test_versions(landing):
    df, lines = landing
    assert spark_bag(L.versions(L.accepted_hires(df), ["id"], L.HIRE_COLUMNS[1:])) == bag(history(lines))


def test_published_names(landing):
    df, lines = landing
    records = defaultdict(list)
    for target, ident, *rest in dimension_records(lines)[0]:
        records[target, ident].append(tuple(rest))
    for found in records.values():
        found.sort(key=lambda r: r[:3])

    def name(target, ident, at=dt.datetime.max):
        found = [r[3] for r in records[target, ident] if at is not None and r[0] <= at]
        return found[-1] if found else None

    want = [
        (i, n, at, name("departments", d), name("jobs", j), name("departments", d, at), name("jobs", j, at))
        for i, n, at, d, j, _, _ in R.upsert_hires(lines)
    ]
    assert spark_bag(landings.hires_with_names(df)) == bag(want)


def test_lost_hires(landing):
    df, lines = landing
    kept = {row[0] for row in R.upsert_hires(lines)}
    lost = defaultdict(list)
    for file_name, line_no, line, landed, record in R.hire_records(lines):
        reason, rejected, _ = R.check_hire(record)
        ident = R.as_int(record.split(",")[0], R.INT64)
        if rejected and ident is not None and ident not in kept:
            lost[ident].append((landed, file_name, line_no, line, reason))
    want = [(ident, len(found), *max(found)[1:]) for ident, found in lost.items()]
    assert want and spark_bag(L.lost_hires(df)) == bag(want)


def test_column_profile(spark, landing):
    df, lines = landing
    values = defaultdict(list)
    for _, target, _, line, _ in lines:
        fields, unclosed = R.split_fields(R.record(line))
        if R.record(line) != "" and not unclosed and len(fields) == len(dict(MANIFEST)[target]):
            for place, value in enumerate(fields, 1):
                values[target, place].append(value)
    want = []
    for table, columns in MANIFEST:
        for place, column in enumerate(columns, 1):
            found = values[table, place]
            filled = [v for v in found if v]
            want.append((
                table, place, column, len(found), len(found) - len(filled), len(set(filled)),
                max(map(len, filled), default=None),
                sum(R.as_int(v, R.INT64) is not None for v in filled),
                sum(R.as_instant(v) is not None for v in filled),
            ))
    manifest = spark.createDataFrame(MANIFEST, "table_name string, columns array<string>")
    assert spark_bag(L.profile_columns(df, manifest)) == bag(want)


def nights(lines):
    """The load log, by replaying the nights one after another."""
    records = defaultdict(list)
    rejected, files = defaultdict(int), defaultdict(set)
    for file_name, target, _, _, landed in lines:
        files[landed.date(), target].add(file_name)
    for file_name, line_no, landed, ident, *values in R.accepted(lines):
        records[landed.date(), L.HIRES].append(((landed, file_name, line_no), ident, values))
    for _, _, _, landed, record in R.hire_records(lines):
        rejected[landed.date(), L.HIRES] += R.check_hire(record)[1]
    accepted_names, rejected_names = dimension_records(lines)
    for target, ident, landed, file_name, line_no, name in accepted_names:
        records[landed.date(), target].append(((landed, file_name, line_no), ident, [name]))
    for target, landed in rejected_names:
        rejected[landed.date(), target] += 1
    tables, out = defaultdict(dict), []
    for night, target in sorted(files):
        table, found = tables[target], records[night, target]
        new = {ident: values for _, ident, values in sorted(found, key=lambda r: r[0])}
        inserted = sum(i not in table for i in new)
        unchanged = sum(i in table and table[i] == v for i, v in new.items())
        table.update(new)
        out.append((
            night, target, len(files[night, target]), len(found), rejected[night, target],
            inserted, len(new) - inserted - unchanged, unchanged,
        ))
    return out


def test_nightly_load(spark, landing, scratch):
    df, lines = landing
    assert spark_bag(nightly.load_nights(spark, df, scratch)) == bag(nights(lines))


def test_nightly_load_in_steps_with_a_stop(spark, odd, scratch, monkeypatch):
    """Loads on several days, one of which stops before its log is written, equal one load of everything."""
    df, lines = landings.landed_lines(spark, odd), python_lines(odd)
    days = sorted({line[4].date() for line in lines})
    first, second = days[len(days) // 3], days[2 * len(days) // 3]

    def until(day):
        return df.where(F.col("landed_at") < F.lit(f"{day} 00:00:00").cast("timestamp"))

    nightly.load_nights(spark, until(first), scratch)
    write = nightly.write_snapshot

    def stop_at_log(spark, table, *rest):
        if table.endswith("/log"):
            raise RuntimeError("stopped")
        return write(spark, table, *rest)

    monkeypatch.setattr(nightly, "write_snapshot", stop_at_log)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.load_nights(spark, until(second), scratch)
    monkeypatch.undo()
    nightly.load_nights(spark, until(second), scratch)
    log = nightly.load_nights(spark, df, scratch)
    assert spark_bag(log) == bag(nights(lines))
    assert spark_bag(nightly.load_nights(spark, df, scratch)) == bag(nights(lines))
    current = read_snapshot(spark, f"{scratch}/hires", SNAPSHOT_SCHEMA).drop("line_no")
    assert spark_bag(current) == bag(R.upsert_hires(lines))
    rejected = spark.read.parquet(f"{scratch}/quarantine").count()
    assert rejected == sum(night[4] for night in nights(lines))


def test_manifest_columns_match(data_root):
    manifest = pq.read_table(f"{data_root}/sf0.01/load_manifest.parquet").to_pylist()
    assert {r["table_name"]: len(r["columns"]) for r in manifest} == {t: len(c) for t, c in MANIFEST if t != "none"}


def current(lines):
    """id -> (values, file) of the last accepted record."""
    ordered = sorted(R.accepted(lines), key=lambda r: (r[2], r[0], r[1]))
    return {ident: (tuple(values), file_name) for file_name, _, _, ident, *values in ordered}


def test_rollback_takes_any_one_file_back(landing):
    df, lines = landing
    plan = defaultdict(list)
    for row in L.rollback_plan(df).collect():
        plan[row.file_name].append(row)
    hires = current(lines)
    files = sorted({line[0] for line in lines if line[1] == L.HIRES})
    for file_name in files[:: max(1, len(files) // 25)]:
        left = {ident: values for ident, (values, _) in hires.items()}
        for row in plan[file_name]:
            if row.action == "delete":
                del left[row.id]
            else:
                left[row.id] = (row.name, row.datetime, row.department_id, row.job_id)
        without = current([line for line in lines if line[0] != file_name])
        assert {i: tuple(map(str, v)) for i, v in left.items()} == {i: tuple(map(str, v)) for i, (v, _) in without.items()}


def test_anonymous_groups(landing):
    df, lines = landing
    left = [(v[2], v[3], v[1] and v[1].date().replace(day=1)) for v, _ in current(lines).values()]
    year = lambda day: day and day.replace(month=1)
    levels = [
        lambda d, j, m: (d, j, m), lambda d, j, m: (d, j, year(m)), lambda d, j, m: (d, None, year(m)),
        lambda d, j, m: (d, None, None), lambda d, j, m: (None, None, None),
    ]
    want = set()
    for level, key in enumerate(levels, 1):
        groups = defaultdict(list)
        for hire in left:
            groups[key(*hire)].append(hire)
        want |= {(level, *k, len(g)) for k, g in groups.items() if len(g) >= 5}
        left = [hire for g in groups.values() if len(g) < 5 for hire in g]
    hires = L.upsert_hires(df)
    assert {tuple(r.asDict()[c] for c in ("level", "department_id", "job_id", "period", "hires"))
            for r in L.anonymous_groups(hires, F.to_date("datetime")).collect()} == want
