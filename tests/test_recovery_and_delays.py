"""Recovered hire records and landing delays against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from loadkit.operators import delays
from loadkit.operators import landing as L
from loadkit.operators.recovery import file_separators, reread_hires
from loadkit.plans import landings
from tests import landing_reference as R
from tests.test_landing import MADE_UP, SCHEMA, _naive, bag, spark_bag

DAY = dt.datetime(2022, 3, 1)
TAIL = "Kim,2021-11-07T02:48:42Z,3,47"
# Made-up files with other separators, stray quotes and records that no reading can save.
DAMAGED = [
    (f"h/{name}.csv", L.HIRES, n, line, DAY)
    for name, lines in {
        "semicolon": [
            f"1;{TAIL}".replace(",", ";"), '2;"Ruiz; Ana";;3;4\r', '3;"Ruiz;;3;4', "4,in commas,,3,4", "id;name;datetime;department_id;job_id",
            "5;too;few", "", "x;no id;;1;2", '"6";"a"b";;"1";2',
        ],
        "tab": ["1\tKim\t\t3\t4", "2\tLee, Jo\t\t\t\r"],
        "bar": ["1|Kim||3|4"],
        "comma": [f'1,"{TAIL}', '2,"Kim" Lee,,3,4', '3,"Lee, Jo,,3,4', f"4,{TAIL}", "5;Kim;;3;4"],
        "tie": ["1,Kim,,3,4", "2;Lee;;3;4"],
        "hopeless": ["no hires here", '"'],
    }.items()
    for n, line in enumerate(lines, 1)
]


def zone_lines(folder):
    names = ("landed_lines", "branch_landed_lines")
    rows = [r for name in names for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]
    return [(r["file_name"], r["target"], r["line_no"], r["line"], _naive(r["landed_at"])) for r in rows]


@pytest.fixture(params=["damaged", "made_up", "sf0.01", "odd"])
def zone(request, spark, data_root):
    """The whole landing zone as a DataFrame and as Python tuples."""
    rows = {"damaged": DAMAGED, "made_up": MADE_UP}.get(request.param) or zone_lines(f"{data_root}/{request.param}")
    return spark.createDataFrame(rows, SCHEMA), rows


def second_reading(rows):
    """(file_name, line_no, typed fields or Nones, cause, reason) of every record rejected at first."""
    files = defaultdict(list)
    for file_name, line_no, _, _, record in R.hire_records(rows):
        files[file_name].append((line_no, record))
    out = []
    for file_name, records in files.items():
        loads = lambda s: sum(not R.check_hire_fields(*R.split_fields(r, s))[1] for _, r in records)
        separator = max(",;\t|", key=loads)
        for line_no, record in records:
            if R.check_hire(record)[1]:
                fields, unclosed = R.split_fields(record, separator)
                reason, rejected, typed = R.check_hire_fields(record.split(separator) if unclosed else fields, False)
                cause = "quote" if separator == "," else "separator"
                out.append((file_name, line_no, cause, reason if rejected else None, *([None] * 5 if rejected else typed)))
    return out


def test_rejected_records_are_read_again(zone):
    lines, rows = zone
    reread = [
        (r.file_name, r.line_no, r.cause, r.reason, *([None] * 5 if r.reason else [r[c] for c in L.HIRE_COLUMNS]))
        for r in reread_hires(lines).collect()
    ]
    assert bag(reread) == bag(second_reading(rows))


def test_separator_of_each_file(spark):
    found = {r.file_name[2:-4]: r.separator for r in file_separators(spark.createDataFrame(DAMAGED, SCHEMA)).collect()}
    assert found == {"semicolon": ";", "tab": "\t", "bar": "|", "comma": ",", "tie": ",", "hopeless": ","}


def test_recovery_keeps_a_quarantine(spark, sf0001, scratch):
    recovered = landings.recover_rejected_hires(spark, sf0001, f"{scratch}/store")
    expected = second_reading(zone_lines(sf0001))
    assert recovered.count() == sum(r[3] is None for r in expected)
    kept = spark.read.parquet(f"{scratch}/store/quarantine").select("file_name", "line_no", "reason")
    assert spark_bag(kept) == bag((r[0], r[1], r[3]) for r in expected if r[3])


def python_delays(rows):
    found = defaultdict(list)
    for _, _, landed, _, _, hired, *_ in R.accepted(rows):
        if hired:
            seconds = (landed - hired) // dt.timedelta(seconds=1)
            found["month", landed.date().replace(day=1)].append(seconds)
            found["year", landed.date().replace(month=1, day=1)].append(seconds)
    return found


def check_percentiles(result, expected):
    result = {(r.period, r.start): r for r in result.collect()}
    assert {k: r.hires for k, r in result.items()} == {k: len(v) for k, v in expected.items()}
    for key, row in result.items():
        values = expected[key]
        for percent, value in ((50, row.median_seconds), (95, row.p95_seconds)):
            assert sum(v < value for v in values) * 100 <= (percent + 1) * len(values)
            assert sum(v <= value for v in values) * 100 >= (percent - 1) * len(values)


def test_delay_percentiles(zone, spark, scratch):
    lines, rows = zone
    delays.summarize_nights(lines, f"{scratch}/nights")
    check_percentiles(delays.percentiles_by_period(delays.read_nights(spark, f"{scratch}/nights")), python_delays(rows))


def test_nights_are_added_and_replaced_alone(spark, scratch):
    rows = [
        ("h/a.csv", L.HIRES, n, f"{n},Kim,2021-01-0{n}T00:00:00Z,1,1", dt.datetime(2021, 1, 4 + n % 2, 12, 0, 0, 500_000))
        for n in range(1, 10)
    ]
    table = f"{scratch}/nights"
    nights = [[r for r in rows if r[4].day == day] for day in (4, 5)]
    for night in (*nights, nights[1]):
        delays.summarize_nights(spark.createDataFrame(night, SCHEMA), table)
    stored = delays.read_nights(spark, table)
    check_percentiles(delays.percentiles_by_period(stored), python_delays(rows))
    one = delays.percentiles_by_period(stored.where("night = '2021-01-05'"))
    check_percentiles(one, python_delays(nights[1]))
