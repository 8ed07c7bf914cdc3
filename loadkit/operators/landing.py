"""Landed CSV lines: validation, typing, per-file counts, upserts and repeated files.

Landed files arrive as rows of ``(file_name, target, line_no, line, landed_at)``:
one row per physical line, ``line`` without its line feed. A *record* is a line
with one trailing carriage return removed, if then non-empty. All parsing runs as
JVM column expressions; all merging runs as aggregations with map-side partial
steps, so a file or id holding a large share of the rows never lands whole on one
task before it has been combined.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadkit.functions.records import (
    csv_fields,
    field_value,
    has_unclosed_quote,
    parse_int,
    parse_long,
    parse_utc_instant,
    record_text,
)
from loadkit.operators.partitioning import evaluate_once
from loadkit.workspace import new_folder

HIRES = "hired_employees"
DIMENSIONS = ("jobs", "departments")
HIRE_COLUMNS = ["id", "name", "datetime", "department_id", "job_id"]

# Validation reasons in the order they are tested; the first three reject the record.
UNCLOSED_QUOTE = "unclosed_quote"
FIELD_COUNT = "field_count"
BAD_ID = "bad_id"
BAD_DATETIME = "bad_datetime"
BAD_DEPARTMENT_ID = "bad_department_id"
BAD_JOB_ID = "bad_job_id"
REJECTING_REASONS = (UNCLOSED_QUOTE, FIELD_COUNT, BAD_ID)

# Order in which landings apply: later landing, then file name, then line.
LANDING_ORDER = ["landed_at", "file_name", "line_no"]


def landed_records(lines: DataFrame, targets: Sequence[str] | None = None) -> DataFrame:
    """Lines that are records (non-empty once one trailing CR is removed), with ``record``."""
    if targets is not None:
        lines = lines.where(F.col("target").isin(list(targets)))
    return lines.withColumn("record", record_text(F.col("line"))).where(F.col("record") != "")


def _field(values: Column, i: int) -> Column:
    return F.get(values, i)


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def hire_fields(values: Column) -> list[Column]:
    """The five typed hire columns from a record's field values."""
    return [
        parse_long(_field(values, 0)).alias("id"),
        _empty_to_null(_field(values, 1)).alias("name"),
        parse_utc_instant(_field(values, 2)).alias("datetime"),
        parse_int(_field(values, 3)).alias("department_id"),
        parse_int(_field(values, 4)).alias("job_id"),
    ]


def _validate_hires(rows: DataFrame) -> DataFrame:
    """Typed hire columns, ``reason`` and ``rejected`` for rows holding a ``record`` column."""
    raw = csv_fields(F.col("record"))
    parsed = rows.withColumn("_raw", raw).withColumn(
        "_f", F.transform(F.col("_raw"), field_value)
    )
    f = F.col("_f")
    dt_text, dept_text, job_text = _field(f, 2), _field(f, 3), _field(f, 4)
    typed = evaluate_once(
        parsed,
        [
            *[F.col(c) for c in rows.columns],
            *hire_fields(f),
            has_unclosed_quote(F.col("_raw")).alias("_unclosed"),
            F.size(F.col("_raw")).alias("_n"),
            dt_text.alias("_dt"),
            dept_text.alias("_dept"),
            job_text.alias("_job"),
        ],
    )
    reason = (
        F.when(F.col("_unclosed"), F.lit(UNCLOSED_QUOTE))
        .when(F.col("_n") != 5, F.lit(FIELD_COUNT))
        .when(F.col("id").isNull(), F.lit(BAD_ID))
        .when((F.col("_dt") != "") & F.col("datetime").isNull(), F.lit(BAD_DATETIME))
        .when((F.col("_dept") != "") & F.col("department_id").isNull(), F.lit(BAD_DEPARTMENT_ID))
        .when((F.col("_job") != "") & F.col("job_id").isNull(), F.lit(BAD_JOB_ID))
    )
    return (
        typed.withColumn("reason", reason)
        .withColumn("rejected", F.coalesce(F.col("reason").isin(*REJECTING_REASONS), F.lit(False)))
        .drop("_unclosed", "_n", "_dt", "_dept", "_job")
    )


def parse_hire_records(lines: DataFrame) -> DataFrame:
    """Validate and type every landed hire record.

    Adds the five typed hire columns, ``reason`` (the first failed check, or null)
    and ``rejected`` (true for an unclosed quote, a field count other than 5, or an
    id that is not a signed 64-bit integer). A bad datetime, department or job id
    is reported but the record still loads with that field null. Empty fields never
    fail and load as null.
    """
    return _validate_hires(landed_records(lines, [HIRES]))


def accepted_hires(lines: DataFrame) -> DataFrame:
    """Typed hire rows of every record the load accepts, with file, line and landing time."""
    parsed = parse_hire_records(lines)
    return parsed.where(~F.col("rejected")).select(
        "file_name", "line_no", "landed_at", *HIRE_COLUMNS
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every hire record failing a check, with the first reason and whether it is rejected."""
    parsed = parse_hire_records(lines)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason", "rejected"
    )


def counts_by_file(lines: DataFrame) -> DataFrame:
    """Per landed hire file: lines, records, loaded and rejected counts.

    One pass over the lines and one aggregation; validation runs on every line and
    counts only where the line is a record. ``lines >= records = loaded + rejected``.
    """
    hire_lines = lines.where(F.col("target") == HIRES).withColumn(
        "record", record_text(F.col("line"))
    )
    checked = _validate_hires(hire_lines).withColumn("_is_record", F.col("record") != "")
    counted = checked.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_is_record")).alias("records"),
        F.count_if(F.col("_is_record") & F.col("rejected")).alias("rejected"),
    )
    return counted.select(
        "file_name",
        "landed_at",
        "lines",
        "records",
        (F.col("records") - F.col("rejected")).alias("loaded"),
        "rejected",
    )


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each key, every value of the row that is greatest in ``order``.

    A later row replaces all fields, nulls included. Computed as ``max`` of a struct
    led by the order columns, an aggregate with a partial step, so merging all rows
    at once, in batches, or again with repeats gives the same result.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in values])
    merged = rows.groupBy(*key).agg(F.max(packed).alias("_last"))
    return merged.select(
        *key, *[F.col("_last").getField(f"_v_{c}").alias(c) for c in values]
    )


def merge_latest(
    base: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Apply ``incoming`` rows to ``base`` (both with ``key + values`` columns): per key the
    row greatest in ``order`` wins.

    Only the stored rows of keys that ``incoming`` touches are aggregated; all others go
    straight from the scan to the output. Persist and count ``incoming`` first: Spark then
    knows its size and broadcasts its keys if they are few. A ``base`` of None (nothing
    stored yet) merges ``incoming`` alone.
    """
    columns = [*key, *[v for v in values if v not in key]]
    if base is None:
        return latest_per_key(incoming, key, order, values).select(*columns)
    touched = incoming.select(*key).distinct()
    untouched = base.join(touched, list(key), "left_anti").select(*columns)
    stored = base.join(touched, list(key), "left_semi")
    changed = latest_per_key(stored.unionByName(incoming), key, order, values)
    return untouched.unionByName(changed.select(*columns))


def upsert_hires(lines: DataFrame) -> DataFrame:
    """Current hires keyed by id: every field of the id's last accepted record.

    Records apply in order of landed_at, file_name, line_no; the winning record's
    file name and landing time come with it.
    """
    accepted = accepted_hires(lines)
    return latest_per_key(
        accepted, ["id"], LANDING_ORDER, ["name", "datetime", "department_id", "job_id", "file_name", "landed_at"]
    ).select("id", "name", "datetime", "department_id", "job_id", "file_name", "landed_at")


def check_dimension_records(lines: DataFrame) -> DataFrame:
    """Landed job and department records, typed, with ``reason`` (the first failed check, or null).

    A record loads when all quotes close, it has 2 fields and a 32-bit id; any failed check
    rejects it.
    """
    records = landed_records(lines, list(DIMENSIONS))
    raw = csv_fields(F.col("record"))
    parsed = records.withColumn("_raw", raw).withColumn("_f", F.transform(F.col("_raw"), field_value))
    typed = evaluate_once(
        parsed,
        [
            "target",
            "file_name",
            "line_no",
            "landed_at",
            "line",
            parse_int(_field(F.col("_f"), 0)).alias("id"),
            _empty_to_null(_field(F.col("_f"), 1)).alias("name"),
            has_unclosed_quote(F.col("_raw")).alias("_unclosed"),
            F.size(F.col("_raw")).alias("_n"),
        ],
    )
    reason = (
        F.when(F.col("_unclosed"), F.lit(UNCLOSED_QUOTE))
        .when(F.col("_n") != 2, F.lit(FIELD_COUNT))
        .when(F.col("id").isNull(), F.lit(BAD_ID))
    )
    return typed.withColumn("reason", reason).drop("_unclosed", "_n")


def parse_dimension_records(lines: DataFrame) -> DataFrame:
    """Accepted job and department records with file, line and landing time."""
    return check_dimension_records(lines).where("reason is null").drop("line", "reason")


def upsert_dimensions(lines: DataFrame) -> DataFrame:
    """Current jobs and departments: per target and id, the last accepted landing wins."""
    accepted = parse_dimension_records(lines)
    return latest_per_key(accepted, ["target", "id"], LANDING_ORDER, ["name", "file_name"]).select(
        "target", "id", "name", "file_name"
    )


def versions(records: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The history of each key: a row per version with ``valid_from`` and ``valid_to``.

    Of a key's records that landed at one time the last counts. One that differs from the
    record before it in any of ``fields`` opens a version at its landing time, which lasts
    until the next version opens (null for the current one). Records are first combined per
    key and landing time, so a window holds at most one row per landing of its key.
    """
    landings = latest_per_key(records, [*key, "landed_at"], ["file_name", "line_no"], fields)
    by_time = Window.partitionBy(*key).orderBy("landed_at")
    values = F.struct(*fields)
    opened = landings.withColumn("_opens", ~values.eqNullSafe(F.lag(values).over(by_time))).where("_opens")
    return opened.select(
        *key, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"), *fields
    )


def lost_hires(lines: DataFrame) -> DataFrame:
    """Employees all of whose landed records were rejected, with the last such record.

    A rejected record names an employee by the text before its first comma, if that is a
    64-bit integer.
    """
    parsed = parse_hire_records(lines)
    named = parse_long(F.substring_index("record", ",", 1))
    last = F.struct(*LANDING_ORDER, "line", "reason")
    return (
        parsed.withColumn("id", F.when(F.col("rejected"), named).otherwise(F.col("id")))
        .where("id is not null")
        .groupBy("id")
        .agg(F.count("*").alias("rejections"), F.bool_and("rejected").alias("_lost"), F.max(last).alias("_last"))
        .where("_lost")
        .select("id", "rejections", *[f"_last.{c}" for c in ("file_name", "line_no", "line", "reason")])
    )


def profile_columns(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """What the fields of each manifest column hold, to choose database types and lengths by.

    ``manifest`` names the ``columns`` of each ``table_name``. Records with an unclosed quote or
    another number of fields are left out. Equal values are counted together first, so each
    distinct value is examined once.
    """
    tables = manifest.select("table_name", "columns")
    raw = csv_fields(F.col("record"))
    records = evaluate_once(landed_records(lines), [F.col("target").alias("table_name"), raw.alias("raw")])
    records = records.join(tables, "table_name").where(
        (F.size("raw") == F.size("columns")) & ~has_unclosed_quote(F.col("raw"))
    )
    fields = records.select("table_name", F.posexplode("raw").alias("place", "raw"))
    values = fields.groupBy("table_name", "place", field_value(F.col("raw")).alias("value")).agg(
        F.count("*").alias("n")
    )

    def records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    value, filled = F.col("value"), F.col("value") != ""
    found = values.groupBy("table_name", "place").agg(
        F.sum("n").alias("records"),
        records_where(~filled).alias("empty"),
        F.count_if(filled).alias("distinct_values"),
        F.max(F.when(filled, F.length(value))).alias("max_length"),
        records_where(parse_long(value).isNotNull()).alias("integers"),
        records_where(parse_utc_instant(value).isNotNull()).alias("timestamps"),
    )
    columns = tables.select("table_name", F.posexplode("columns").alias("place", "column_name"))
    counts = ["records", "empty", "distinct_values", "integers", "timestamps"]
    return (
        columns.join(found, ["table_name", "place"], "left")
        .fillna(0, counts)
        .select(
            "table_name", (F.col("place") + 1).alias("position"), "column_name",
            "records", "empty", "distinct_values", "max_length", "integers", "timestamps",
        )
    )


def landed_since(lines: DataFrame, after: _dt.datetime | Column) -> DataFrame:
    """Accepted hire rows of files that landed strictly after ``after``.

    The filter is on ``landed_at`` alone (never the date in a file's name), so
    late files count when they land after the previous load. On a table stored as
    Parquet the filter reaches the scan as a pushed predicate.
    """
    bound = after if isinstance(after, Column) else F.lit(after)
    newer = lines.where(F.col("landed_at") > bound)
    return accepted_hires(newer).select(
        "file_name", "line_no", "landed_at", *HIRE_COLUMNS
    )


def number_in_order(lines: DataFrame) -> DataFrame:
    """``lines`` with ``place``: each line's position within its file, from 0, by line_no.

    Lines are sorted over all tasks by file and line number, so a huge file spans several
    tasks. A line's place is its row in its task's part of the file plus the file's rows in
    earlier tasks. The sorted rows are written once to the shared folder, which fixes them.
    """
    spark = lines.sparkSession
    rows = lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    path = new_folder(spark, "ordered-lines")
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    parts = ordered.groupBy("file_name", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.expr("coalesce(sum(_n) over (partition by file_name order by _part) - _n, 0)")
    parts = parts.withColumn("_before", before).drop("_n")
    place = F.col("_row") - F.col("_first") + F.col("_before")
    return ordered.join(parts, ["file_name", "_part"]).select(*lines.columns, place.alias("place"))


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file, with ``same_as`` the first such file.

    Files are ordered by landed_at (the latest of their lines), then file_name; content is
    the sequence of line values in line_no order, whatever the numbers are. Each file is
    summarised by its line count and two independent sums of 64-bit hashes of place and
    line, so no file is gathered into one row. Where all three agree with those of an earlier
    file, the lines of both are compared; a file that differs after all is not reported.
    """
    placed = number_in_order(lines.select("file_name", "line_no", "line", "landed_at"))
    summaries = placed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("_lines"),
        F.sum(F.xxhash64("place", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64("line", "place", F.lit("second")).cast("decimal(38,0)")).alias("_h2"),
    )
    content = ["_lines", "_h1", "_h2"]
    firsts = summaries.groupBy(*content).agg(F.min(F.struct("landed_at", "file_name")).alias("_first"))
    files = summaries.join(firsts, content).select("file_name", F.col("_first.file_name").alias("same_as"))
    files = files.where("file_name <> same_as")
    original = placed.select(F.col("file_name").alias("same_as"), "place", F.col("line").alias("_original"))
    compared = placed.select("file_name", "place", "line").join(files, "file_name").join(original, ["same_as", "place"])
    differing = compared.where(~F.col("line").eqNullSafe(F.col("_original"))).select("file_name").distinct()
    return files.join(differing, "file_name", "left_anti")


def rollback_plan(lines: DataFrame) -> DataFrame:
    """Per current hire that would vanish or change without the file of its last record: what to do.

    ``delete`` the hire if no other file has an accepted record of its id, else ``restore`` the
    values of its last record in another file, ``restored_from``. Hires whose values would stay the
    same have no row. So the rows of one ``file_name`` take exactly that file back.
    """
    values = HIRE_COLUMNS[1:]
    by_file = latest_per_key(accepted_hires(lines), ["id", "file_name"], LANDING_ORDER, [*values, "landed_at", "line_no"])
    last_first = Window.partitionBy("id").orderBy(*[F.desc(c) for c in LANDING_ORDER])
    before = F.lead(F.struct("file_name", *values)).over(last_first)
    ranked = by_file.withColumns({"_before": before, "_rank": F.row_number().over(last_first)}).where("_rank = 1")
    gone = F.col("_before").isNull()
    same = F.lit(True)
    for column in values:
        same &= F.col(column).eqNullSafe(F.col("_before")[column])
    return ranked.where(gone | ~same).select(
        "file_name",
        "id",
        F.when(gone, "delete").otherwise("restore").alias("action"),
        *[F.col("_before")[c].alias(c) for c in values],
        F.col("_before")["file_name"].alias("restored_from"),
    )


def anonymous_groups(hires: DataFrame, day: Column, least: int = 5) -> DataFrame:
    """Numbers of hires in groups of at least ``least``, each as detailed as its size allows.

    Groups are tried by department, job and month (level 1), department, job and year (2), department
    and year (3), department (4) and all hires (5), each time among the hires still left. ``day`` is
    the hire date. Fewer than ``least`` hires remain unpublished. Only counts of the finest groups
    are compared, never single hires.
    """
    cells = hires.groupBy("department_id", "job_id", F.trunc(day, "month").alias("month")).agg(F.count("*").alias("n"))
    cells = cells.withColumns({"year": F.trunc("month", "year"), "level": F.lit(None).cast("int")})
    levels = [("department_id", "job_id", "month"), ("department_id", "job_id", "year"), ("department_id", "year"), ("department_id",)]
    for level, keys in enumerate(levels, 1):
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*keys))
        cells = cells.withColumn("_left", left)
        cells = cells.withColumn("level", F.when(F.col("level").isNull() & (F.col("_left") >= least), level).otherwise(F.col("level")))
    level = F.coalesce("level", F.lit(5))
    groups = cells.groupBy(
        level.alias("level"),
        F.when(level <= 4, F.col("department_id")).alias("department_id"),
        F.when(level <= 2, F.col("job_id")).alias("job_id"),
        F.when(level == 1, F.col("month")).when(level <= 3, F.col("year")).alias("period"),
    )
    return groups.agg(F.sum("n").alias("hires")).where(F.col("hires") >= least)
