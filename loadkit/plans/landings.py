"""Jobs over the ``landed_lines`` table: the landing zone's CSV files as lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from loadkit.functions.timestamps import seconds_between, utc_date
from loadkit.operators import delays, landing as L
from loadkit.operators.joins import Reference, flag_orphans
from loadkit.operators.partitioning import spread
from loadkit.operators.recovery import reread_hires
from loadkit.plans.hires import instant_literal
from loadkit.sources.parquet import read_table, write_table
from loadkit.sources.snapshots import next_batch_id, read_snapshot, read_snapshot_if_any, write_snapshot
from loadkit.streaming.hires import CURRENT_HIRES_SCHEMA, SNAPSHOT_SCHEMA
from loadkit.workspace import new_folder

# Current jobs and departments, with the winning record's order columns kept.
DIMENSIONS_SCHEMA = StructType(
    [
        StructField("target", StringType()),
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line_no", IntegerType()),
    ]
)

# Time of the previous incremental load: 2022-01-01 00:00:00 UTC.
PREVIOUS_LOAD_TIME = _dt.datetime(2022, 1, 1, tzinfo=_dt.timezone.utc)


def landed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The landed lines, spread over all cores: validation parses every record."""
    return spread(read_table(spark, tables, "landed_lines"))


def quarantine_landed_hire_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landed hire lines failing validation, the first reason and whether they are rejected."""
    return L.quarantine(landed_lines(spark, tables))


def load_counts_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed hire file: lines, records, loaded and rejected counts."""
    return L.counts_by_file(landed_lines(spark, tables))


def accepted_landed_hires(spark: SparkSession, tables: str) -> DataFrame:
    """Every accepted landed hire record, typed, with its file and line."""
    return L.accepted_hires(landed_lines(spark, tables)).drop("landed_at")


def _merge_into(spark: SparkSession, table: str, incoming: DataFrame, schema: StructType, key: list[str]) -> None:
    """Merge ``incoming`` into the snapshot table at ``table`` as its next load."""
    load = next_batch_id(spark, table)
    base = read_snapshot_if_any(spark, table, schema, before=load)
    incoming = incoming.select(*schema.fieldNames()).persist()
    incoming.count()  # so that its size is known when the merge is planned
    try:
        values = [c for c in schema.fieldNames() if c not in key]
        write_snapshot(spark, table, load, L.merge_latest(base, incoming, key, L.LANDING_ORDER, values))
    finally:
        incoming.unpersist()


def merge_hires_into(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merge the accepted hire records of ``lines`` into the current hires table at ``table``.

    A record replaces every field of its id's stored row when it is later in landing
    order; merging again, file by file or after a failed load gives the same table.
    Returns the current table.
    """
    _merge_into(spark, table, L.accepted_hires(lines), SNAPSHOT_SCHEMA, ["id"])
    return read_snapshot(spark, table, SNAPSHOT_SCHEMA).select(*CURRENT_HIRES_SCHEMA.fieldNames())


def merge_dimensions_into(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merge landed job and department records into the current dimensions table at ``table``."""
    _merge_into(spark, table, L.parse_dimension_records(lines), DIMENSIONS_SCHEMA, ["target", "id"])
    return read_snapshot(spark, table, DIMENSIONS_SCHEMA).select("target", "id", "name", "file_name")


def upsert_hires_from_landings(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Current hires keyed by id, merged into a hires table; the latest landing of each id wins."""
    return merge_hires_into(spark, landed_lines(spark, tables), table or new_folder(spark, "current-hires"))


def upsert_dimensions_from_landings(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Current jobs and departments keyed by target and id; the latest landing wins."""
    return merge_dimensions_into(spark, landed_lines(spark, tables), table or new_folder(spark, "dimensions"))


def current_dimension_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Current hires (merged from landings) whose department or job id is not a current
    department or job (merged from landings), with one flag per reference.

    A check a load runs before publishing: landed hires may refer to ids that the
    landed dimension files never defined.
    """
    return landing_orphans(landed_lines(spark, tables))


def landing_orphans(lines: DataFrame) -> DataFrame:
    """Current hires of ``lines`` whose department or job id the current dimensions lack."""
    current = L.upsert_hires(lines)
    dims = write_table(L.upsert_dimensions(lines), new_folder(lines.sparkSession, "dimensions"))
    return flag_orphans(
        current,
        [
            Reference("department_id", dims.where(F.col("target") == "departments"), "id", "bad_department"),
            Reference("job_id", dims.where(F.col("target") == "jobs"), "id", "bad_job"),
        ],
    )


LOADS_SCHEMA = StructType(
    [StructField("load_after", TimestampType()), StructField("loaded_through", TimestampType())]
)


def load_landed_since(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    loads_table: str,
    after: _dt.datetime | None = None,
) -> DataFrame:
    """Append accepted hire rows of files landed after the previous load; record this load.

    The previous load time is ``after`` or, when not given, the newest
    ``loaded_through`` recorded in ``loads_table``. Rows go to the ``load_after``
    partition of ``table`` and the load's time range to ``loads_table``, both with
    dynamic partition overwrite, so rerunning a load with the same previous time
    replaces its own rows instead of adding them again. Returns the rows appended.
    """
    if after is None:
        recorded = None
        try:
            recorded = spark.read.schema(LOADS_SCHEMA).parquet(loads_table).agg(F.max("loaded_through")).first()[0]
        except Exception as err:  # no load recorded yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
        bound = F.lit(recorded).cast("timestamp") if recorded is not None else F.lit(None).cast("timestamp")
    else:
        bound = instant_literal(after)
    newer = lines.where(bound.isNull() | (F.col("landed_at") > bound))
    rows = L.accepted_hires(newer).select("file_name", "line_no", "landed_at", *L.HIRE_COLUMNS)
    mark = F.coalesce(bound, F.lit("0001-01-01 00:00:00").cast("timestamp"))
    (
        rows.withColumn("load_after", mark)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_after")
        .parquet(table)
    )
    through = newer.agg(F.max("landed_at").alias("loaded_through")).select(
        mark.alias("load_after"), F.coalesce(F.col("loaded_through"), mark).alias("loaded_through")
    )
    through.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_after").parquet(
        loads_table
    )
    schema = StructType([*rows.schema.fields, StructField("load_after", TimestampType())])
    written = spark.read.schema(schema).parquet(table).where(F.col("load_after") == mark)
    return written.select("file_name", "line_no", "landed_at", *L.HIRE_COLUMNS)


def load_hires_landed_since(
    spark: SparkSession, tables: str, after: _dt.datetime = PREVIOUS_LOAD_TIME
) -> DataFrame:
    """Incremental load of hire files that landed after the previous load time."""
    return load_landed_since(
        spark, landed_lines(spark, tables), new_folder(spark, "hires"), new_folder(spark, "loads"), after
    )


def duplicate_landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files repeating an earlier file's content, with the first such file."""
    lines = read_table(spark, tables, "landed_lines").select("file_name", "landed_at", "line_no", "line")
    return L.repeated_files(lines)


def _landing_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Lines landed by head office and by the branches, as one landing zone."""
    return landed_lines(spark, tables).unionByName(
        read_table(spark, tables, "branch_landed_lines").select(*landed_lines(spark, tables).columns)
    )


def hires_by_month(lines: DataFrame) -> DataFrame:
    """Current hires per department and UTC month of hire, with unknown departments kept apart.

    ``known`` says whether the current departments have the id; hires without a department or
    a time are counted under null.
    """
    month = F.trunc(utc_date(F.col("datetime")), "month")
    counts = L.upsert_hires(lines).groupBy("department_id", month.alias("month")).agg(F.count("*").alias("hires"))
    departments = L.upsert_dimensions(lines).where("target = 'departments'")
    departments = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"), F.lit(True).alias("known"))
    return counts.join(departments, "department_id", "left").select(
        "department_id", "month", F.coalesce("known", F.lit(False)).alias("known"), "department", "hires"
    )


def hires_by_department_month(spark: SparkSession, tables: str) -> DataFrame:
    """Current hires of the whole landing zone per department and month."""
    return hires_by_month(_landing_zone(spark, tables))


def file_latency(lines: DataFrame) -> DataFrame:
    """Per landed hire file, the whole seconds from its latest accepted hire time to its landing.

    Negative for hires announced ahead; null for files without an accepted hire time.
    """
    hires = lines.where(F.col("target") == L.HIRES)
    files = hires.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    latest = L.accepted_hires(lines).groupBy("file_name").agg(F.max("datetime").alias("latest_hire"))
    return files.join(latest, "file_name", "left").select(
        "file_name",
        "landed_at",
        "latest_hire",
        seconds_between(F.col("latest_hire"), F.col("landed_at")).alias("latency_seconds"),
    )


def landed_file_latency(spark: SparkSession, tables: str) -> DataFrame:
    """How late each hire file of the whole landing zone landed."""
    return file_latency(_landing_zone(spark, tables))


def build_hire_history(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Every version of every hire, with the period in which it was the current one."""
    history = L.versions(L.accepted_hires(landed_lines(spark, tables)), ["id"], L.HIRE_COLUMNS[1:])
    return write_table(history, table or new_folder(spark, "hire-history"))


def hires_with_names(lines: DataFrame) -> DataFrame:
    """Current hires with department and job names, as they are now and as of the hire time.

    Names at hire are those of the files that had landed by then. The history of all names is
    written once; its periods don't overlap, so no join repeats a hire.
    """
    names = L.versions(L.parse_dimension_records(lines), ["target", "id"], ["name"])
    names = write_table(names, new_folder(lines.sparkSession, "name-history"))
    out = L.upsert_hires(lines)
    for column, target in (("department", "departments"), ("job", "jobs")):
        periods = names.where(F.col("target") == target).withColumnRenamed("id", f"{column}_id")
        now = periods.where("valid_to is null").select(f"{column}_id", F.col("name").alias(column))
        then = periods.select(
            F.col(f"{column}_id").alias("_id"), "valid_from", "valid_to", F.col("name").alias(f"{column}_at_hire")
        )
        in_force = (F.col("datetime") >= F.col("valid_from")) & (
            F.col("valid_to").isNull() | (F.col("datetime") < F.col("valid_to"))
        )
        out = out.join(now, f"{column}_id", "left")
        out = out.join(then, (F.col(f"{column}_id") == F.col("_id")) & in_force, "left").drop(
            "_id", "valid_from", "valid_to"
        )
    return out.select("id", "name", "datetime", "department", "job", "department_at_hire", "job_at_hire")


def publish_hires_with_names(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """The reporting table of current hires with names in place of department and job ids."""
    return write_table(hires_with_names(landed_lines(spark, tables)), table or new_folder(spark, "published-hires"))


def hires_lost_to_rejection(spark: SparkSession, tables: str) -> DataFrame:
    """Employees missing from the current hires because each of their records was rejected."""
    return L.lost_hires(landed_lines(spark, tables))


def profile_landed_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, lengths and type fit of every column of the landed files."""
    return L.profile_columns(landed_lines(spark, tables), read_table(spark, tables, "load_manifest"))


def plan_file_rollback(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """A table from which any one landed hire file can be taken back out of the current hires."""
    return write_table(L.rollback_plan(landed_lines(spark, tables)), table or new_folder(spark, "rollback-plan"))


def publish_anonymous_hires(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """A table of hire figures without ids or names, in which no group has fewer than five hires."""
    hires = L.upsert_hires(landed_lines(spark, tables))
    groups = L.anonymous_groups(hires, utc_date(F.col("datetime")))
    return write_table(groups, table or new_folder(spark, "anonymous-hires"))


def recover_rejected_hires(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Hire records of the whole landing zone that load after all, read with their file's separator.

    Under ``store`` lie the table ``recovered`` and the ``quarantine`` of records that stay rejected.
    """
    store = store or new_folder(spark, "recovered-hires")
    reread = reread_hires(_landing_zone(spark, tables)).persist()
    try:
        kept = reread.where("reason is not null").select("file_name", "line_no", "line", "reason")
        write_table(kept, f"{store}/quarantine")
        recovered = reread.where("reason is null").select("file_name", "line_no", *L.HIRE_COLUMNS, "cause")
        return write_table(recovered, f"{store}/recovered")
    finally:
        reread.unpersist()


def landing_delay_percentiles(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Median and 95th percentile of the time hires take to land, per month and year of landing.

    ``table`` keeps a small summary per night, from which any other range can be answered too.
    """
    table = table or new_folder(spark, "landing-delays")
    delays.summarize_nights(_landing_zone(spark, tables), table)
    return delays.percentiles_by_period(delays.read_nights(spark, table))


# DuckDB statement stating which landed files repeat an earlier file; the tests
# compare the job with it.
DUPLICATE_LANDED_FILES_SQL = """
WITH contents AS (
  SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM landed_lines GROUP BY file_name
), ranked AS (
  SELECT file_name, first_value(file_name) OVER (
           PARTITION BY lines, content ORDER BY landed_at, file_name) AS same_as
  FROM contents
)
SELECT file_name, same_as FROM ranked WHERE file_name <> same_as
"""
