"""The nightly load of the landing zone into current tables, with a quarantine and a load log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from loadkit.functions.timestamps import MICROS_PER_DAY, utc_date
from loadkit.operators import landing as L
from loadkit.plans.landings import DIMENSIONS_SCHEMA, landed_lines
from loadkit.sources.snapshots import last_commit, read_snapshot, read_snapshot_if_any, write_snapshot
from loadkit.streaming.hires import SNAPSHOT_SCHEMA
from loadkit.workspace import new_folder

COUNTS = ["files", "accepted", "rejected", "inserted", "changed", "unchanged"]
LOG_SCHEMA = StructType(
    [StructField("night", DateType()), StructField("target", StringType())]
    + [StructField(c, LongType()) for c in COUNTS]
)
REJECTED_COLUMNS = ["night", "target", "file_name", "line_no", "line", "reason"]


def nightly_changes(
    base: DataFrame | None, accepted: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Per night and target, how many keys the night's records inserted, changed or left alone.

    Each key's last record of a night is compared with its last one of an earlier night, or
    with its row in ``base``, the table before the first night.
    """
    states = L.latest_per_key(accepted, [*key, "night"], L.LANDING_ORDER, fields)
    if base is not None:
        stored = base.join(states.select(*key).distinct(), list(key), "left_semi")
        states = states.unionByName(stored.select(*key, F.lit(None).cast("date").alias("night"), *fields))
    after = F.struct(*fields)
    before = F.lag(after).over(Window.partitionBy(*key).orderBy(F.col("night").asc_nulls_first()))
    compared = states.select("target", "night", after.alias("after"), before.alias("before"))
    same = F.col("after").eqNullSafe(F.col("before"))
    return (
        compared.where("night is not null")
        .groupBy("night", "target")
        .agg(
            F.count_if(F.col("before").isNull()).alias("inserted"),
            F.count_if(F.col("before").isNotNull() & ~same).alias("changed"),
            F.count_if(same).alias("unchanged"),
        )
    )


def load_nights(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Load every night of ``lines`` that the log in ``store`` lacks; returns the whole log.

    A night is the UTC date of ``landed_at``; run the load once the date is over. Under
    ``store`` lie the current tables ``hires`` and ``dimensions`` (jobs and departments), the
    ``quarantine`` of rejected records and the ``log`` with a row per night and target.

    A backlog of nights is loaded in one pass. The log is committed last, and a run starts from
    the tables as of the last night in it, so a run that stopped part way is repeated whole and
    leaves the same tables, quarantine and log.
    """
    log = f"{store}/log"
    done = last_commit(spark, log)
    lines = lines.where(F.col("target").isin(L.HIRES, *L.DIMENSIONS))
    if done is not None:
        lines = lines.where(F.col("landed_at") >= F.timestamp_micros(F.lit((done + 1) * MICROS_PER_DAY)))
    night = utc_date(F.col("landed_at"))
    last = lines.agg(F.max(F.unix_date(night))).first()[0]
    if last is None:
        return read_snapshot(spark, log, LOG_SCHEMA)

    hires = L.parse_hire_records(lines).withColumn("night", night).drop("record").persist()
    names = L.check_dimension_records(lines).withColumn("night", night)
    names = names.withColumn("rejected", F.col("reason").isNotNull()).persist()
    try:
        records = hires.select(*REJECTED_COLUMNS, "rejected").unionByName(names.select(*REJECTED_COLUMNS, "rejected"))
        (
            records.where("rejected")
            .select(*REJECTED_COLUMNS, F.lit(-1 if done is None else done).alias("load_after"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_after")
            .parquet(f"{store}/quarantine")
        )
        changes = []
        for table, schema, key, parsed in (
            ("hires", SNAPSHOT_SCHEMA, ["id"], hires),
            ("dimensions", DIMENSIONS_SCHEMA, ["target", "id"], names),
        ):
            path = f"{store}/{table}"
            base = None if done is None else read_snapshot_if_any(spark, path, schema, before=done + 1)
            accepted = parsed.where("not rejected")
            values = [c for c in schema.fieldNames() if c not in key]
            incoming = accepted.select(*schema.fieldNames())
            write_snapshot(spark, path, last, L.merge_latest(base, incoming, key, L.LANDING_ORDER, values))
            fields = [c for c in values if c not in L.LANDING_ORDER]
            if base is not None and table == "hires":
                base = base.withColumn("target", F.lit(L.HIRES))
            changes.append(nightly_changes(base, accepted, ["target", "id"], fields))

        by = ["night", "target"]
        files = lines.groupBy(night.alias("night"), "target").agg(F.count_distinct("file_name").alias("files"))
        counts = records.groupBy(*by).agg(
            F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("rejected")
        )
        report = files.join(counts, by, "left").join(changes[0].unionByName(changes[1]), by, "left").fillna(0, COUNTS)
        report = report.select(*LOG_SCHEMA.fieldNames())
        if done is not None:
            report = read_snapshot(spark, log, LOG_SCHEMA).unionByName(report)
        write_snapshot(spark, log, last, report.coalesce(1))
    finally:
        hires.unpersist()
        names.unpersist()
    return read_snapshot(spark, log, LOG_SCHEMA)


def nightly_load(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Load all landed files night by night; a row per night and target says what it changed."""
    return load_nights(spark, landed_lines(spark, tables), store or new_folder(spark, "nightly-load"))
