"""Streaming ingest and merge of landed hire files.

The source is a folder where landed files appear, as CSV text or as Parquet files of landed
lines ``(file_name, target, line_no, line, landed_at)``; each micro-batch takes whole new files. Progress lives in a checkpoint folder, so a stopped job resumes where it
stopped. Every write is idempotent per batch id, so a batch replayed after a
failure changes nothing: ingest overwrites its own batch partition, and the merge
rebuilds its snapshot from the previous batch's snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadkit.operators import landing as L
from loadkit.sources.snapshots import last_commit, read_snapshot_if_any, snapshot_bytes, write_snapshot
from loadkit.workspace import list_names, path_exists, remove_own_folder, stored_bytes

LANDED_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("target", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

CURRENT_HIRES_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("datetime", TimestampType()),
        StructField("department_id", IntegerType()),
        StructField("job_id", IntegerType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

# The merged snapshot also keeps each row's line number, so later batches order
# landings exactly as one pass over all files would.
SNAPSHOT_SCHEMA = StructType(CURRENT_HIRES_SCHEMA.fields + [StructField("line_no", IntegerType())])
SNAPSHOT_VALUES = [c for c in SNAPSHOT_SCHEMA.fieldNames() if c != "id"]

BATCH = "batch_id"
BATCH_FIELD = StructField(BATCH, LongType())
CHANGES = "changes"


def read_landed_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed lines from Parquet files appearing under ``source`` (a path or glob)."""
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows to its own partition, replacing what an earlier try wrote there."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def run_stream(query_writer, available_now: bool) -> StreamingQuery:
    """Start a stream; with ``available_now`` let it take every file present and stop."""
    if available_now:
        query_writer = query_writer.trigger(availableNow=True)
    query = query_writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_hires(
    lines: DataFrame,
    table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    log_table: str | None = None,
) -> StreamingQuery:
    """Append accepted hire rows to ``table`` and rejected records to ``quarantine_table``.

    Each batch's rows go to the ``batch_id`` partition of their table with dynamic
    partition overwrite, so a replayed batch rewrites the same partition. With
    ``available_now`` the job processes every file present and stops. ``prepare``
    turns each micro-batch into landed lines first (for example
    ``loadkit.sources.landing.number_landed_lines`` for raw CSV files). With
    ``log_table`` each batch also records its files, records, loaded and rejected
    counts there (one row per batch, replaced on replay).
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        parsed = L.parse_hire_records(batch).persist()
        try:
            accepted = parsed.where(~F.col("rejected")).select("file_name", "line_no", *L.HIRE_COLUMNS)
            rejected = parsed.where(F.col("rejected")).select("file_name", "line_no", "line", "reason")
            write_batch_partition(accepted, table, batch_id)
            write_batch_partition(rejected, quarantine_table, batch_id)
            if log_table is not None:
                counts = parsed.agg(
                    F.count_distinct("file_name").alias("files"),
                    F.count(F.lit(1)).alias("records"),
                    F.count_if(~F.col("rejected")).alias("loaded"),
                    F.count_if(F.col("rejected")).alias("rejected"),
                )
                write_batch_partition(counts, log_table, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


ACCEPTED_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", IntegerType())]
    + [f for f in CURRENT_HIRES_SCHEMA.fields if f.name in L.HIRE_COLUMNS]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)


def read_ingested(spark: SparkSession, table: str, schema: StructType = ACCEPTED_SCHEMA) -> DataFrame:
    """Rows written by ``ingest_hires`` (without the batch partition column).

    A table no batch has written to yet reads as empty. Pass ``QUARANTINE_SCHEMA``
    for the quarantine table.
    """
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType([*schema.fields, BATCH_FIELD])).parquet(table).select(*schema.fieldNames())


def merge_hires(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    compact_every: int | None = None,
    keep_snapshots: int = 5,
) -> StreamingQuery:
    """Keep ``table`` holding the current hire per id, merging each batch of landed files.

    A record replaces every field of the stored row for its id, nulls included;
    landings apply in order of landed_at, file name and line, whatever order the
    files arrive in, so replays and late files give the same table.

    By default every batch writes a new snapshot (merge on write). With
    ``compact_every=k`` a batch only appends its records to ``<table>/changes``
    (cost grows with the batch, not the table). Every ``k``-th batch folds the changes
    into a new snapshot if they have become as large as the snapshot, so all folds
    together write no more than a few times what arrived. ``read_current_hires`` merges
    the snapshot with the changes not yet folded in (merge on read).

    Readers may hold a snapshot while newer ones are written. Of the snapshots that this run
    makes, the newest ``keep_snapshots`` stay and older ones are removed.
    """
    spark = lines.sparkSession
    made: list[str] = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        incoming = L.accepted_hires(batch).select(*SNAPSHOT_SCHEMA.fieldNames()).persist()
        incoming.count()  # so that its size is known when the merge is planned
        try:
            if compact_every is None:
                base = read_snapshot_if_any(spark, table, SNAPSHOT_SCHEMA, before=batch_id)
                merged = L.merge_latest(base, incoming, ["id"], L.LANDING_ORDER, SNAPSHOT_VALUES)
                made.append(write_snapshot(spark, table, batch_id, merged))
            else:
                write_batch_partition(incoming, f"{table}/{CHANGES}", batch_id)
                if (batch_id + 1) % compact_every == 0 and _fold_pays(spark, table, through=batch_id):
                    made.extend(compact_hires(spark, table, through=batch_id))
            while len(made) > keep_snapshots:
                remove_own_folder(spark, made.pop(0))
        finally:
            incoming.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def _changes_after(spark: SparkSession, table: str, after: int | None, through: int | None = None) -> DataFrame | None:
    path = f"{table}/{CHANGES}"
    if not path_exists(spark, path):
        return None
    changes = spark.read.schema(StructType([*SNAPSHOT_SCHEMA.fields, BATCH_FIELD])).parquet(path)
    if after is not None:
        changes = changes.where(F.col(BATCH) > after)
    if through is not None:
        changes = changes.where(F.col(BATCH) <= through)
    return changes.select(*SNAPSHOT_SCHEMA.fieldNames())


def _fold_pays(spark: SparkSession, table: str, through: int) -> bool:
    """Whether the changes not yet folded in are as large as the snapshot that a fold rewrites."""
    folded = last_commit(spark, table, before=through)
    batches = [int(name.partition("=")[2]) for name in list_names(spark, f"{table}/{CHANGES}") if name.startswith(BATCH)]
    waiting = [batch for batch in batches if batch <= through and (folded is None or batch > folded)]
    changed = sum(stored_bytes(spark, f"{table}/{CHANGES}/{BATCH}={batch}") for batch in waiting)
    return changed >= snapshot_bytes(spark, table, before=through)


def compact_hires(spark: SparkSession, table: str, through: int) -> list[str]:
    """Fold the changes of batches up to ``through`` into a new snapshot; returns its folder, if any.

    Replaying a compaction rebuilds the same snapshot from the previous one and the
    same changes, so it is safe to repeat.
    """
    base = read_snapshot_if_any(spark, table, SNAPSHOT_SCHEMA, before=through)
    changes = _changes_after(spark, table, last_commit(spark, table, before=through), through)
    if changes is None:
        return []
    merged = L.merge_latest(base, changes, ["id"], L.LANDING_ORDER, SNAPSHOT_VALUES)
    return [write_snapshot(spark, table, through, merged)]


def read_current_hires(spark: SparkSession, table: str) -> DataFrame:
    """The current hires table: the newest snapshot with any later changes applied."""
    base = read_snapshot_if_any(spark, table, SNAPSHOT_SCHEMA)
    changes = _changes_after(spark, table, last_commit(spark, table))
    if changes is None:
        current = base if base is not None else spark.createDataFrame([], SNAPSHOT_SCHEMA)
    else:
        current = L.merge_latest(base, changes, ["id"], L.LANDING_ORDER, SNAPSHOT_VALUES)
    return current.select(*CURRENT_HIRES_SCHEMA.fieldNames())
