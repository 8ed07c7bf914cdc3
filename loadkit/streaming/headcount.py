"""Each department's headcount and moves, kept from a stream of landed hire files.

A file is reduced to one row per id: the department that its first record names and the one
that its last record names. Moves inside a file are counted once, with the file. Moves
between files follow from those rows in landing order, so a batch only looks at the ids that
it holds, and a file that arrives after later ones still counts as if it had come in turn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from loadkit.operators import landing as L
from loadkit.sources.snapshots import read_snapshot, write_snapshot
from loadkit.streaming.hires import BATCH, BATCH_FIELD, run_stream, write_batch_partition
from loadkit.workspace import path_exists, remove_own_folder

FILES = "files"
FILE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("file_name", StringType()),
        StructField("first", IntegerType()),
        StructField("last", IntegerType()),
    ]
)
COUNTS = ("first_hires", "moved_in", "moved_out")
TOTALS_SCHEMA = StructType([StructField("department_id", IntegerType()), *[StructField(c, LongType()) for c in COUNTS]])

# Lines of a file whose records of one id are put in order by one task.
BLOCK_LINES = 1 << 20


def _steps(pieces: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """``pieces`` with ``before``: the department that the piece before it ends with, in a struct.

    The struct is null for the first piece, as a department may itself be null.
    """
    in_order = Window.partitionBy(*within).orderBy(*order)
    return pieces.withColumn("before", F.lag(F.struct("last")).over(in_order))


def _joined(pieces: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """One piece for all pieces ``within`` a group: where they begin and where they end."""
    return pieces.groupBy(*within).agg(
        F.min(F.struct(*order, "first"))["first"].alias("first"), F.max(F.struct(*order, "last"))["last"].alias("last")
    )


def _changed_steps(files: DataFrame) -> DataFrame:
    """Steps between files that the ``new`` ones among them add (``sign`` 1) or replace (-1).

    One pass over each id's files finds the file before each, with and without the new ones.
    """
    in_order = Window.partitionBy("id").orderBy("landed_at", "file_name")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    steps = files.select(
        "new",
        "first",
        F.lag(F.struct("last")).over(in_order).alias("before"),
        F.last(F.when(~F.col("new"), F.struct("last")), ignorenulls=True).over(so_far).alias("replaced"),
    )
    added = F.struct("before", F.lit(1).alias("sign"))
    replaced = F.struct(F.col("replaced").alias("before"), F.lit(-1).alias("sign"))
    differs = ~F.col("before").eqNullSafe(F.col("replaced"))
    return steps.select("first", F.inline(F.when(F.col("new"), F.array(added)).when(differs, F.array(added, replaced))))


def _counts(steps: DataFrame, firsts: bool, sign: int | Column = 1) -> DataFrame:
    """Each step's share in the counts of the department that it enters and of the one it leaves."""
    begins = F.col("before").isNull()
    moves = ~begins & ~F.col("before.last").eqNullSafe(F.col("first"))

    def share(department: Column, first: Column, moved_in: Column, moved_out: Column) -> Column:
        counts = zip(COUNTS, (first, moved_in, moved_out), strict=True)
        return F.struct(
            department.alias("department_id"), *[(c.cast("long") * sign).alias(name) for name, c in counts]
        )

    no = F.lit(False)
    entered = share(F.col("first"), begins, moves, no)
    left = share(F.col("before.last"), no, no, moves)
    return steps.where(moves | begins if firsts else moves).select(
        F.inline(F.when(begins, F.array(entered)).otherwise(F.array(entered, left)))
    )


def _sum(counts: DataFrame) -> DataFrame:
    return counts.groupBy("department_id").agg(*[F.sum(c).alias(c) for c in COUNTS])


def keep_headcount(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    keep_snapshots: int = 5,
) -> StreamingQuery:
    """Keep the totals at ``table`` up to date with the hire files that arrive in ``lines``.

    Every accepted record sets its id's department, nulls included. Records apply in order of
    landed_at, file name and line, whatever order the files arrive in. A replayed batch rewrites its
    own rows and adds to the totals of the batch before it, so it changes nothing. ``prepare``
    turns a micro-batch into landed lines first. Of the totals written by this run, the newest
    ``keep_snapshots`` stay.
    """
    spark = lines.sparkSession
    made: list[str] = []
    in_file = ["id", "landed_at", "file_name"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        department = F.col("department_id")
        records = (
            L.accepted_hires(batch)
            .select(*in_file, "line_no", department.alias("first"), department.alias("last"))
            .withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
            .repartition(*in_file, "block")  # once, for all that is done by block
            .persist()
        )
        try:
            blocks = _joined(records, [*in_file, "block"], ["line_no"])
            write_batch_partition(_joined(blocks, in_file, ["block"]), f"{table}/{FILES}", batch_id)
            files = _read_files(spark, table)
            new = files.where(F.col(BATCH) == batch_id)
            earlier = files.where(F.col(BATCH) < batch_id).join(new.select("id").distinct(), "id", "left_semi")
            touched = earlier.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
            changes = [
                _counts(_steps(records, [*in_file, "block"], ["line_no"]), firsts=False),
                _counts(_steps(blocks, in_file, ["block"]), firsts=False),
                _counts(_changed_steps(touched), firsts=True, sign=F.col("sign")),
            ]
            totals = read_snapshot(spark, table, TOTALS_SCHEMA, before=batch_id)
            for change in changes:
                totals = totals.unionByName(change)
            made.append(write_snapshot(spark, table, batch_id, _sum(totals)))
            while len(made) > keep_snapshots:
                remove_own_folder(spark, made.pop(0))
        finally:
            records.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def _read_files(spark: SparkSession, table: str) -> DataFrame:
    schema = StructType([*FILE_SCHEMA.fields, BATCH_FIELD])
    path = f"{table}/{FILES}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_headcount(spark: SparkSession, table: str) -> DataFrame:
    """Per department: its hires now, those who began there, and the moves in and out.

    ``hires = first_hires + moved_in - moved_out``. A department that everyone left keeps its row;
    the null department holds the hires without one.
    """
    hires = F.col("first_hires") + F.col("moved_in") - F.col("moved_out")
    return read_snapshot(spark, table, TOTALS_SCHEMA).select("department_id", hires.alias("hires"), *COUNTS)
