"""Hires held back until their department is known, from two streams of landed files.

Hire files and department files are taken in by two streams with progress of their own. A hire
is released at the landing time of its file or, if later, of its department's first record. A
release covers a span of landing time that both streams have passed, and appends the hires
released in that span. So neither stream can run ahead of the other, and what is held needs no
state: it is what no release has covered.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from loadkit.operators import landing as L
from loadkit.sources.snapshots import last_commit, read_appended, write_snapshot
from loadkit.streaming.hires import run_stream, write_batch_partition
from loadkit.workspace import path_exists

_LANDED = [
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("landed_at", TimestampType()),
]
HIRES_SCHEMA = StructType([*_LANDED, StructField("id", LongType()), StructField("department_id", IntegerType())])
DEPARTMENTS_SCHEMA = StructType([*_LANDED, StructField("id", IntegerType()), StructField("name", StringType())])
RELEASED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("id", LongType()),
        StructField("department_id", IntegerType()),
        StructField("department", StringType()),
        StructField("released_at", TimestampType()),
    ]
)


def _take_in(lines, folder, name, accepted, schema, available_now, prepare) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        write_batch_partition(accepted(batch).select(*schema.fieldNames()), f"{folder}/{name}", batch_id)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{folder}/progress/{name}")
    return run_stream(writer, available_now)


def take_in_hires(
    lines: DataFrame,
    folder: str,
    available_now: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Take in the accepted hire records of a stream of landed files, to be held under ``folder``."""
    return _take_in(lines, folder, "hires", L.accepted_hires, HIRES_SCHEMA, available_now, prepare)


def take_in_departments(
    lines: DataFrame,
    folder: str,
    available_now: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Take in the accepted department records of a stream of landed files."""

    def accepted(batch: DataFrame) -> DataFrame:
        return L.parse_dimension_records(batch.where("target = 'departments'"))

    return _take_in(lines, folder, "departments", accepted, DEPARTMENTS_SCHEMA, available_now, prepare)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def release_hires(spark: SparkSession, folder: str, through: _dt.datetime | None = None) -> None:
    """Append the hires that can be released to the table of released hires.

    ``through`` says that every file landed until then has been taken in by both streams. Without
    it a release stops short of the latest landing time that both have reached, as more files may
    have landed at that very time. A time that an earlier release covered changes nothing.

    Hires that landed since the last release are read by their landing time; older ones are
    read again only if a department landed for the first time since.
    """
    hires = _read(spark, f"{folder}/hires", HIRES_SCHEMA)
    departments = _read(spark, f"{folder}/departments", DEPARTMENTS_SCHEMA)
    if through is None:
        reached = [df.agg(F.unix_micros(F.max("landed_at"))).first()[0] for df in (hires, departments)]
        if None in reached:
            return
        end = min(reached) - 1
    else:
        end = round(through.timestamp() * 1_000_000)
    table = f"{folder}/released"
    begin = last_commit(spark, table)
    if begin is not None and end <= begin:
        return

    until = F.timestamp_micros(F.lit(end))
    names = L.versions(departments.where(F.col("landed_at") <= until), ["id"], ["name"])
    firsts = names.groupBy("id").agg(F.min("valid_from").alias("first_at"))
    names = names.join(firsts, "id").withColumnsRenamed({"id": "department_id", "name": "department"})
    hires = hires.where((F.col("landed_at") <= until) & F.col("department_id").isNotNull())
    if begin is None:
        waiting = hires
    else:
        since = F.timestamp_micros(F.lit(begin))
        waiting = hires.where(F.col("landed_at") > since)
        appeared = firsts.where(F.col("first_at") > since).select(F.col("id").alias("department_id"))
        if not appeared.isEmpty():
            held = hires.where(F.col("landed_at") <= since).join(appeared, "department_id", "left_semi")
            waiting = waiting.unionByName(held)
    released_at = F.greatest("landed_at", "first_at")
    named = (F.col("valid_from") <= released_at) & (F.col("valid_to").isNull() | (released_at < F.col("valid_to")))
    released = waiting.join(names, "department_id").where(named).withColumn("released_at", released_at)
    write_snapshot(spark, table, end, released.select(*RELEASED_SCHEMA.fieldNames()))


def read_released_hires(spark: SparkSession, folder: str) -> DataFrame:
    """All hires released so far, with their department's name as it was at their release."""
    return read_appended(spark, f"{folder}/released", RELEASED_SCHEMA)
