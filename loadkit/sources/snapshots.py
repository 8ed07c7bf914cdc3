"""Replay-safe table snapshots for merges, batch or streaming.

Every merge writes a snapshot of the merged table to a folder of its own and then commits it
with a marker file that names the merge (a micro-batch id, or a load number for batch merges)
and the folder. Merge ``n`` reads the newest snapshot committed before ``n``, so a merge that
fails part way, or is replayed after a restart, computes the same rows again. No merge writes
to a folder that a reader may hold, so earlier results stay readable until their snapshot is
removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadkit.workspace import list_names, stored_bytes, touch


def _commits(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """``(merge, snapshot folder)`` of every commit."""
    parts = (name.partition("_") for name in list_names(spark, f"{table}/_commits"))
    return [(int(merge), folder) for merge, _, folder in parts if merge.isdigit()]


def _newest(spark: SparkSession, table: str, before: int | None) -> tuple[int, str] | None:
    return max((c for c in _commits(spark, table) if before is None or c[0] < before), default=None)


def last_commit(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The newest committed merge (below ``before`` if given), or None."""
    found = _newest(spark, table, before)
    return None if found is None else found[0]


def read_snapshot(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The committed snapshot (as of the newest merge below ``before``), or an empty frame."""
    stored = read_snapshot_if_any(spark, table, schema, before)
    return spark.createDataFrame([], schema) if stored is None else stored


def read_snapshot_if_any(
    spark: SparkSession, table: str, schema: StructType, before: int | None = None
) -> DataFrame | None:
    """The committed snapshot (as of the newest merge below ``before``), or None if there is none."""
    found = _newest(spark, table, before)
    return None if found is None else spark.read.schema(schema).parquet(f"{table}/{found[1]}")


def snapshot_bytes(spark: SparkSession, table: str, before: int | None = None) -> int:
    """Stored size of the snapshot that ``read_snapshot`` would read."""
    found = _newest(spark, table, before)
    return 0 if found is None else stored_bytes(spark, f"{table}/{found[1]}")


def read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of every merge, for a table whose merges each commit new rows only.

    Of a merge committed twice, as after a restart, the folder that sorts last counts.
    """
    folders = dict(sorted(_commits(spark, table))).values()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in folders])


def write_snapshot(spark: SparkSession, table: str, merge: int, merged: DataFrame) -> str:
    """Write and commit the snapshot of ``merge``; returns its folder."""
    folder = f"snapshot-{uuid.uuid4().hex}"
    merged.write.parquet(f"{table}/{folder}")
    touch(spark, f"{table}/_commits/{merge:012d}_{folder}")
    return f"{table}/{folder}"


def next_batch_id(spark: SparkSession, table: str) -> int:
    """The number for the next batch merge into ``table``: one past the newest commit."""
    last = last_commit(spark, table)
    return 0 if last is None else last + 1
