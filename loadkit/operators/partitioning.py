"""Partitioning helpers for CPU-heavy per-row work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A small table stored as one Parquet row group is read by one task; parsing or
    tokenising it would then run on one core. Such a frame is repartitioned
    round-robin to ``min_partitions`` (default: the cluster's default parallelism).
    A large table already read as many splits is returned unchanged, so no shuffle
    is added where the scan is parallel.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def evaluate_once(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Select ``columns`` so that each is computed once per row, even under later filters.

    Catalyst pushes a filter below the projection that defines its columns by
    copying their expressions into the filter; for expensive expressions (regular
    expressions over whole records) that evaluates them several times per row. A
    one-element generator between the two keeps the filter above it, so the
    projection runs exactly once.
    """
    packed = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.inline(F.array(packed)))
