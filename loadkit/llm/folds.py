"""Stable splits of documents into training and held-out rows, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int, doc_id: Column | str = "doc_id") -> Column:
    """Whether a document falls into the held-out fold, by the CRC-32 of its id as text."""
    key = F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1))
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def labels_by_id(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` with one row per id: the larger of repeated labels, without nulls."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def sample_per_label(rows: DataFrame, label: str, most: int, key: str = "text") -> DataFrame:
    """About ``most`` rows of each label, or all rows of a label that has fewer.

    Rows are chosen by a hash of ``key``, so the choice is the same on every run and no row
    moves between tasks. Rows with equal keys are chosen together.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])
    draw = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 20)) / (1 << 20)
    return rows.where(draw < shares[F.col(label)])
