"""Sets of keys as bit maps of fixed size, to skip rows that can't match before any shuffle.

A map has the same size for any number of keys. It lets through every row whose key is in
the set and some others, so an exact join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 32768  # bits in one value of bitmap_construct_agg


def place(key: Column | str, bits: int) -> Column:
    """The place of a key in a map of ``bits`` bits."""
    return F.pmod(F.xxhash64(key), F.lit(bits))


def build(places: DataFrame, bits: int) -> np.ndarray:
    """The map in which every place in the single column of ``places`` is set."""
    spots = places.toDF("place").distinct()
    blocks = (
        spots.groupBy(F.expr(f"place div {_BLOCK}").alias("block"))
        .agg(F.bitmap_construct_agg(F.expr(f"place % {_BLOCK}")).alias("bits"))
        .toArrow()
    )
    found = np.zeros((bits // _BLOCK, _BLOCK // 8), np.uint8)
    for block, part in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist(), strict=True):
        found[block] = np.frombuffer(part, np.uint8)
    return found.ravel()


def contains(found: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places are set."""
    return (found[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
