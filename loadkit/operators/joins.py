"""Joins against reference tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadkit.operators.cleaning import quoted


@dataclass(frozen=True)
class Reference:
    """A foreign key column of the fact table and the key column of its reference table."""

    column: str
    table: DataFrame
    key: str
    flag: str


def flag_orphans(
    facts: DataFrame,
    references: Sequence[Reference],
    keep: str = "orphans",
) -> DataFrame:
    """Add a boolean per reference: the fact's key is non-null and absent from the reference.

    Each reference's distinct keys are joined on with a left outer join, so fact rows
    (repeats included) are neither lost nor multiplied. With ``keep="orphans"`` only
    rows with at least one true flag are returned; ``keep="all"`` returns every row.
    Spark picks each join from the sizes it measures, and broadcasts small references.
    """
    out = facts
    flags = []
    for i, ref in enumerate(references):
        marker = f"__ref_{i}_found"
        keys = (
            ref.table.select(F.col(quoted(ref.key)).alias(f"__ref_{i}_key"))
            .where(F.col(f"__ref_{i}_key").isNotNull())
            .distinct()
            .withColumn(marker, F.lit(True))
        )
        out = out.join(keys, out[quoted(ref.column)] == keys[f"__ref_{i}_key"], "left")
        flag = F.col(quoted(ref.column)).isNotNull() & F.col(marker).isNull()
        out = out.withColumn(ref.flag, flag).drop(f"__ref_{i}_key", marker)
        flags.append(F.col(ref.flag))
    if keep == "orphans" and flags:
        cond = flags[0]
        for f in flags[1:]:
            cond = cond | f
        out = out.where(cond)
    return out
