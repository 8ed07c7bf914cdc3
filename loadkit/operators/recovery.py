"""A second reading of rejected hire records, for files written with another separator or stray quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadkit.functions.records import csv_fields, field_value, has_unclosed_quote, parse_long
from loadkit.operators import landing as L
from loadkit.operators.partitioning import evaluate_once

#: Separators that a landed file may use; of equally good ones the earlier counts.
SEPARATORS = (",", ";", "\t", "|")


def file_separators(lines: DataFrame) -> DataFrame:
    """``(file_name, separator)``: per hire file, the separator under which most records load."""
    readings = {s: f"_read_{i}" for i, s in enumerate(SEPARATORS)}
    records = evaluate_once(
        L.landed_records(lines, [L.HIRES]),
        ["file_name", *(csv_fields(F.col("record"), s).alias(c) for s, c in readings.items())],
    )

    def loads(fields: Column) -> Column:
        has_id = parse_long(field_value(F.get(fields, 0))).isNotNull()
        return (F.size(fields) == len(L.HIRE_COLUMNS)) & ~has_unclosed_quote(fields) & has_id

    counts = records.groupBy("file_name").agg(*[F.count_if(loads(F.col(c))).alias(c) for c in readings.values()])
    ranked = [
        F.struct(F.col(c).alias("n"), F.lit(-i).alias("place"), F.lit(s).alias("separator"))
        for i, (s, c) in enumerate(readings.items())
    ]
    return counts.select("file_name", F.array_max(F.array(*ranked))["separator"].alias("separator"))


def reread_hires(lines: DataFrame) -> DataFrame:
    """Every rejected hire record, read again with its file's separator.

    Where a quote still isn't closed, the quotes of the record count as ordinary characters.
    Returns the file, line and typed fields, with ``reason`` null if the record now loads, and
    ``cause``: what kept it from loading at first, ``separator`` or ``quote``.
    """
    rejected = L.parse_hire_records(lines).where("rejected").select("file_name", "line_no", "line", "record")
    record, separator = F.col("record"), F.col("separator")
    fields = F.coalesce(*[F.when(separator == s, csv_fields(record, s)) for s in SEPARATORS])
    reread = evaluate_once(
        rejected.join(file_separators(lines), "file_name"),
        ["file_name", "line_no", "line", "record", "separator", fields.alias("_raw")],
    )
    plain = F.split(record, F.concat(F.lit("["), separator, F.lit("]")))
    values = F.when(has_unclosed_quote(F.col("_raw")), plain).otherwise(F.transform("_raw", field_value))
    valued = evaluate_once(reread, ["file_name", "line_no", "line", "separator", values.alias("_values")])
    typed = evaluate_once(
        valued,
        [
            "file_name",
            "line_no",
            "line",
            *L.hire_fields(F.col("_values")),
            F.when(separator == ",", "quote").otherwise("separator").alias("cause"),
            (F.size("_values") == len(L.HIRE_COLUMNS)).alias("_complete"),
        ],
    )
    reason = F.when(~F.col("_complete"), L.FIELD_COUNT).when(F.col("id").isNull(), L.BAD_ID)
    return typed.withColumn("reason", reason).drop("_complete")
