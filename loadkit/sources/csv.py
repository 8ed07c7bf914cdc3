"""Headerless CSV in and out.

Landed files are read as lines and split by the library's own record rules; writes, and
reads of what was written here, use Spark's CSV source and sink. Nothing is collected
to the driver: a single-file export funnels only the final write through one task
(after a shuffle, so upstream work stays parallel), and parallel exports write one
file per partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loadkit.functions.records import csv_fields, field_value, record_text
from loadkit.operators.cleaning import quoted
from loadkit.operators.columns import rename_positional

# Options under which every string and timestamp value of a table survives a CSV
# write and read: spaces are kept, null is written as \N (so it differs from an
# empty string), every value is quoted with "" as the escape, records may span
# lines, and timestamps keep microseconds and their UTC offset.
LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "quoteAll": "true",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
LOSSLESS_READ_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _records(spark: SparkSession, paths: str | Sequence[str], **options: str) -> DataFrame:
    """The fields of every record: a line that is not empty once a trailing carriage return is off."""
    lines = spark.read.options(lineSep="\n", **options).text(_paths(paths))
    record = record_text(F.col("value"))
    return lines.select(record.alias("record")).where("record <> ''").select(csv_fields(F.col("record")).alias("raw"))


def read_csv_raw(
    spark: SparkSession,
    paths: str | Sequence[str],
    names: Sequence[str] | None = None,
    num_columns: int | None = None,
    **options: str,
) -> DataFrame:
    """Headerless CSV as text columns ``_c0 ..``, optionally named by position.

    Records and fields follow ``loadkit.functions.records``. A missing or empty field is null
    and an extra one is dropped. Without ``num_columns`` the table is as wide as its widest
    record. Naming with a list of another length than the column count raises ``ValueError``.
    ``options`` go to Spark's text source.
    """
    records = _records(spark, paths, **options)
    if num_columns is None:
        num_columns = records.agg(F.max(F.size("raw"))).first()[0] or 0
    values = [field_value(F.get("raw", F.lit(i))) for i in range(num_columns)]
    df = records.select(*[F.when(v != "", v).alias(f"_c{i}") for i, v in enumerate(values)])
    return rename_positional(df, names) if names is not None else df


# Types a text column may have, from the narrowest, with the form its values must take.
INFERRED_TYPES = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9:.]+(Z|[+-][0-9:]+)?)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}


def infer_types(df: DataFrame) -> StructType:
    """The narrowest type that fits every value of each text column, in one aggregation.

    A column without values, or with values of no common type, stays a string.
    """
    if not df.columns:
        return df.schema
    checks = []
    for i, name in enumerate(df.columns):
        value = F.col(quoted(name))
        checks.append(F.count(value).alias(f"n_{i}"))
        for kind, form in INFERRED_TYPES.items():
            checks.append(F.count_if(value.rlike(form) & value.try_cast(kind).isNotNull()).alias(f"{kind}_{i}"))
    counts = df.agg(*checks).first()
    fields = []
    for i, name in enumerate(df.columns):
        fitting = (kind for kind in INFERRED_TYPES if counts[f"n_{i}"] and counts[f"{kind}_{i}"] == counts[f"n_{i}"])
        fields.append(f"{quoted(name)} {next(fitting, 'string')}")
    return StructType.fromDDL(", ".join(fields))


def infer_csv_schema(
    spark: SparkSession, paths: str | Sequence[str], num_columns: int | None = None, **options: str
) -> StructType:
    """Column types of headerless CSV, inferred over all records and all columns."""
    return infer_types(read_csv_raw(spark, paths, num_columns=num_columns, **options))


def read_csv_inferred(
    spark: SparkSession,
    paths: str | Sequence[str],
    names: Sequence[str] | None = None,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Headerless CSV with inferred column types, named by position.

    Inference is one extra scan; an explicit ``schema`` skips it. When ``names`` is given the
    width is ``len(names)``. Values that don't fit an explicit type are null.
    """
    width = len(names) if names is not None else len(schema.fields) if schema is not None else None
    raw = read_csv_raw(spark, paths, num_columns=width, **options)
    types = schema if schema is not None else infer_types(raw)
    df = raw.select(
        *[F.col(c).try_cast(f.dataType).alias(f.name) for c, f in zip(raw.columns, types.fields, strict=True)]
    )
    return rename_positional(df, names) if names is not None else df


def inferred_types(schema: StructType) -> list[tuple[int, str, str]]:
    """``(position, column_name, type)`` for each column of a schema."""
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]


def write_csv_single(
    df: DataFrame,
    folder: str,
    mode: str = "errorifexists",
    order_by: Sequence[str] | None = None,
    **options: str,
) -> str:
    """Write a folder holding exactly one headerless CSV data file; return the folder.

    A shuffle to one partition keeps upstream work parallel; ``order_by`` sorts the
    rows inside that single partition, since the shuffle itself keeps no order.
    Meant for small tables (one writer task); use ``write_csv_parallel`` otherwise.
    """
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    single.write.mode(mode).options(header="false", **options).csv(folder)
    return folder


def write_csv_parallel(
    df: DataFrame, folder: str, mode: str = "errorifexists", **options: str
) -> str:
    """Write headerless CSV with one file per partition; return the folder."""
    df.write.mode(mode).options(header="false", **options).csv(folder)
    return folder


def _exists_error(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", lambda: None)() or ""
    return condition == "PATH_ALREADY_EXISTS" or "already exists" in str(err)


def write_csv_no_clobber(
    df: DataFrame, root: str, name: str, single_file: bool = True, **options: str
) -> str:
    """Export to ``<root>/<name>.csv``, or ``<root>/<name>-<uuid>.csv`` if that exists.

    Spark's writer detects the existing folder on any file system, so an earlier
    export under the same name is never touched. Returns the folder written.
    """
    write = write_csv_single if single_file else write_csv_parallel
    path = f"{root.rstrip('/')}/{name}.csv"
    try:
        return write(df, path, "errorifexists", **options)
    except AnalysisException as err:
        if not _exists_error(err):
            raise
    return write(df, f"{root.rstrip('/')}/{name}-{uuid.uuid4()}.csv", "errorifexists", **options)


def _rewrite_strings(df: DataFrame, rewrite: Callable[[Column], Column]) -> DataFrame:
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    columns = [F.col(quoted(c)) for c in df.columns]
    return df.select(*[(rewrite(x) if c in strings else x).alias(c) for c, x in zip(df.columns, columns, strict=True)])


def mark_backslashes(df: DataFrame) -> DataFrame:
    r"""Put a backslash before strings that start with one, so that the text ``\N`` differs from null."""
    return _rewrite_strings(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def write_csv_lossless(df: DataFrame, folder: str, **options: str) -> str:
    """Write CSV in parallel so that every string, null and timestamp survives a read-back."""
    return write_csv_parallel(mark_backslashes(df), folder, **{**LOSSLESS_WRITE_OPTIONS, **options})


def read_csv_lossless(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV written by ``write_csv_lossless`` under the table's own schema."""
    merged: Mapping[str, str] = {**LOSSLESS_READ_OPTIONS, **options}
    df = spark.read.options(header="false", **merged).schema(schema).csv(_paths(paths))
    return _rewrite_strings(df, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
