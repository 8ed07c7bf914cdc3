"""Cleaning transforms chosen by column type.

Each transform is ``DataFrame -> DataFrame`` and composes with ``DataFrame.transform``.
It touches only top-level columns of the matching type, keeps column names, order
and row count, and builds a single ``select`` so the plan stays one projection.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from loadkit.functions.strings import NETEZZA, non_printable_removed, null_literal_escaped
from loadkit.functions.timestamps import floor_to_second, utc_text

JOB_TS = "JOB_TS"


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def _project(df: DataFrame, rewrite) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(quoted(field.name))
        new = rewrite(field, c)
        cols.append(c if new is None else new.alias(field.name))
    return df.select(*cols)


def _string_columns(df: DataFrame, columns: Iterable[str] | None) -> set[str]:
    names = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return names if columns is None else names & set(columns)


def strip_non_printable(
    df: DataFrame, columns: Iterable[str] | None = None, keep_whitespace: bool = False
) -> DataFrame:
    """Remove Unicode category C characters from top-level string columns.

    ``columns`` limits the change to the named string columns. Struct, array and
    other columns are copied unchanged. Nulls and empty strings stay as they are.
    """
    targets = _string_columns(df, columns)
    return _project(
        df,
        lambda f, c: non_printable_removed(c, keep_whitespace) if f.name in targets else None,
    )


def escape_null_literal(df: DataFrame, database: str) -> DataFrame:
    """For a netezza load, turn the exact string ``null`` into ``null `` in string columns.

    For any other database name, also one that differs only in case, the input is returned unchanged.
    """
    if database != NETEZZA:
        return df
    targets = _string_columns(df, None)
    return _project(df, lambda f, c: null_literal_escaped(c) if f.name in targets else None)


def clean_strings(df: DataFrame, database: str) -> DataFrame:
    """Strip non-printable characters from every string column, then escape ``null``.

    Both steps share one projection. Cleaning twice equals cleaning once.
    """
    targets = _string_columns(df, None)
    escape = database == NETEZZA

    def rewrite(f, c):
        if f.name not in targets:
            return None
        cleaned = non_printable_removed(c)
        return null_literal_escaped(cleaned) if escape else cleaned

    return _project(df, rewrite)


def truncate_timestamps(df: DataFrame, as_string: bool = False) -> DataFrame:
    """Floor every ``TIMESTAMP`` and ``TIMESTAMP_NTZ`` column to whole seconds.

    The result never rounds up and does not depend on the session time zone. With
    ``as_string=True`` instant columns are rendered as ``yyyy-MM-dd HH:mm:ss`` UTC text.
    """

    def rewrite(f, c):
        if isinstance(f.dataType, TimestampType):
            return utc_text(c) if as_string else floor_to_second(c, f.dataType)
        if isinstance(f.dataType, TimestampNTZType):
            floored = floor_to_second(c, f.dataType)
            return F.date_format(floored, "yyyy-MM-dd HH:mm:ss") if as_string else floored
        return None

    return _project(df, rewrite)


def add_job_ts(df: DataFrame, ts: _dt.datetime | Column | None = None) -> DataFrame:
    """Append a ``JOB_TS`` load stamp unless a column of that name exists in any case.

    ``ts`` pins one value for a whole load (a ``datetime`` or a Column); without it
    the stamp is ``current_timestamp()``, constant within one query.
    """
    if any(name.upper() == JOB_TS for name in df.columns):
        return df
    if ts is None:
        value = F.current_timestamp()
    elif isinstance(ts, Column):
        value = ts.cast("timestamp")
    else:
        value = F.lit(ts).cast("timestamp")
    return df.withColumn(JOB_TS, value)
