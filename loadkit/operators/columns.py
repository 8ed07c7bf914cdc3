"""Projections and small row operators: naming, nesting, lifting, maxima, duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadkit.functions.strings import full_name
from loadkit.operators.cleaning import quoted


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position; a list of another length than the column count is an error."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(
            f"cannot name {len(df.columns)} columns with {len(names)} names: {names}"
        )
    return df.toDF(*names)


def nest_columns(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Group flat columns into struct columns.

    ``groups`` maps a struct name to the columns it holds, in order. Each struct takes
    the place of its first member; other columns stay where they are. The structs are
    never null; their fields keep their values and nulls.
    """
    member_of = {}
    for struct_name, members in groups.items():
        for m in members:
            if m not in df.columns:
                raise ValueError(f"no column {m!r} to nest into {struct_name!r}")
            member_of[m] = struct_name
    out, placed = [], set()
    for name in df.columns:
        group = member_of.get(name)
        if group is None:
            out.append(F.col(quoted(name)))
        elif group not in placed:
            placed.add(group)
            out.append(F.struct(*[F.col(quoted(m)) for m in groups[group]]).alias(group))
    return df.select(*out)


def select_nested_fields(df: DataFrame, paths: Sequence[str | Sequence[str]]) -> DataFrame:
    """Lift struct fields to top-level columns named after the leaf.

    A path is a column name or a sequence of names (``("name", "firstname")``); names
    may contain dots, which are taken literally.
    """
    cols = []
    for path in paths:
        parts = [path] if isinstance(path, str) else list(path)
        c = F.col(quoted(parts[0]))
        for part in parts[1:]:
            c = c.getField(part)
        cols.append(c.alias(parts[-1]))
    return df.select(*cols)


def format_full_name(
    df: DataFrame,
    name_col: str = "name",
    salary_col: str = "salary",
    parts: Sequence[str] = ("firstname", "middlename", "lastname"),
    alias: str = "full_name",
) -> DataFrame:
    """Append ``first middle last, salary`` built from a name struct's trimmed parts.

    Each part loses leading and trailing characters U+0000 to U+0020; an empty
    middle name leaves two spaces; a null part or salary gives null.
    """
    name = F.col(quoted(name_col))
    return df.withColumn(
        alias, full_name(*[name.getField(p) for p in parts], F.col(quoted(salary_col)))
    )


def column_max(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row holding the greatest non-null value of ``column`` (null if all are null)."""
    return df.agg(F.max(F.col(quoted(column))).alias(alias or f"max_{column}"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns, null equal to null.

    Planned as a hash aggregate on every column with a map-side partial step, so
    many copies of one row are combined before the shuffle.
    """
    return df.dropDuplicates()
