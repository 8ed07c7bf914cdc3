"""Undeclared references between tables, found from the values that their columns share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadkit.sources.parquet import write_table
from loadkit.workspace import new_folder

#: Least percentage of a column's filled rows that must hold a value of the key ...
ROWS_MATCHED = 95
#: ... and of the key's values that must occur in the column.
VALUES_USED = 90
KINDS = {"string": "text", "int": "number", "bigint": "number"}
_RANGE = ("least_number", "greatest_number", "least_text", "greatest_text")


def compared_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """``(table, column)`` of every column of text or whole numbers."""
    return [(name, column) for name, table in tables.items() for column, kind in table.dtypes if kind in KINDS]


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``(column, number, text, n)``: how often each whole number or text occurs per column.

    ``column`` is the column's place in ``compared_columns``. Nulls are counted too. Whole numbers are
    compared as such, whatever their width, as writing them out would take most of the time.
    """
    place = {column: i for i, column in enumerate(compared_columns(tables))}

    def values(name: str, table: DataFrame) -> DataFrame | None:
        def cell(column: str, kind: str) -> Column:
            value, is_text = F.col(f"`{column}`"), KINDS[kind] == "text"
            return F.struct(
                F.lit(place[name, column]).alias("column"),
                (F.lit(None) if is_text else value).cast("bigint").alias("number"),
                (value if is_text else F.lit(None)).cast("string").alias("text"),
            )

        cells = [cell(column, kind) for column, kind in table.dtypes if kind in KINDS]
        return table.select(F.inline(F.array(*cells))) if cells else None

    cells = [v for v in (values(name, table) for name, table in tables.items()) if v is not None]
    return reduce(DataFrame.unionByName, cells).groupBy("column", "number", "text").agg(F.count("*").alias("n"))


def propose_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns that nearly always hold a key of another table, and use nearly all of its values.

    A key is a column of text or whole numbers without nulls or repeats. ``filled`` counts the
    column's rows with a value, ``orphans`` those whose value the key lacks, and ``unused`` the
    key's values that the column lacks. The database can enforce a reference without orphans.

    All columns are compared at once: equal values meet in one row per value, which holds each
    column at most once, so its size is bounded by the number of columns. Values outside the range
    of every key of another table are left out before.
    """
    spark = next(iter(tables.values())).sparkSession
    values = write_table(column_values(tables), new_folder(spark, "column-values"))
    is_null = F.col("number").isNull() & F.col("text").isNull()
    found = values.groupBy("column").agg(
        F.sum(F.when(is_null, 0).otherwise(F.col("n"))).alias("filled"),
        F.count_if(~is_null).alias("key_values"),
        F.max("n").alias("most"),
        F.count_if(is_null).alias("nulls"),
        *[f(c).alias(f"{name}_{c}") for c in ("number", "text") for name, f in (("least", F.min), ("greatest", F.max))],
    )
    names = spark.createDataFrame(
        [(i, *column) for i, column in enumerate(compared_columns(tables))],
        "column int, table_name string, column_name string",
    )
    # one row per column of the tables
    found = write_table(found.join(F.broadcast(names), "column"), new_folder(spark, "column-figures"))
    is_key = (F.col("most") == 1) & (F.col("nulls") == 0)
    keys = found.where(is_key).select(F.col("column").alias("key"), F.col("table_name").alias("key_table"), *_RANGE)
    ranges = (
        found.select("column", "table_name", is_key.alias("is_key"))
        .join(F.broadcast(keys), F.col("table_name") != F.col("key_table"), "left")
        .groupBy("column", "is_key")
        .agg(*[(F.min if c.startswith("least") else F.max)(c).alias(c) for c in _RANGE])
    )
    # A key's own values all stay, as columns of other tables look for them.
    near = F.col("is_key") | F.col("number").between(F.col("least_number"), F.col("greatest_number"))
    near = near | F.col("text").between(F.col("least_text"), F.col("greatest_text"))
    shared = (
        values.where(~is_null)
        .join(F.broadcast(ranges), "column")
        .where(near)
        .groupBy("number", "text")
        .agg(F.collect_list(F.struct("column", "n", "is_key")).alias("cells"))
        .where((F.size("cells") > 1) & F.exists("cells", lambda c: c["is_key"]))
    )
    holders = shared.select("cells", F.explode(F.filter("cells", lambda c: c["is_key"])["column"]).alias("key"))
    pairs = holders.select("key", F.inline("cells")).where(F.col("key") != F.col("column"))
    matched = pairs.groupBy("column", "key").agg(F.sum("n").alias("rows"), F.count("*").alias("used"))

    def percent(part: str, whole: str, least: int) -> Column:
        return F.col(part) * 100 >= F.col(whole) * least

    column = found.select("column", "table_name", "column_name", "filled")
    key = found.select(
        F.col("column").alias("key"),
        F.col("table_name").alias("key_table"),
        F.col("column_name").alias("key_column"),
        "key_values",
    )
    return (
        matched.join(F.broadcast(column), "column")
        .join(F.broadcast(key), "key")
        .where(F.col("table_name") != F.col("key_table"))
        .where(percent("rows", "filled", ROWS_MATCHED) & percent("used", "key_values", VALUES_USED))
        .select(
            "table_name",
            "column_name",
            "key_table",
            "key_column",
            "filled",
            (F.col("filled") - F.col("rows")).alias("orphans"),
            (F.col("key_values") - F.col("used")).alias("unused"),
        )
    )
