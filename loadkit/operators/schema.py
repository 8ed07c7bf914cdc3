"""Conforming tables to a target schema and reporting schema drift.

Drift is computed over *column catalogs*: DataFrames with one row per column of
``(table_name, side, position, column_name, data_type, nullable, metadata)``.
A catalog is built from ``df.schema`` (no table rows are read) or kept as a table,
so one query checks every table of a load at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from loadkit.operators.cleaning import quoted

SOURCE = "source"
TARGET = "target"

CATALOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("side", StringType()),
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("nullable", BooleanType()),
        StructField("metadata", StringType()),
    ]
)

FIELD_COLUMNS = ["column_name", "data_type", "nullable", "metadata"]


def conform_to_schema(
    df: DataFrame,
    target: StructType,
    strict: bool = False,
    case_sensitive: bool = True,
    parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return the target's columns in the target's order, typed as the target says.

    A target column takes the source column of the same name (exact case unless
    ``case_sensitive=False``) cast to the target type; a value that does not fit
    becomes null (``try_cast``), or raises with ``strict=True``. Target columns
    missing from the source are typed nulls; extra source columns are dropped.
    Structs are cast field by field by position, so fields can be renamed.
    ``parsers`` maps a target column to a function that builds its value from the
    source column instead of a cast (for example a strict timestamp format).
    Target nullability is not enforced.
    """
    parsers = dict(parsers or {})
    if case_sensitive:
        lookup = {name: name for name in df.columns}
    else:
        lookup = {}
        for name in df.columns:
            lookup.setdefault(name.lower(), name)
    cols = []
    for field in target.fields:
        key = field.name if case_sensitive else field.name.lower()
        source = lookup.get(key)
        if source is None:
            value = F.lit(None).cast(field.dataType)
        else:
            c = F.col(quoted(source))
            if field.name in parsers:
                value = parsers[field.name](c).cast(field.dataType)
            elif strict:
                value = c.cast(field.dataType)
            else:
                value = c.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def _metadata_text(metadata: dict) -> str:
    return json.dumps(metadata, separators=(",", ":"), sort_keys=True)


def catalog_rows(table_name: str, side: str | None, schema: StructType, simple_types: bool = False):
    """Catalog rows for one schema: one per top-level column, 1-based positions.

    Types are Spark's JSON form (``"long"``, ``{"type":"struct",...}``), or the simple
    SQL name (``bigint``) with ``simple_types=True``.
    """
    for i, f in enumerate(schema.fields, start=1):
        data_type = f.dataType.simpleString() if simple_types else f.dataType.json()
        yield (table_name, side, i, f.name, data_type, f.nullable, _metadata_text(f.metadata))


def schema_catalog(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    side: str | None = None,
    simple_types: bool = False,
) -> DataFrame:
    """A column catalog DataFrame built from schemas (driver-side metadata only).

    Its size is the number of columns, not rows, so it is safe to build on the driver.
    """
    rows = [r for name, schema in schemas.items() for r in catalog_rows(name, side, schema, simple_types)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def _side_counts(catalog: DataFrame, keys: list[str]) -> DataFrame:
    is_source = (F.col("side") == SOURCE).cast("long")
    is_target = (F.col("side") == TARGET).cast("long")
    return catalog.groupBy("table_name", *keys).agg(
        F.sum(is_source).alias("_n_source"), F.sum(is_target).alias("_n_target")
    )


def _excess(counts: DataFrame, keys: list[str]) -> DataFrame:
    diff = F.col("_n_source") - F.col("_n_target")
    return counts.where(diff != 0).select(
        "table_name",
        F.when(diff > 0, F.lit(SOURCE)).otherwise(F.lit(TARGET)).alias("side"),
        *keys,
        F.abs(diff).alias("n"),
    )


def column_name_drift(catalog: DataFrame) -> DataFrame:
    """Per table, column names occurring more often on one side than the other.

    Names compare exactly (case, spaces and dots matter); position never does.
    ``n`` is the excess count. Tables whose name multisets agree have no rows.
    """
    return _excess(_side_counts(catalog, ["column_name"]), ["column_name"])


def column_field_drift(catalog: DataFrame) -> DataFrame:
    """Per table, whole fields (name, type text, nullability, metadata) in excess on one side."""
    return _excess(_side_counts(catalog, FIELD_COLUMNS), FIELD_COLUMNS)


def validate_schema(catalog: DataFrame) -> DataFrame:
    """Per table: ``names_ok``, ``fields_ok`` and ``in_sync``.

    ``names_ok`` holds when the source and target multisets of column names are equal;
    ``fields_ok`` when the multisets of whole fields are equal. Both are always
    evaluated. Field counts are aggregated once and rolled up to names, then tables,
    each step on far fewer rows than the catalog.
    """
    fields = _side_counts(catalog, FIELD_COLUMNS).withColumn(
        "_d", F.col("_n_source") - F.col("_n_target")
    )
    names = fields.groupBy("table_name", "column_name").agg(
        F.sum("_d").alias("_name_d"), F.max(F.abs("_d")).alias("_field_d")
    )
    return names.groupBy("table_name").agg(
        F.bool_and(F.col("_name_d") == 0).alias("names_ok"),
        F.bool_and(F.col("_field_d") == 0).alias("fields_ok"),
    ).withColumn("in_sync", F.col("names_ok") & F.col("fields_ok"))


def schema_drift(
    spark: SparkSession, source: StructType, target: StructType, simple_types: bool = True
) -> DataFrame:
    """Fields of two schemas present more often on one side, with the pair's verdicts.

    Columns: side, column_name, data_type, nullable, metadata, n, names_ok, fields_ok.
    The verdicts are the same on every row.
    """
    catalog = schema_catalog(spark, {"pair": source}, SOURCE, simple_types).unionByName(
        schema_catalog(spark, {"pair": target}, TARGET, simple_types)
    )
    drift = column_field_drift(catalog)
    # Both catalogs describe one table, so the verdict is exactly one row.
    verdict = validate_schema(catalog).select("table_name", "names_ok", "fields_ok")
    return drift.join(F.broadcast(verdict), "table_name").drop("table_name")


def plan_conforming(catalog: DataFrame) -> DataFrame:
    """What conforming each source table to its target will do to every column.

    One row per table on both sides and column name: ``drop``, ``fill`` with nulls, ``ambiguous``
    (a name found twice on a side), ``cast`` or ``keep``. ``null_risk`` warns of nulls in a column
    that must not have any. ``likely_source`` names the one dropped column that a filled column
    equals but for case and outer spaces. Names are otherwise compared exactly.
    """
    source, target = F.col("side") == "source", F.col("side") == "target"
    one_type = lambda side: F.when(F.count_if(side) == 1, F.max(F.when(side, F.col("data_type"))))
    names = catalog.groupBy("table_name", "column_name").agg(
        F.count_if(source).alias("in_source"),
        F.count_if(target).alias("in_target"),
        one_type(source).alias("source_type"),
        one_type(target).alias("target_type"),
        F.coalesce(F.bool_or(F.when(source, F.col("nullable"))), F.lit(False)).alias("may_be_null"),
        F.coalesce(F.bool_or(F.when(target, ~F.col("nullable"))), F.lit(False)).alias("required"),
    )
    table = Window.partitionBy("table_name")
    on_both = names.withColumns(
        {"_source": F.max("in_source").over(table), "_target": F.max("in_target").over(table)}
    ).where("_source > 0 and _target > 0")
    action = (
        F.when(F.col("in_target") == 0, "drop")
        .when(F.col("in_source") == 0, "fill")
        .when((F.col("in_source") > 1) | (F.col("in_target") > 1), "ambiguous")
        .when(F.col("source_type") != F.col("target_type"), "cast")
        .otherwise("keep")
    )
    alike = Window.partitionBy("table_name", F.trim(F.lower("column_name")))
    dropped = F.when(F.col("action") == "drop", F.col("column_name"))
    only = F.when(F.count(dropped).over(alike) == 1, F.max(dropped).over(alike))
    loses = (F.col("action") == "fill") | (F.col("action").isin("cast", "keep") & F.col("may_be_null"))
    return on_both.withColumn("action", action).select(
        "table_name",
        "column_name",
        "action",
        "source_type",
        "target_type",
        (F.col("required") & loses).alias("null_risk"),
        F.when(F.col("action") == "fill", only).alias("likely_source"),
    )
