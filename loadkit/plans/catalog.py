"""Schema-drift jobs over the ``column_catalog`` table, and building a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadkit.operators import schema as S
from loadkit.operators.references import propose_references
from loadkit.sources.parquet import read_table

# The landing and business tables whose schemas a catalog describes, in order.
CATALOGED_TABLES = ["hired_employees", "jobs", "departments", "people", "landed_lines"]

# The loaded tables between which references are looked for.
LOADED_TABLES = [
    "departments", "jobs", "load_manifest", "hired_employees", "landed_lines", "branch_landed_lines",
    "customer", "supplier", "part", "orders", "lineitem", "nation", "region",
]


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "column_catalog")


def column_name_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per cataloged table, column names in excess on one side, with the excess ``n``."""
    return S.column_name_drift(catalog(spark, tables))


def column_field_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per cataloged table, whole fields in excess on one side, with the excess ``n``."""
    return S.column_field_drift(catalog(spark, tables))


def validate_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Per cataloged table: names_ok, fields_ok and in_sync."""
    return S.validate_schema(catalog(spark, tables))


def plan_catalog_conforming(spark: SparkSession, tables: str) -> DataFrame:
    """Per cataloged table and column: what conforming the source to the target will do to it."""
    return S.plan_conforming(catalog(spark, tables))


def propose_foreign_keys(spark: SparkSession, tables: str) -> DataFrame:
    """References between the loaded tables that the database doesn't declare, with what violates them."""
    return propose_references({name: read_table(spark, tables, name) for name in LOADED_TABLES})


def build_column_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """One catalog row per top-level column of the landing and business tables.

    Only the tables' schemas are read (Parquet footers), never their rows; every
    column is reported nullable, as Spark reads Parquet columns.
    """
    schemas = {name: read_table(spark, tables, name).schema for name in CATALOGED_TABLES}
    built = S.schema_catalog(spark, schemas)
    return built.select("table_name", "position", "column_name", "data_type", "nullable", "metadata")


# DuckDB statements stating what the drift jobs return, over tables registered as
# views under their names; the tests compare each job with its statement.
_FIELD_COUNTS = """
WITH counts AS (
  SELECT table_name, column_name, data_type, nullable, metadata,
         count(*) FILTER (WHERE side = 'source') AS s, count(*) FILTER (WHERE side = 'target') AS t
  FROM column_catalog GROUP BY ALL
)"""

COLUMN_FIELD_DRIFT_SQL = _FIELD_COUNTS + """
SELECT table_name, CASE WHEN s > t THEN 'source' ELSE 'target' END AS side,
       column_name, data_type, nullable, metadata, CAST(abs(s - t) AS BIGINT) AS n
FROM counts WHERE s <> t
"""

COLUMN_NAME_DRIFT_SQL = """
WITH counts AS (
  SELECT table_name, column_name,
         count(*) FILTER (WHERE side = 'source') AS s, count(*) FILTER (WHERE side = 'target') AS t
  FROM column_catalog GROUP BY ALL
)
SELECT table_name, CASE WHEN s > t THEN 'source' ELSE 'target' END AS side, column_name,
       CAST(abs(s - t) AS BIGINT) AS n
FROM counts WHERE s <> t
"""

VALIDATE_SCHEMA_SQL = """
WITH names AS (
  SELECT table_name, column_name,
         count(*) FILTER (WHERE side = 'source') = count(*) FILTER (WHERE side = 'target') AS same
  FROM column_catalog GROUP BY ALL
), fields AS (
  SELECT table_name, column_name, data_type, nullable, metadata,
         count(*) FILTER (WHERE side = 'source') = count(*) FILTER (WHERE side = 'target') AS same
  FROM column_catalog GROUP BY ALL
), verdicts AS (
  SELECT n.table_name, n.names_ok, f.fields_ok
  FROM (SELECT table_name, bool_and(same) AS names_ok FROM names GROUP BY ALL) n
  JOIN (SELECT table_name, bool_and(same) AS fields_ok FROM fields GROUP BY ALL) f USING (table_name)
)
SELECT table_name, names_ok, fields_ok, names_ok AND fields_ok AS in_sync FROM verdicts
"""

PLAN_CATALOG_CONFORMING_SQL = """
WITH names AS (
  SELECT table_name, column_name,
         count(*) FILTER (WHERE side = 'source') AS s, count(*) FILTER (WHERE side = 'target') AS t,
         max(data_type) FILTER (WHERE side = 'source') AS st, max(data_type) FILTER (WHERE side = 'target') AS tt,
         count(*) FILTER (WHERE side = 'source' AND nullable) > 0 AS may_be_null,
         count(*) FILTER (WHERE side = 'target' AND NOT nullable) > 0 AS required
  FROM column_catalog
  WHERE table_name IN (SELECT table_name FROM column_catalog GROUP BY ALL HAVING count(DISTINCT side) = 2)
  GROUP BY ALL
), planned AS (
  SELECT *, CASE WHEN t = 0 THEN 'drop' WHEN s = 0 THEN 'fill' WHEN s > 1 OR t > 1 THEN 'ambiguous'
                 WHEN st <> tt THEN 'cast' ELSE 'keep' END AS action
  FROM names
)
SELECT table_name, column_name, action,
       CASE WHEN s = 1 THEN st END AS source_type, CASE WHEN t = 1 THEN tt END AS target_type,
       required AND (action = 'fill' OR (action IN ('cast', 'keep') AND may_be_null)) AS null_risk,
       CASE WHEN action = 'fill' THEN (
         SELECT CASE WHEN count(*) = 1 THEN max(d.column_name) END FROM planned d
         WHERE d.table_name = p.table_name AND d.action = 'drop'
           AND trim(lower(d.column_name)) = trim(lower(p.column_name))) END AS likely_source
FROM planned p
"""
