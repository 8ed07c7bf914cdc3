"""Replacing and reading database tables: JDBC, or the session's table catalog.

``overwrite_table`` drops and recreates the table's rows in one Spark write. That
is not atomic: a failure part way may leave the table empty or partial, and a
rerun restores it. With a JDBC URL the rows go through Spark's JDBC sink (one
connection per partition, batched inserts); without one the table is a managed
table of the Spark catalog, which must already hold the table's database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _jdbc_options(properties: Mapping[str, str] | None) -> dict[str, str]:
    return dict(properties or {})


def overwrite_table(
    df: DataFrame,
    table: str,
    jdbc_url: str | None = None,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Replace the rows of ``table`` (``schema.table``) with ``df``.

    For JDBC, ``properties`` carries user, password, driver and options such as
    ``batchsize`` or ``truncate`` (keep the table definition and only empty it);
    ``num_partitions`` caps the number of parallel connections.
    """
    if jdbc_url is None:
        df.write.mode("overwrite").format("parquet").saveAsTable(table)
        return
    options = _jdbc_options(properties)
    if num_partitions is not None:
        options["numPartitions"] = str(num_partitions)
    df.write.mode("overwrite").jdbc(jdbc_url, table, properties=options)


def read_table(
    spark: SparkSession,
    table: str,
    jdbc_url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` back from the database or the catalog.

    JDBC reads allow aggregate push-down, so counting a table runs ``COUNT(*)`` in
    the database instead of moving its rows.
    """
    if jdbc_url is None:
        return spark.read.table(table)
    options = {"pushDownAggregate": "true", **_jdbc_options(properties)}
    return spark.read.jdbc(jdbc_url, table, properties=options)


def ensure_catalog_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database at ``location`` if the session has none of that name."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
