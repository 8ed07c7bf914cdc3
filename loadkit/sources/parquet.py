"""Tables kept as one Parquet file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<folder>/<name>.parquet``.

    Column selection and filters applied later reach the Parquet scan as
    ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the stored rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
