"""Loads that replace database tables and count the records they read and write.

Counts come from ``DataFrame.observe``: named aggregates computed by the write
itself, so they count logical rows once however many tasks, retries or scans the
load makes, and schema inference or previews are never counted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadkit.sources.csv import read_csv_inferred
from loadkit.sources.tables import overwrite_table, read_table

LOAD_RESULT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_written", LongType()),
    ]
)


@dataclass(frozen=True)
class ManifestEntry:
    """One table of a load: where its headerless CSV files are and what its columns are called."""

    table_name: str
    load_order: int
    columns: Sequence[str]
    target_schema: str
    paths: Sequence[str]


def observed_count(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter attached; read the count after the first action on it."""
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def counted_load(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame], object],
) -> tuple[int, int]:
    """Run ``write(transform(df))`` once and return (records read, records written).

    Both counters are observed inside the same job. Never place this below a global
    sort: a range-partitioning sample pass would be counted too.
    """
    read_df, read_obs = observed_count(df, "records_read")
    out_df, out_obs = observed_count(transform(read_df), "records_written")
    write(out_df)
    return int(read_obs.get["rows"]), int(out_obs.get["rows"])


def load_tables(
    spark: SparkSession,
    entries: Sequence[ManifestEntry],
    jdbc_url: str | None = None,
    properties: Mapping[str, str] | None = None,
    read_options: Mapping[str, str] | None = None,
    history: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Replace each manifest table with its CSV files; report rows read and written.

    Every input is resolved (files listed, column types inferred, columns named)
    before the first write, so a missing file or a wrong column list fails the load
    before any table is touched. Tables are then replaced one by one in load order;
    a rerun replaces them all again, so a load stopped part way is repaired by
    running it again. ``rows_written`` is counted from the table after the write.

    With ``history`` the result is also kept there, one partition per ``load_id``
    (a new id by default; rerunning with the same id replaces that load's rows), with
    the time the load finished.
    """
    ordered = sorted(entries, key=lambda e: e.load_order)
    staged = []
    for e in ordered:
        df = read_csv_inferred(spark, list(e.paths), names=list(e.columns), **dict(read_options or {}))
        staged.append((e, df))
    results = []
    for e, df in staged:
        table = f"{e.target_schema}.{e.table_name}"
        observed, obs = observed_count(df, f"read_{e.table_name}")
        overwrite_table(observed, table, jdbc_url, properties)
        rows_read = int(obs.get["rows"])
        rows_written = read_table(spark, table, jdbc_url, properties).count()
        results.append((e.table_name, rows_read, rows_written))
    result = spark.createDataFrame(results, LOAD_RESULT_SCHEMA)
    if history is not None:
        (
            result.withColumn("loaded_at", F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp"))
            .withColumn("load_id", F.lit(load_id or uuid.uuid4().hex))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(history)
        )
    return result
