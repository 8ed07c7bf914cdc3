"""Preparing raw landed hire records for a database load.

The steps, in order: clean every text field for the target database, stamp one
load time, conform to the target schema (strict parsers turn invalid text into
null), report name and field drift against the target, floor timestamps to whole
seconds, and export CSV without overwriting an earlier export, counting the rows
read and written by the export itself.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadkit.functions.records import parse_int, parse_long, parse_utc_instant
from loadkit.operators.cleaning import add_job_ts, clean_strings, truncate_timestamps
from loadkit.operators.schema import conform_to_schema, schema_drift
from loadkit.plans.hires import instant_literal
from loadkit.sources import csv as CSV
from loadkit.sources.loads import counted_load

# The database's hires table with its load stamp.
LOAD_TARGET = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("datetime", TimestampType()),
        StructField("department_id", IntegerType()),
        StructField("job_id", IntegerType()),
        StructField("JOB_TS", TimestampType()),
    ]
)

# How each text field becomes its target type: signed integers and UTC instants
# of the form YYYY-MM-DDTHH:MM:SSZ, surrounding spaces ignored, anything else null.
TEXT_PARSERS = {
    "id": parse_long,
    "datetime": parse_utc_instant,
    "department_id": parse_int,
    "job_id": parse_int,
}


@dataclass
class PreparedLoad:
    rows: DataFrame
    export_path: str
    rows_read: int
    rows_written: int
    drift_before: DataFrame
    drift_after: DataFrame


def prepare_rows(
    raw: DataFrame,
    load_time: _dt.datetime,
    database: str = "netezza",
    target: StructType = LOAD_TARGET,
) -> DataFrame:
    """Clean, stamp, conform and floor raw all-text hire records (no side effects)."""
    cleaned = clean_strings(raw, database)
    stamped = add_job_ts(cleaned, instant_literal(load_time))
    conformed = conform_to_schema(stamped, target, parsers=TEXT_PARSERS)
    return truncate_timestamps(conformed)


def prepare_for_load(
    spark: SparkSession,
    raw: DataFrame,
    export_root: str,
    load_time: _dt.datetime,
    database: str = "netezza",
    target: StructType = LOAD_TARGET,
    name: str = "hired_employees",
) -> PreparedLoad:
    """Prepare raw records and export them; return the rows read back and the load's figures."""
    prepared = prepare_rows(raw, load_time, database, target)
    drift_before = schema_drift(spark, add_job_ts(raw, instant_literal(load_time)).schema, target)
    drift_after = schema_drift(spark, prepared.schema, target)
    path_holder = {}

    def export(df: DataFrame) -> None:
        path_holder["path"] = CSV.write_csv_no_clobber(
            CSV.mark_backslashes(df), export_root, name, single_file=False, **CSV.LOSSLESS_WRITE_OPTIONS
        )

    rows_read, rows_written = counted_load(raw, lambda df: prepare_rows(df, load_time, database, target), export)
    path = path_holder["path"]
    rows = CSV.read_csv_lossless(spark, path, target)
    return PreparedLoad(rows, path, rows_read, rows_written, drift_before, drift_after)
