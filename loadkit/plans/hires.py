"""Jobs over the typed ``hired_employees`` table and its ``departments`` and ``jobs``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadkit.functions.timestamps import utc_date
from loadkit.operators import cleaning as C
from loadkit.operators.columns import column_max, dedupe_rows, nest_columns
from loadkit.operators.joins import Reference, flag_orphans
from loadkit.operators.schema import conform_to_schema, schema_drift
from loadkit.sources.parquet import read_table

# The database's hires table: the schema a load must match.
HIRES_TARGET = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("datetime", TimestampType()),
        StructField("department_id", IntegerType()),
        StructField("job_id", IntegerType()),
    ]
)

# A reporting target with narrower and changed types and a load stamp.
HIRES_REPORT_TARGET = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("datetime", DateType()),
        StructField("department_id", StringType()),
        StructField("job_id", ShortType()),
        StructField("JOB_TS", TimestampType()),
    ]
)

# The pinned load time used by the load-stamp jobs: 2024-01-15 10:30:00.123456 UTC.
DEFAULT_LOAD_TIME = _dt.datetime(2024, 1, 15, 10, 30, 0, 123456, tzinfo=_dt.timezone.utc)


def instant_literal(ts: _dt.datetime) -> Column:
    """A ``TIMESTAMP`` literal for an aware datetime, exact to the microsecond in any session zone."""
    if ts.tzinfo is None:
        raise ValueError("load times must carry a time zone")
    delta = ts - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def hires(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "hired_employees")


def clean_strings_hires(spark: SparkSession, tables: str, database: str = "netezza") -> DataFrame:
    """Hires with non-printable characters removed from strings, then ``null`` escaped."""
    return C.clean_strings(hires(spark, tables), database)


def escape_null_literal_hires(spark: SparkSession, tables: str, database: str = "netezza") -> DataFrame:
    """Hires with the exact name ``null`` turned into ``null `` for a netezza load."""
    return C.escape_null_literal(hires(spark, tables), database)


def truncate_hire_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Hires with every timestamp floored to the whole second."""
    return C.truncate_timestamps(hires(spark, tables))


def truncate_hire_timestamps_as_text(spark: SparkSession, tables: str) -> DataFrame:
    """Hires with times rendered as ``yyyy-MM-dd HH:mm:ss`` UTC text, fraction floored away."""
    return C.truncate_timestamps(hires(spark, tables), as_string=True)


def add_job_ts(spark: SparkSession, tables: str, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Hires stamped with one pinned load time in ``JOB_TS``."""
    return C.add_job_ts(hires(spark, tables), instant_literal(load_time))


def conform_hires_to_target(spark: SparkSession, tables: str) -> DataFrame:
    """Hires conformed to the reporting target: its columns, order and types."""
    return conform_to_schema(hires(spark, tables), HIRES_REPORT_TARGET, parsers={"datetime": utc_date})


def nest_hire_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Hires with person fields and reference ids each grouped into a struct."""
    return nest_columns(
        hires(spark, tables),
        {"person": ["name", "datetime"], "refs": ["department_id", "job_id"]},
    )


def latest_hire_time(spark: SparkSession, tables: str) -> DataFrame:
    """The greatest hire time as stored."""
    return column_max(hires(spark, tables).select("datetime"), "datetime", "max_datetime")


def dedupe_hired_employees(spark: SparkSession, tables: str) -> DataFrame:
    """Hires without exact repeated rows."""
    return dedupe_rows(hires(spark, tables))


def orphan_hire_references(spark: SparkSession, tables: str) -> DataFrame:
    """Hires whose department or job id is set but unknown, with one flag per reference."""
    return flag_orphans(
        hires(spark, tables),
        [
            Reference("department_id", read_table(spark, tables, "departments"), "id", "bad_department"),
            Reference("job_id", read_table(spark, tables, "jobs"), "id", "bad_job"),
        ],
    )


def validate_hires_against_target(spark: SparkSession, tables: str) -> DataFrame:
    """Fields of the hires schema drifting from the database target, with both verdicts."""
    source = hires(spark, tables).schema
    drift = schema_drift(spark, source, HIRES_TARGET, simple_types=True)
    return drift.select("side", "column_name", "data_type", "nullable", "names_ok", "fields_ok")


def departments_hiring_above_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC year, the departments that hired more people than the mean over all departments.

    A department's hires are its distinct employee ids; one without hires counts as zero in the
    mean.
    """
    departments = read_table(spark, tables, "departments").select(F.col("id").alias("department_id"), "department")
    known = hires(spark, tables).where("datetime is not null").join(departments, "department_id")
    counts = known.groupBy(F.year(utc_date(F.col("datetime"))).alias("year"), "department_id", "department").agg(
        F.count_distinct("id").alias("hires")
    )
    total = F.sum("hires").over(Window.partitionBy("year"))
    mean = total / departments.agg(F.count("*")).scalar()
    return counts.withColumn("mean_hires", mean).where("hires > mean_hires")


# DuckDB statements stating what the hires jobs return, over tables registered as
# views under their names; the tests compare each job with its statement.
CLEAN_STRINGS_HIRES_SQL = """
SELECT id,
       CASE WHEN regexp_replace(name, '\\p{C}', '', 'g') = 'null' THEN 'null '
            ELSE regexp_replace(name, '\\p{C}', '', 'g') END AS name,
       datetime, department_id, job_id
FROM hired_employees
"""

ESCAPE_NULL_LITERAL_HIRES_SQL = """
SELECT id, CASE WHEN name = 'null' THEN 'null ' ELSE name END AS name, datetime, department_id, job_id
FROM hired_employees
"""

TRUNCATE_HIRE_TIMESTAMPS_SQL = """
SELECT id, name, to_timestamp(floor(epoch_us(datetime) / 1000000)) AS datetime, department_id, job_id
FROM hired_employees
"""

TRUNCATE_HIRE_TIMESTAMPS_AS_TEXT_SQL = """
SELECT id, name,
       strftime(to_timestamp(floor(epoch_us(datetime) / 1000000)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         AS datetime,
       department_id, job_id
FROM hired_employees
"""

ADD_JOB_TS_SQL = """
SELECT *, TIMESTAMPTZ '2024-01-15 10:30:00.123456+00' AS JOB_TS FROM hired_employees
"""

CONFORM_HIRES_TO_TARGET_SQL = """
SELECT TRY_CAST(id AS INTEGER) AS id, name, CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS datetime,
       CAST(department_id AS VARCHAR) AS department_id, TRY_CAST(job_id AS SMALLINT) AS job_id,
       CAST(NULL AS TIMESTAMPTZ) AS JOB_TS
FROM hired_employees
"""

NEST_HIRE_COLUMNS_SQL = """
SELECT id, struct_pack(name := name, datetime := datetime) AS person,
       struct_pack(department_id := department_id, job_id := job_id) AS refs
FROM hired_employees
"""

LATEST_HIRE_TIME_SQL = "SELECT max(datetime) AS max_datetime FROM hired_employees"

DEDUPE_HIRED_EMPLOYEES_SQL = "SELECT DISTINCT id, name, datetime, department_id, job_id FROM hired_employees"

ORPHAN_HIRE_REFERENCES_SQL = """
SELECT h.id, h.name, h.datetime, h.department_id, h.job_id,
       h.department_id IS NOT NULL AND h.department_id NOT IN (SELECT id FROM departments) AS bad_department,
       h.job_id IS NOT NULL AND h.job_id NOT IN (SELECT id FROM jobs) AS bad_job
FROM hired_employees h
WHERE (h.department_id IS NOT NULL AND h.department_id NOT IN (SELECT id FROM departments))
   OR (h.job_id IS NOT NULL AND h.job_id NOT IN (SELECT id FROM jobs))
"""
# DuckDB statements stating what the hires jobs return, over tables registered as
# views under their names; the tests compare each job with its statement.
CLEAN_STRINGS_HIRES_SQL = """
SELECT id,
       CASE WHEN regexp_replace(name, '\\p{C}', '', 'g') = 'null' THEN 'null '
            ELSE regexp_replace(name, '\\p{C}', '', 'g') END AS name,
       datetime, department_id, job_id
FROM hired_employees
"""

ESCAPE_NULL_LITERAL_HIRES_SQL = """
SELECT id, CASE WHEN name = 'null' THEN 'null ' ELSE name END AS name, datetime, department_id, job_id
FROM hired_employees
"""

TRUNCATE_HIRE_TIMESTAMPS_SQL = """
SELECT id, name, to_timestamp(floor(epoch_us(datetime) / 1000000)) AS datetime, department_id, job_id
FROM hired_employees
"""

TRUNCATE_HIRE_TIMESTAMPS_AS_TEXT_SQL = """
SELECT id, name,
       strftime(to_timestamp(floor(epoch_us(datetime) / 1000000)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         AS datetime,
       department_id, job_id
FROM hired_employees
"""

ADD_JOB_TS_SQL = """
SELECT *, TIMESTAMPTZ '2024-01-15 10:30:00.123456+00' AS JOB_TS FROM hired_employees
"""

CONFORM_HIRES_TO_TARGET_SQL = """
SELECT TRY_CAST(id AS INTEGER) AS id, name, CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS datetime,
       CAST(department_id AS VARCHAR) AS department_id, TRY_CAST(job_id AS SMALLINT) AS job_id,
       CAST(NULL AS TIMESTAMPTZ) AS JOB_TS
FROM hired_employees
"""

NEST_HIRE_COLUMNS_SQL = """
SELECT id, struct_pack(name := name, datetime := datetime) AS person,
       struct_pack(department_id := department_id, job_id := job_id) AS refs
FROM hired_employees
"""

LATEST_HIRE_TIME_SQL = "SELECT max(datetime) AS max_datetime FROM hired_employees"

DEDUPE_HIRED_EMPLOYEES_SQL = "SELECT DISTINCT id, name, datetime, department_id, job_id FROM hired_employees"

ORPHAN_HIRE_REFERENCES_SQL = """
SELECT h.id, h.name, h.datetime, h.department_id, h.job_id,
       h.department_id IS NOT NULL AND h.department_id NOT IN (SELECT id FROM departments) AS bad_department,
       h.job_id IS NOT NULL AND h.job_id NOT IN (SELECT id FROM jobs) AS bad_job
FROM hired_employees h
WHERE (h.department_id IS NOT NULL AND h.department_id NOT IN (SELECT id FROM departments))
   OR (h.job_id IS NOT NULL AND h.job_id NOT IN (SELECT id FROM jobs))
"""

DEPARTMENTS_HIRING_ABOVE_MEAN_SQL = """
WITH counts AS (
  SELECT year(h.datetime AT TIME ZONE 'UTC')::INT AS year, d.id AS department_id, d.department,
         count(DISTINCT h.id) AS hires
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE h.datetime IS NOT NULL GROUP BY ALL
), means AS (
  SELECT year, sum(hires) / (SELECT count(*) FROM departments) AS mean_hires FROM counts GROUP BY year
)
SELECT year, department_id, department, hires, mean_hires FROM counts JOIN means USING (year)
WHERE hires > mean_hires
"""
