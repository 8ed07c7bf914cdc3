"""Jobs over the nested ``people`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadkit.functions.records import parse_long
from loadkit.functions.strings import full_name
from loadkit.operators.cleaning import strip_non_printable
from loadkit.operators.columns import column_max, select_nested_fields
from loadkit.operators.schema import conform_to_schema

NAME_TYPE = StructType(
    [
        StructField("firstname", StringType()),
        StructField("middlename", StringType()),
        StructField("lastname", StringType()),
    ]
)

# The declared schema of a people record: a name struct, id and gender as text, salary.
PEOPLE_SCHEMA = StructType(
    [
        StructField("name", NAME_TYPE),
        StructField("id", StringType()),
        StructField("gender", StringType()),
        StructField("salary", IntegerType()),
    ]
)

# A target with renamed name parts, a numeric id, a wider salary and a new column.
PEOPLE_TARGET = StructType(
    [
        StructField("id", LongType()),
        StructField(
            "name",
            StructType(
                [
                    StructField("first", StringType()),
                    StructField("middle", StringType()),
                    StructField("last", StringType()),
                ]
            ),
        ),
        StructField("salary", LongType()),
        StructField("hired", DateType()),
    ]
)


def people(spark: SparkSession, tables: str) -> DataFrame:
    """People records read under their declared nested schema."""
    return spark.read.schema(PEOPLE_SCHEMA).parquet(f"{tables.rstrip('/')}/people.parquet")


def people_name_report(spark: SparkSession, tables: str) -> DataFrame:
    """Name parts lifted next to salary, and the rendered ``first middle last, salary``."""
    lifted = select_nested_fields(
        people(spark, tables),
        [("name", "firstname"), ("name", "middlename"), ("name", "lastname"), "salary"],
    )
    return lifted.withColumn(
        "full_name",
        full_name(F.col("firstname"), F.col("middlename"), F.col("lastname"), F.col("salary")),
    )


def people_salary_max(spark: SparkSession, tables: str) -> DataFrame:
    """The highest salary, sentinels included."""
    return column_max(people(spark, tables).select("salary"), "salary", "max_salary")


def strip_non_printable_people(spark: SparkSession, tables: str) -> DataFrame:
    """People with non-printable characters removed from top-level strings; name untouched."""
    return strip_non_printable(people(spark, tables))


def conform_people_to_target(spark: SparkSession, tables: str) -> DataFrame:
    """People conformed to the target: numeric id, renamed name parts, wider salary, null hired."""
    return conform_to_schema(people(spark, tables), PEOPLE_TARGET, parsers={"id": parse_long})


# DuckDB statements stating what the people jobs return, over tables registered as
# views under their names; the tests compare each job with its statement.
PEOPLE_NAME_REPORT_SQL = """
WITH parts AS (
  SELECT name.firstname AS firstname, name.middlename AS middlename, name.lastname AS lastname, salary
  FROM people
)
SELECT firstname, middlename, lastname, salary,
       regexp_replace(firstname, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') || ' ' ||
       regexp_replace(middlename, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') || ' ' ||
       regexp_replace(lastname, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') || ', ' ||
       CAST(salary AS VARCHAR) AS full_name
FROM parts
"""

PEOPLE_SALARY_MAX_SQL = "SELECT max(salary) AS max_salary FROM people"

STRIP_NON_PRINTABLE_PEOPLE_SQL = """
SELECT name, regexp_replace(id, '\\p{C}', '', 'g') AS id, regexp_replace(gender, '\\p{C}', '', 'g') AS gender,
       salary
FROM people
"""

CONFORM_PEOPLE_TO_TARGET_SQL = """
SELECT CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id,
       struct_pack(first := name.firstname, middle := name.middlename, last := name.lastname) AS name,
       CAST(salary AS BIGINT) AS salary, CAST(NULL AS DATE) AS hired
FROM people
"""
