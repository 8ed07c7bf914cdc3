"""Export jobs: single-file and no-clobber CSV exports, lossless round trips, counted loads.

Each job writes under an output root (by default a fresh folder under the
session's shared checkpoint folder) and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loadkit.sources import csv as CSV
from loadkit.sources.loads import counted_load
from loadkit.sources.parquet import read_table
from loadkit.workspace import new_folder

COUNTS_SCHEMA = StructType(
    [StructField("records_read", LongType()), StructField("records_written", LongType())]
)

LABEL_SCHEMA = StructType([StructField("id", IntegerType()), StructField("label", StringType())])


def _root(spark: SparkSession, output_root: str | None, purpose: str) -> str:
    return output_root.rstrip("/") if output_root else new_folder(spark, purpose)


def write_csv_single_export(
    spark: SparkSession, tables: str, output_root: str | None = None
) -> DataFrame:
    """Export departments as one headerless CSV file in a new folder and read it back as text."""
    root = _root(spark, output_root, "exports")
    folder = CSV.write_csv_single(read_table(spark, tables, "departments"), f"{root}/departments")
    return spark.read.csv(folder)


def write_csv_no_clobber(
    spark: SparkSession, tables: str, output_root: str | None = None, name: str = "dims"
) -> DataFrame:
    """Export jobs, then departments, under one name; the second lands beside the first.

    Returns every row of both exports: ``export_no`` 1 or 2, ``id`` and ``label``. Labels come
    back as they were, whatever quotes, commas, backslashes or line breaks they hold.
    """
    root = _root(spark, output_root, "exports")

    def export(table: str) -> str:
        rows = CSV.mark_backslashes(read_table(spark, tables, table))
        return CSV.write_csv_no_clobber(rows, root, name, **CSV.LOSSLESS_WRITE_OPTIONS)

    first, second = export("jobs"), export("departments")
    if first == second:
        raise RuntimeError(f"second export overwrote {first}")

    def back(folder: str, number: int) -> DataFrame:
        return CSV.read_csv_lossless(spark, folder, LABEL_SCHEMA).select(
            F.lit(number).cast("int").alias("export_no"), "id", "label"
        )

    return back(first, 1).unionByName(back(second, 2))


def csv_round_trip_hires(
    spark: SparkSession, tables: str, output_root: str | None = None
) -> DataFrame:
    """Write the hires table as CSV in parallel and read it back unchanged, value for value."""
    hires = read_table(spark, tables, "hired_employees")
    folder = f"{_root(spark, output_root, 'exports')}/hired_employees"
    CSV.write_csv_lossless(hires, folder)
    return CSV.read_csv_lossless(spark, folder, hires.schema)


def load_row_counts(spark: SparkSession, tables: str, output_root: str | None = None) -> DataFrame:
    """Rows read and written by a load of hires with a department to a new CSV folder."""
    hires = read_table(spark, tables, "hired_employees")
    folder = f"{_root(spark, output_root, 'exports')}/hires_with_department"
    read, written = counted_load(
        hires,
        lambda df: df.where(F.col("department_id").isNotNull()),
        lambda df: CSV.write_csv_lossless(df, folder),
    )
    return spark.createDataFrame([(read, written)], COUNTS_SCHEMA)
