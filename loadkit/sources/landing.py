"""Reading landed CSV files as numbered lines, in batch or as a stream.

Landed files are read with Spark's splittable text source, split at line feeds
only, so a large file is spread over many tasks and never held in one row. Line
numbers are rebuilt from the read itself: each split of a file is one run of
consecutive row ids inside one task, so a row's line number is the number of
lines in the file's earlier splits plus its place in its own split. Only one
small row per split (its first row id and line count) is aggregated and joined
back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The raw columns every landed-file reader provides before lines are numbered.
RAW_COLUMNS = ["line", "_path", "_block", "_landed"]


def _with_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_landed"),
    )


def read_landed_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of landed files with their file path, split offset and modification time."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return _with_metadata(spark.read.option("lineSep", "\n").text(paths))


def landed_text_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same raw lines from files arriving under ``source`` (a path or glob), as a stream."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_metadata(reader.text(source))


def number_landed_lines(
    raw: DataFrame,
    target: str,
    root: str | None = None,
    file_name: Callable[[Column], Column] | None = None,
    landed_at: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Landed lines ``(file_name, target, line_no, line, landed_at)`` from raw lines.

    ``file_name`` is the file's path with ``root`` (and the slash after it) removed
    when the path starts with it, and ``landed_at`` the file's modification time;
    either can instead be computed from the path by the given functions (for a
    landing zone that records them in folder names). Works on any static frame from
    ``read_landed_text``, including one micro-batch of ``landed_text_stream``.
    """
    rows = raw.select(*RAW_COLUMNS, F.monotonically_increasing_id().alias("_row"))
    splits = rows.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    path = F.col("_path")
    if file_name is not None:
        name = file_name(path)
    elif root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    else:
        name = path
    # The path is read once per split, not with every line.
    splits = splits.withColumn("file_name", name)
    if landed_at is not None:
        splits = splits.withColumn("landed_at", landed_at(path))
    # One row per split: adaptive execution measures it at run time and broadcasts
    # it when small (the usual case), else joins by shuffle.
    numbered = rows.join(splits.drop("_n"), ["_path", "_block"])
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.select(
        "file_name",
        F.lit(target).alias("target"),
        line_no.alias("line_no"),
        "line",
        F.col("landed_at" if landed_at is not None else "_landed").alias("landed_at"),
    )


def read_landed_files(
    spark: SparkSession, paths: str | Sequence[str], target: str, root: str | None = None
) -> DataFrame:
    """Landed CSV files for one target table as numbered landed lines (see ``number_landed_lines``)."""
    return number_landed_lines(read_landed_text(spark, paths), target, root)
