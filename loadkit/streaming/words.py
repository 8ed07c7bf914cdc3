"""Running word counts over text files arriving as a stream.

The counts live in Spark's checkpointed aggregation state (one row per word,
partitioned by word), so a restarted job continues from the last committed batch
without counting a file twice. After every batch the full counts are written as a
replay-safe snapshot (see ``loadkit.sources.snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadkit.operators.words import tokenize, word_count
from loadkit.sources.snapshots import read_snapshot, write_snapshot

WORD_COUNTS_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])


def read_text_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines (``line``) of text files appearing under ``source``, split at line feeds only.

    Every other character of a line, carriage returns included, is kept.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(source).withColumnRenamed("value", "line")


def running_word_counts(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` holding the count of every word seen so far."""
    spark = lines.sparkSession
    counts = word_count(tokenize(lines, positions=False))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(spark, table, batch_id, batch.select("word", "n"))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts as of the newest committed batch."""
    return read_snapshot(spark, table, WORD_COUNTS_SCHEMA)
