"""Reading the corpus tables and keeping intermediate results where every executor reaches them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadkit.workspace import new_folder

#: Large rows that are held together while a file is written or read.
LARGE_ROWS_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, so a lost executor costs
    only its own tasks and nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_large_rows(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, for rows of several megabytes: tasks read and pass them on one at a time.

    Spark sets the number of rows in a batch per session, whatever their size. So the result belongs
    to a session of its own, which shares the caller's cluster and leaves the caller's settings alone.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("parquet.block.size", LARGE_ROWS_BYTES).parquet(path)
    session = df.sparkSession.newSession()
    for setting in ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"):
        session.conf.set(setting, 1)
    return session.read.schema(df.schema).parquet(path)
