"""How long hires take to land, kept as one small quantile sketch per night.

Sketches merge: percentiles over any range of nights come from the summaries alone, and a new
night is added without reading earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.functions.timestamps import seconds_between, utc_date
from loadkit.operators import landing as L

#: Accuracy of a sketch: with 2000, a percentile's rank is off by about a quarter of a percent.
SKETCH_SIZE = 2000
NIGHTS_SCHEMA = "hires long, delays binary, night date"


def summarize_nights(lines: DataFrame, table: str) -> None:
    """Write a summary of each UTC date on which hires of ``lines`` landed to ``table``.

    Pass whole nights. A night that is passed again replaces its summary; others stay untouched.
    A delay is the whole seconds from hire to landing, negative for hires announced ahead; accepted
    records without a hire time are left out.
    """
    hires = L.accepted_hires(lines).where("datetime is not null")
    delay = seconds_between(F.col("datetime"), F.col("landed_at"))
    nights = hires.groupBy(utc_date(F.col("landed_at")).alias("night")).agg(
        F.count("*").alias("hires"), F.kll_sketch_agg_bigint(delay, F.lit(SKETCH_SIZE)).alias("delays")
    )
    (
        nights.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("night")
        .parquet(table)
    )


def read_nights(spark: SparkSession, table: str) -> DataFrame:
    """The summaries ``(hires, delays, night)``; a filter on ``night`` reads only those nights."""
    return spark.read.schema(NIGHTS_SCHEMA).parquet(table)


def percentiles_by_period(nights: DataFrame) -> DataFrame:
    """Hires, median and 95th percentile of the delay for each month and year of ``nights``."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("night", p).alias("start")) for p in ("month", "year")])
    merged = (
        nights.select("hires", "delays", F.inline(periods))
        .groupBy("period", "start")
        .agg(F.sum("hires").alias("hires"), F.kll_merge_agg_bigint("delays").alias("delays"))
    )
    at = lambda rank: F.kll_sketch_get_quantile_bigint("delays", F.lit(rank))
    return merged.select(
        "period", "start", "hires", at(0.5).alias("median_seconds"), at(0.95).alias("p95_seconds")
    )
