"""Tokenising text lines and counting words, exactly and approximately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadkit.functions.text import line_words, text_lines

# Words tracked by each frequent-items sketch. The error of a count falls with this number
# and stays well below 0.1% of all tokens at 10,000.
DEFAULT_COUNTERS = 10_000


def split_text_lines(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line of a text column (CRLF, CR or LF); a null text gives no line."""
    return df.select(*keep, F.explode(text_lines(F.col(text_col))).alias("line"))


def tokenize(
    df: DataFrame, line_col: str = "line", keep: Sequence[str] = (), positions: bool = True
) -> DataFrame:
    """One row per word of each line, split at single spaces (see ``line_words``).

    ``keep`` columns are carried to every word. With ``positions`` a 1-based ``pos``
    column gives the word's place in its line.
    """
    words = line_words(F.col(line_col))
    if positions:
        return df.select(*keep, F.posexplode(words).alias("pos", "word")).withColumn(
            "pos", (F.col("pos") + 1).cast("int")
        )
    return df.select(*keep, F.explode(words).alias("word"))


def word_count(tokens: DataFrame, by: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """Number of tokens ``n`` per distinct word (and per ``by`` group).

    A partial aggregate runs before the shuffle, so a very frequent word is
    combined within each task and never lands whole on one task.
    """
    return tokens.groupBy(*by, word_col).agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 10, word_col: str = "word") -> DataFrame:
    """The ``k`` words with the highest ``n``; ties go to the smaller word in code-point order.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k`` and
    only those reach the final merge.
    """
    return counts.orderBy(F.col("n").desc(), F.col(word_col).asc()).limit(k)


def top_words_per_group(
    tokens: DataFrame, by: Sequence[str], k: int = 10, word_col: str = "word"
) -> DataFrame:
    """Per group, the ``k`` most frequent words with ``rank`` 1..k (ties broken by word).

    The ``row_number() <= k`` filter lets Spark insert a group limit before the
    window's shuffle, so each task forwards at most ``k`` rows per group.
    """
    counts = word_count(tokens, by, word_col)
    order = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col(word_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", word_col, "n")


def approx_distinct_words(tokens: DataFrame, lg_config_k: int = 14, word_col: str = "word") -> DataFrame:
    """Estimated number of distinct words, as one ``distinct_words`` double.

    Each task builds a HyperLogLog sketch of 2^lg_config_k buckets (about 1.04 /
    sqrt(2^k) relative error: 0.8% for the default 14) and only the sketches are
    merged, so the shuffle is a few kilobytes per task however many words pass.
    """
    sketch = F.hll_sketch_agg(F.col(word_col), lg_config_k)
    return tokens.agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_words"))


_SUMMARY_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def approx_top_words(
    tokens: DataFrame, k: int = 10, counters: int = DEFAULT_COUNTERS, word_col: str = "word"
) -> DataFrame:
    """Estimated top ``k`` words with ``est_n``, from mergeable frequent-item sketches.

    Each task tracks at most ``counters`` words, whatever the vocabulary, so the shuffle holds
    one bounded sketch per task. The sketch names only words that it can tell from the rest;
    if those are fewer than ``k``, counts lie too close together and all words are counted.
    """
    words = tokens.select(F.col(word_col).alias("word"))
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(counters))
    found = words.agg(top.alias("top")).select(F.inline("top")).toDF("word", "est_n").collect()
    if len(found) < k:
        return top_words(word_count(words), k).withColumnRenamed("n", "est_n")
    ranked = sorted(found, key=lambda row: (-row.est_n, row.word))
    return tokens.sparkSession.createDataFrame(ranked, "word string, est_n long")
