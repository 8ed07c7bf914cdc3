"""A search index of every word's places in a set of texts, and phrase searches answered from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadkit.sources.parquet import write_table

#: Words are the longest runs of letters, marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Lines whose words are counted together before places are given out.
LINES_PER_BLOCK = 10_000
#: Places of a book that are searched together; no fewer than the words of a phrase.
PLACES_PER_BLOCK = 1 << 16


def word_places(lines: DataFrame) -> DataFrame:
    """``(word, book_id, place, line_no)`` of every word, with places counted through the whole book.

    Words are in lower case and run on across line ends. Places are summed up by blocks of lines
    first, so the lines of a long book never meet in one task.
    """
    words = F.regexp_extract_all(F.lower("line"), F.lit(WORD), 0)
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block")
    counted = lines.select("book_id", "line_no", block, words.alias("words")).where(F.size("words") > 0)
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("book_id", "block").agg(F.sum(F.size("words")).alias("n"))
    starts = blocks.select(
        "book_id", "block", F.coalesce(F.sum("n").over(before("book_id", "block")), F.lit(0)).alias("start")
    )
    within = F.coalesce(F.sum(F.size("words")).over(before("book_id", "block", "line_no")), F.lit(0))
    placed = counted.withColumn("within", within).join(starts, ["book_id", "block"])
    return placed.select(
        "book_id", "line_no", (F.col("start") + F.col("within")).alias("first"), F.posexplode("words").alias("i", "word")
    ).select("word", "book_id", (F.col("first") + F.col("i")).alias("place"), "line_no")


def write_index(lines: DataFrame, path: str) -> DataFrame:
    """Write the places of all words and return them.

    Each file covers some parts of the books and is sorted by word, so a search for few words reads
    only the pages that hold them. The places stay in the tasks that counted them: bringing each
    word's places together would shuffle the whole index and is of no use to a phrase search.
    """
    return write_table(word_places(lines).sortWithinPartitions("word", "book_id", "place"), path)


def opening_phrases(index: DataFrame, length: int) -> DataFrame:
    """The distinct phrases, as an array ``words``, that open the indexed books."""
    opening = index.where(F.col("place") < length).groupBy("book_id").agg(F.collect_list(F.struct("place", "word")).alias("o"))
    phrases = opening.where(F.size("o") == length).select(F.array_sort("o")["word"].alias("words"))
    return phrases.distinct()


def search_phrases(index: DataFrame, phrases: DataFrame, length: int, k: int = 10) -> DataFrame:
    """For each phrase of ``length`` words, the ``k`` books in which it occurs most often.

    The places of all words searched for are put in order, so that each place sees the words that
    follow it. A book is searched in blocks of places, and the first places of a block also end the
    phrases of the block before. So the work grows with the places of the words searched for, not
    with the number of phrases that share a word.
    """
    places = index.join(phrases.select(F.explode("words").alias("word")).distinct(), "word", "left_semi")
    own = F.floor(F.col("place") / PLACES_PER_BLOCK)
    ends_earlier = F.col("place") % PLACES_PER_BLOCK < length - 1
    blocks = F.when(ends_earlier, F.array(own, own - 1)).otherwise(F.array(own))
    in_order = Window.partitionBy("book_id", "block").orderBy("place")
    following = places.select("*", F.explode(blocks).alias("block")).select(
        "book_id",
        "line_no",
        F.array("word", *[F.lead("word", i).over(in_order) for i in range(1, length)]).alias("words"),
        (own == F.col("block")).alias("starts_here"),
        (F.lead("place", length - 1).over(in_order) - F.col("place")).alias("to_last"),
    )
    counts = (
        following.where(F.col("starts_here") & (F.col("to_last") == length - 1))
        .join(phrases, "words", "left_semi")
        .groupBy("words", "book_id")
        .agg(F.count("*").alias("occurrences"), F.min("line_no").alias("first_line"))
    )
    best = Window.partitionBy("words").orderBy(F.desc("occurrences"), "book_id")
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.array_join("words", " ").alias("phrase"), "rank", "book_id", "occurrences", "first_line"
    )
