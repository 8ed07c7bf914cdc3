"""Quality rules on repeated lines, within a document and across a host's documents.

Navigation bars, banners and licence lines recur on many pages of a host. Lines that do are
taken off a document, and a document of which little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm.tables import materialize, read_table
from loadkit.operators.partitioning import evaluate_once

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = r"[\x20\x09-\x0D]+"
#: A line of several words is common on a host, whatever its size, if more distinct texts than this have it.
COMMON_TEXTS = 20
SEVERAL_WORDS = 3
#: A shorter line must also be in more than this share of the host's distinct texts.
COMMON_SHARE = 0.05
#: A document is depleted if common lines held more than this share of its words.
DEPLETED_SHARE = 0.5


def words_of(text: Column) -> Column:
    """The runs of characters between spaces, tabs and line breaks."""
    return F.filter(F.split(text, SEPARATORS), lambda word: word != "")


def _covered_words(places: Column) -> Column:
    """How many words lie in three-word windows that begin at the given places, in any order."""
    zero = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))

    def cover(state: Column, place: Column) -> Column:
        new = F.least(F.lit(3), place - state["last"])
        return F.struct(place.alias("last"), (state["n"] + new).alias("n"))

    return F.aggregate(F.sort_array(places), zero, cover, lambda state: state["n"])


def line_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``host``, ``content`` (a hash of the text) and counts for every row.

    Counts: n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (words in three-word
    windows that occur twice or more). ``text`` stays as it is. A null text counts as empty, a
    null source as a host of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    host = F.coalesce(F.col("source").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = evaluate_once(
        docs,
        [
            "doc_id",
            F.col("text").cast("string").alias("text"),
            host.alias("host"),
            F.xxhash64(text).alias("content"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            words_of(text).alias("words"),
            lines.alias("lines"),
        ],
    )
    rest = F.slice("words", 2, F.size("words"))
    pairs = F.zip_with("words", rest, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    hashed = evaluate_once(
        first,
        [
            *("doc_id", "text", "host", "content", "n_symbols"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            pairs.alias("pairs"),
        ],
    )
    # the window of three words at a place is the pair there and the pair after it
    after = F.slice("pairs", 2, F.size("pairs"))
    triples = F.filter(
        F.zip_with("pairs", after, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))),
        lambda h: h.isNotNull(),
    )
    kept = [c for c in hashed.columns if c != "pairs"]
    windows = evaluate_once(hashed, [*kept, triples.alias("triples")])

    # sorting brings equal windows together; those with an equal neighbour are repeated
    placed = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    ordered = evaluate_once(windows, [*kept, F.when(repeats, placed).alias("placed")])
    equal = F.zip_with(
        "placed",
        F.slice("placed", 2, F.size("placed")),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    places = F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))
    repeated = F.coalesce(_covered_words(places), F.lit(0)).cast("long")
    return ordered.select(*kept, repeated.alias("n_repeat_words"))


def common_line_words(docs: DataFrame, share: float = COMMON_SHARE, texts: int = COMMON_TEXTS) -> DataFrame:
    """``(host, content, common_words, places)``: the lines that are common on the text's host.

    ``common_words`` counts their words and ``places`` has their places in the text, from 0.

    Lines are compared in lower case, with digits and outer white space set aside. Copies of a
    text count as one, so copying alone makes no line common.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    host = F.coalesce(F.col("source").cast("string"), F.lit(""))
    lines = docs.select(
        host.alias("host"),
        F.xxhash64(text).alias("content"),
        F.posexplode(F.split(F.lower(text), "\n")).alias("place", "line"),
    )
    line = F.trim(F.col("line"), F.lit(SPACES))
    plain = F.when(line.rlike("[1-9]"), F.translate(line, "123456789", "000000000")).otherwise(line)
    words = F.when(line != "", F.size(F.split(line, SEPARATORS)))
    lines = lines.select("host", "content", "place", F.xxhash64(plain).alias("line"), words.alias("n"))
    lines = materialize(lines.where("n is not null").distinct(), "lines")
    sizes = lines.groupBy("host").agg(F.countDistinct("content").alias("host_texts"))
    common = (
        lines.groupBy("host", "line")
        .agg(F.countDistinct("content").alias("texts"), F.max("n").alias("n"))
        .where(F.col("texts") > texts)
        .join(sizes, "host")
        .where((F.col("n") >= SEVERAL_WORDS) | (F.col("texts") > share * F.col("host_texts")))
        .select("host", "line")
    )
    found = lines.join(common, ["host", "line"]).groupBy("host", "content")
    return found.agg(F.sum("n").alias("common_words"), F.collect_list("place").alias("places"))


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``; null places take nothing off."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("i"), F.lit(0).alias("off"), line.alias("line")))
    marks = F.transform(places, lambda i: F.struct(i.alias("i"), F.lit(1).alias("off"), F.lit("").alias("line")))
    # sorting puts each mark right after the line that it takes off
    ordered = F.sort_array(F.concat(lines, marks))
    left = F.zip_with(
        ordered,
        F.slice(ordered, 2, F.size(ordered)),
        lambda a, b: F.when((a["off"] == 0) & ~F.coalesce(a["i"] == b["i"], F.lit(False)), a["line"]),
    )
    return F.when(places.isNull(), text).otherwise(F.array_join(left, "\n"))


def apply_line_rules(docs: DataFrame) -> DataFrame:
    """The statistics of every row, ``common_words``, ``base_failed``, ``kept`` and the cleaned ``text``.

    ``text`` lacks the lines that are common on its host; the counts are those of the whole text.

    A document fails the base rules with under 50 words, or if more than half of its words are
    in repeated windows. It is kept if it passes and common lines held no more than half of its
    words. Repeated rows are judged alike; other columns are ignored.
    """
    found = line_statistics(docs).join(common_line_words(docs), ["host", "content"], "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    common = F.coalesce("common_words", F.lit(0))
    return found.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (common <= DEPLETED_SHARE * F.col("n_words"))).alias("kept"),
        common.alias("common_words"),
        without_lines(F.col("text"), F.col("places")).alias("text"),
    )


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Line and repetition rules for every document."""
    return apply_line_rules(read_table(spark, folder, "documents")).drop("text")
