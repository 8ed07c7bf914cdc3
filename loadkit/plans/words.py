"""Word-count jobs over the ``book_lines`` and ``documents`` tables.

Words are the pieces of a line split at single spaces after trailing spaces are
removed (see ``loadkit.functions.text.line_words``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadkit.operators import words as W
from loadkit.operators.cleaning import strip_non_printable
from loadkit.operators.partitioning import spread
from loadkit.sources.parquet import read_table


def _book_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The book lines, spread over all cores: tokenising is per-row CPU work."""
    return spread(read_table(spark, tables, "book_lines"))


def book_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return W.tokenize(_book_lines(spark, tables).select("line"), positions=False)


def word_count_top10(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent words of all book lines, ties by word."""
    return W.top_words(W.word_count(book_tokens(spark, tables)), 10)


def word_count_all(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct word of all book lines with its number of occurrences."""
    return W.word_count(book_tokens(spark, tables))


def tokenize_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every word of every book line with its book, line and 1-based position."""
    return W.tokenize(_book_lines(spark, tables), keep=["book_id", "line_no"])


def top_words_per_book(spark: SparkSession, tables: str) -> DataFrame:
    """For each book, its ten most frequent words with counts and ranks 1..10."""
    tokens = W.tokenize(_book_lines(spark, tables).select("book_id", "line"), keep=["book_id"], positions=False)
    return W.top_words_per_group(tokens, ["book_id"], 10)


def word_count_after_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts after removing non-printable characters (category C) from each line."""
    cleaned = strip_non_printable(_book_lines(spark, tables).select("line"))
    return W.word_count(W.tokenize(cleaned, positions=False))


def strip_non_printable_keep_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Book lines without non-printable characters, keeping tabs, LF and CR."""
    lines = _book_lines(spark, tables).select("book_id", "line_no", "line")
    return strip_non_printable(lines, ["line"], keep_whitespace=True)


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct words of all book lines (HyperLogLog sketches, ~0.8% error)."""
    return W.approx_distinct_words(book_tokens(spark, tables))


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated top ten words with counts low by at most 0.05% of all tokens."""
    return W.approx_top_words(book_tokens(spark, tables), 10)


def documents_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent words over the lines of all documents."""
    docs = spread(read_table(spark, tables, "documents").select("text"))
    lines = W.split_text_lines(docs, "text")
    return W.top_words(W.word_count(W.tokenize(lines, positions=False)), 10)


def documents_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct word over the lines of all documents with its count."""
    docs = spread(read_table(spark, tables, "documents").select("text"))
    return W.word_count(W.tokenize(W.split_text_lines(docs, "text"), positions=False))


# DuckDB statements stating what the word jobs return, over tables registered as
# views under their names; the tests compare each job with its statement.
_BOOK_WORDS = """
WITH words AS (
  SELECT book_id, line_no, string_split(rtrim(line, ' '), ' ') AS parts
  FROM book_lines WHERE line = '' OR rtrim(line, ' ') <> ''
)"""

WORD_COUNT_ALL_SQL = _BOOK_WORDS + """
SELECT word, count(*) AS n FROM (SELECT unnest(parts) AS word FROM words) GROUP BY word
"""

WORD_COUNT_TOP10_SQL = WORD_COUNT_ALL_SQL + "ORDER BY n DESC, word LIMIT 10\n"

TOKENIZE_LINES_SQL = _BOOK_WORDS + """
SELECT book_id, line_no, CAST(generate_subscripts(parts, 1) AS INTEGER) AS pos, unnest(parts) AS word
FROM words
"""

TOP_WORDS_PER_BOOK_SQL = _BOOK_WORDS + """,
counts AS (
  SELECT book_id, word, count(*) AS n FROM (SELECT book_id, unnest(parts) AS word FROM words)
  GROUP BY book_id, word
),
ranked AS (
  SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS INTEGER) AS rank,
         word, n
  FROM counts
)
SELECT book_id, rank, word, n FROM ranked WHERE rank <= 10
"""

WORD_COUNT_AFTER_CLEANING_SQL = """
WITH cleaned AS (SELECT regexp_replace(line, '\\p{C}', '', 'g') AS line FROM book_lines),
words AS (
  SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM cleaned WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT word, count(*) AS n FROM words GROUP BY word
"""

STRIP_NON_PRINTABLE_KEEP_WHITESPACE_SQL = """
SELECT book_id, line_no, regexp_replace(line, '[^\\P{C}\\t\\n\\r]', '', 'g') AS line FROM book_lines
"""

DOCUMENTS_TOP_WORDS_SQL = """
WITH lines AS (SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM documents),
words AS (
  SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM lines WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT word, count(*) AS n FROM words GROUP BY word ORDER BY n DESC, word LIMIT 10
"""

DOCUMENTS_WORD_COUNT_SQL = DOCUMENTS_TOP_WORDS_SQL.replace("ORDER BY n DESC, word LIMIT 10\n", "")
