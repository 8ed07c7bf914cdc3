"""Phrase search over the ``book_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadkit.operators import phrases
from loadkit.operators.partitioning import spread
from loadkit.sources.parquet import read_table, write_table
from loadkit.workspace import new_folder

#: Words of each book's opening that are searched for in all books.
OPENING = 3


def search_books(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Index all books, then find the ten books that best match the opening words of each book."""
    index = phrases.write_index(spread(read_table(spark, tables, "book_lines")), path or new_folder(spark, "book-index"))
    # Written, so that Spark knows that they are few and sends them to the index.
    openings = write_table(phrases.opening_phrases(index, OPENING), new_folder(spark, "opening-phrases"))
    return phrases.search_phrases(index, openings, OPENING)


# DuckDB statement of the same searches, by scanning the books instead of using an index.
SEARCH_BOOKS_SQL = r"""
WITH words AS (
  SELECT book_id, line_no, unnest(w) AS word, generate_subscripts(w, 1) AS i
  FROM (SELECT book_id, line_no, regexp_extract_all(lower(line), '[\p{L}\p{M}\p{Nd}]+') AS w FROM book_lines)
), spans AS (
  SELECT book_id, line_no, word, lead(word) OVER b AS second, lead(word, 2) OVER b AS third, row_number() OVER b AS place
  FROM words WINDOW b AS (PARTITION BY book_id ORDER BY line_no, i)
), phrases AS (
  SELECT book_id, line_no, place, word || ' ' || second || ' ' || third AS phrase FROM spans WHERE third IS NOT NULL
), counts AS (
  SELECT phrase, book_id, count(*) AS occurrences, min(line_no) AS first_line FROM phrases
  WHERE phrase IN (SELECT phrase FROM phrases WHERE place = 1) GROUP BY phrase, book_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY occurrences DESC, book_id) AS rank FROM counts
)
SELECT phrase, rank, book_id, occurrences, first_line FROM ranked WHERE rank <= 10
"""
