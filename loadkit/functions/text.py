"""Text splitting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks inside a document: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def text_lines(text: Column) -> Column:
    """Split a text into its lines at CRLF, CR or LF; a trailing break gives an empty last line."""
    return F.split(text, LINE_BREAK, -1)


def line_words(line: Column) -> Column:
    """Words of a line, split at every single space (U+0020).

    Trailing spaces are removed first, then the line is split keeping empty pieces,
    so an empty line gives one empty word and a doubled or leading space gives an
    empty word. A non-empty line of only spaces gives no words (an empty array).
    Case, punctuation, tabs and other spaces stay part of the word.
    """
    stripped = F.rtrim(line)
    only_spaces = (line != F.lit("")) & (stripped == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )
