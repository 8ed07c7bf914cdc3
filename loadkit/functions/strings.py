"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes: every Unicode "other" character (control, format,
# surrogate, private use, unassigned), and the same minus tab, LF and CR.
NON_PRINTABLE = r"\p{C}"
NON_PRINTABLE_EXCEPT_WHITESPACE = r"[\p{C}&&[^\t\n\r]]"

# The text a netezza load would otherwise read as SQL NULL, and its escape.
NETEZZA = "netezza"
NULL_LITERAL = "null"
NULL_LITERAL_ESCAPED = "null "


def non_printable_removed(c: Column, keep_whitespace: bool = False) -> Column:
    """Remove characters of Unicode general category C.

    Tabs, line feeds and carriage returns are category C too; pass
    ``keep_whitespace=True`` to keep those three. Emoji are not category C and stay.
    """
    pattern = NON_PRINTABLE_EXCEPT_WHITESPACE if keep_whitespace else NON_PRINTABLE
    return F.regexp_replace(c, pattern, "")


def null_literal_escaped(c: Column) -> Column:
    """Turn the exact, case-sensitive text ``null`` into ``null `` (trailing space)."""
    return F.when(c == F.lit(NULL_LITERAL), F.lit(NULL_LITERAL_ESCAPED)).otherwise(c)


def control_trimmed(c: Column) -> Column:
    """Trim leading and trailing characters U+0000 to U+0020 (spaces and controls).

    ``F.trim`` removes only spaces; this also removes tabs, CR and other C0 controls
    at either end, while inner characters stay.
    """
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def full_name(first: Column, middle: Column, last: Column, salary: Column) -> Column:
    """Render ``first middle last, salary`` from trimmed name parts.

    An empty middle name leaves two spaces; any null part or salary gives null.
    """
    return F.concat(
        control_trimmed(first),
        F.lit(" "),
        control_trimmed(middle),
        F.lit(" "),
        control_trimmed(last),
        F.lit(", "),
        salary.cast("string"),
    )
