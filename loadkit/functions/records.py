"""Expressions that split landed CSV lines into fields and type them.

A landed line becomes a record once one trailing carriage return is removed; empty
records are skipped by callers. Fields are separated by commas. A field that starts
with a double quote ends at the next double quote, which must be followed by a comma or
the end of the record; it loses its quotes, so a quoted comma stays in the value. A
field that starts with a quote and doesn't end that way marks the record as having an
unclosed quote. Everything is done with Java regular expressions inside
the JVM, so parsing stays in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, starting at the record's start or just after a separator: a quoted run
# without inner quotes that ends before a separator or the end, else any text up to the
# next separator.
FIELD_PATTERN = r'(?<=^|[{0}])("[^"]*"(?=[{0}]|\z)|[^{0}]*)'

# Texts accepted as integers (an optional sign and ASCII digits) and as UTC
# instants of the form YYYY-MM-DDTHH:MM:SSZ.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
INSTANT_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def record_text(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(record: Column, separator: str = ",") -> Column:
    """Raw field texts of a record, quotes still on; ``a,,b`` gives three fields."""
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN.format(separator)), 1)


def _is_quoted(raw: Column) -> Column:
    return raw.rlike(r'\A"[^"]*"\z')


def field_value(raw: Column) -> Column:
    """A raw field's value: the inner text of a quoted field, else the field as written."""
    inner = raw.substr(F.lit(2), F.length(raw) - F.lit(2))
    return F.when(_is_quoted(raw), inner).otherwise(raw)


def has_unclosed_quote(fields: Column) -> Column:
    """True when some field opens a quote that never closes before a comma or the end."""
    return F.exists(fields, lambda x: x.startswith('"') & ~_is_quoted(x))


def field_count(fields: Column) -> Column:
    return F.size(fields)


def parse_long(text: Column) -> Column:
    """Signed 64-bit integer from text with surrounding spaces removed, else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Signed 32-bit integer from text with surrounding spaces removed, else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_utc_instant(text: Column) -> Column:
    """``TIMESTAMP`` from ``YYYY-MM-DDTHH:MM:SSZ`` naming a real UTC instant, else null.

    Surrounding spaces are removed first. Impossible dates and times such as
    February 30 or hour 24 give null.
    """
    t = F.trim(text)
    return F.when(t.rlike(INSTANT_TEXT), F.try_to_timestamp(t, F.lit(INSTANT_FORMAT)))
