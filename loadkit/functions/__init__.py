"""Column expressions built only from ``pyspark.sql.functions``.

Everything here returns a ``Column``; nothing runs Python per row.
"""

from loadkit.functions.records import (
    csv_fields,
    field_count,
    has_unclosed_quote,
    parse_int,
    parse_long,
    parse_utc_instant,
    record_text,
    field_value,
)
from loadkit.functions.strings import (
    full_name,
    null_literal_escaped,
    non_printable_removed,
    control_trimmed,
)
from loadkit.functions.text import line_words, text_lines
from loadkit.functions.timestamps import floor_to_second, utc_text

__all__ = [
    "control_trimmed",
    "csv_fields",
    "field_count",
    "field_value",
    "floor_to_second",
    "full_name",
    "has_unclosed_quote",
    "line_words",
    "non_printable_removed",
    "null_literal_escaped",
    "parse_int",
    "parse_long",
    "parse_utc_instant",
    "record_text",
    "text_lines",
    "utc_text",
]
