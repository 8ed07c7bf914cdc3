"""Timestamp expressions that floor to whole seconds independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400_000_000

# Text form of a whole-second time: year-month-day, 24-hour clock, zero padded.
SECOND_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _floored_micros(c: Column) -> Column:
    micros = F.unix_micros(c)
    return micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))


def floor_to_second(c: Column, data_type: DataType) -> Column:
    """Latest whole second not after ``c``, keeping the column's type.

    ``TIMESTAMP`` values are floored on their epoch microseconds, so the result is
    the same in every session time zone and never rounds up, before 1970 too.
    ``TIMESTAMP_NTZ`` values lose the fraction of their seconds field, which
    avoids time-zone conversion and so daylight-saving gaps.
    """
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(_floored_micros(c))
    if isinstance(data_type, TimestampNTZType):
        fraction = F.extract(F.lit("SECOND"), c) % F.lit(1)
        return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)
    raise TypeError(f"not a timestamp type: {data_type.simpleString()}")


def _floored_div(value: Column, unit: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(unit)), F.lit(unit))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one instant to another, rounded down; negative if ``end`` is earlier."""
    return _floored_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def utc_date(c: Column) -> Column:
    """The UTC calendar date of an instant, computed from epoch microseconds."""
    return F.date_from_unix_date(_floored_div(F.unix_micros(c), MICROS_PER_DAY).cast("int"))


def utc_text(c: Column, fmt: str = SECOND_TEXT_FORMAT) -> Column:
    """Render a ``TIMESTAMP`` instant as UTC wall-clock text, whatever the session zone.

    The instant's whole seconds are added to the NTZ epoch, so formatting involves no
    zone rules. Fractional seconds are floored away first.
    """
    seconds = (_floored_micros(c) / F.lit(MICROS_PER_SECOND)).cast("decimal(18,0)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall_clock = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.date_format(wall_clock, fmt)
