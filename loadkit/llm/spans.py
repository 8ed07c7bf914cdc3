"""Where patterns match inside texts, and digests and masks of such spans, as column expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive) and ``match``. All of
it runs inside Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN, _CLOSE = "\x01", "\x02"
SPANS = "array<struct<start:int,end:int,match:string>>"
KINDS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find_spans(text: Column, pattern: str, gate: str | None = None) -> Column:
    """All leftmost, non-overlapping matches of a regular expression in ``text``, in order.

    Matches are set between two control characters and the text is split there; lengths of
    the pieces give the positions. Those two characters in the text itself count as others
    of their kind, so patterns must not depend on them. A null text has no spans. Texts that
    don't match ``gate`` (by default the pattern) are passed over; a stricter gate saves time
    when shorter matches are of no use.
    """
    plain = F.translate(text, _OPEN + _CLOSE, "\x03\x03")
    pieces = F.split(F.regexp_replace(plain, f"({pattern})", f"{_OPEN}$1{_CLOSE}"), _OPEN)

    def add(state: Column, piece: Column) -> Column:
        match = F.substring_index(piece, _CLOSE, 1)
        begin = state["at"]
        span = F.struct(begin.alias("start"), (begin + F.length(match)).alias("end"), match.alias("match"))
        return F.struct(
            (begin + F.length(piece) - 1).alias("at"),
            F.concat(state["found"], F.array(span)).alias("found"),
        )

    start = F.struct(
        F.length(pieces[0]).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("found")
    )
    found = F.aggregate(F.slice(pieces, 2, F.size(pieces) - 1), start, add, lambda s: s["found"])
    return F.when(text.rlike(gate or pattern), found).otherwise(F.expr(f"cast(array() as {SPANS})"))


def labelled(kinds: dict[str, Column]) -> Column:
    """The spans of several kinds in one array, by start and then in the order of ``kinds``."""

    def label(kind: str, rank: int) -> Callable[[Column], Column]:
        return lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
        )

    parts = [F.transform(spans, label(kind, i)) for i, (kind, spans) in enumerate(kinds.items())]
    return F.sort_array(F.concat(*parts))


def joined(spans: Column) -> Column:
    """Labelled spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return F.filter(
        spans,
        lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])),
    )


def uncovered(spans: Column, others: Column) -> Column:
    """The spans that no single one of ``others`` contains whole."""
    return F.filter(
        spans,
        lambda s: ~F.exists(others, lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"])),
    )


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(
            span["start"] >= state["at"],
            F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit(mask)).alias("out")),
        ).otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    whole = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        add,
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)
