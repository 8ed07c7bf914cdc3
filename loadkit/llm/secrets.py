"""Credentials in texts: known formats, and strings of high entropy in a sliding window."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm.spans import find_spans, joined, labelled, masked, uncovered
from loadkit.llm.tables import read_table
from loadkit.operators.partitioning import evaluate_once

ASSIGNMENT = (
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Character classes from narrow to wide, each with the bits per character that give a secret away.
ENTROPY_CLASSES = {"[0-9a-fA-F]+": 3.0, "[A-Za-z0-9]+": 3.7, "[A-Za-z0-9+/_=-]+": 3.9}
#: Whole strings that look random and are harmless: UUIDs, alphabets, and words and numbers in paths or slugs.
ALLOWED = (
    "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "(?i)[0-9+/_=-]*abcdefghijklmnopqrstuvwxyz[0-9a-z+/_=-]*",
    "(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z])).*",
)


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of an ASCII string.

    Counts per character move along with the window: each step takes away the character that leaves
    and adds the one that enters, and adjusts the sum of ``n * log2(n)`` for those two. Only their
    counts are needed, and they are read from the window itself, so the time grows with the length.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])

    def peak(codes: Column) -> Column:
        """``codes`` begins with a window of zeros, which leave one by one as characters enter."""

        def times(code: Column, begin: Column, length: int) -> Column:
            return F.size(F.filter(F.slice(codes, begin, F.lit(length)), lambda other: other == code))

        def step(state: Column, place: Column) -> Column:
            lost = times(F.get(codes, place - 1), place, window)
            gained = times(F.get(codes, place + window - 1), place + 1, window - 1)
            change = terms[lost - 1] - terms[lost] + terms[gained + 1] - terms[gained]
            total = state["sum"] + change
            best = F.when(place >= window, F.greatest(state["best"], math.log2(window) - total / window))
            return F.struct(total.alias("sum"), best.otherwise(state["best"]).alias("best"))

        start = F.struct(terms[window].alias("sum"), F.lit(0.0).alias("best"))
        places = F.sequence(F.lit(1), F.size(codes) - window)
        return F.aggregate(places, start, step, lambda state: state["best"])

    characters = F.filter(F.split(string, ""), lambda c: c != "")
    codes = F.concat(F.array_repeat(F.lit(0), window), F.transform(characters, lambda c: F.ascii(c)))
    # inside a function of its own, the characters are worked out once and not at every step
    return F.get(F.transform(F.array(codes), peak), F.lit(0))


def high_entropy_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans of long strings with letters and digits whose peak entropy exceeds their class's limit."""

    def random_looking(span: Column) -> Column:
        string = span["match"]
        limit = F.coalesce(
            *[F.when(string.rlike(f"^{c}$"), F.lit(bits)) for c, bits in ENTROPY_CLASSES.items()]
        )
        harmless = F.lit(False)
        for pattern in allowed:
            harmless |= string.rlike(f"^(?:{pattern})$")
        return F.when(~string.rlike("[0-9]") | harmless, False).otherwise(peak_entropy(string) >= limit)

    return F.filter(find_spans(text, CANDIDATE), random_looking)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with array columns ``assign``, ``access``, ``hex`` and ``entropy`` of spans.

    Assignments are a credential's name, ``:`` or ``=`` and a value of 12 characters or more;
    access keys and hexadecimal strings are found by form. The entropy scan adds strings that
    none of these contains whole; a string that goes on beyond one of them overlaps it. A null text has no spans; columns of those names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    value = F.filter(
        find_spans(text, ASSIGNMENT),
        lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 1)) >= 12,
    )
    found = {"assign": value, "access": find_spans(text, ACCESS_KEY), "hex": find_spans(text, HEX_STRING)}
    others = [c for c in docs.columns if c not in {*found, "entropy"}]
    base = evaluate_once(docs, [*others, *(c.alias(n) for n, c in found.items())])
    entropy = uncovered(high_entropy_spans(text, allowed), F.concat(*[F.col(n) for n in found]))
    return evaluate_once(base, [*others, *found, entropy.alias("entropy")])


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask`` and ``n_chars`` counted anew.

    All rows and columns stay; texts without secrets, and nulls, stay as they are.
    """
    spans = {n: F.col(f"found.{n}") for n in ("assign", "access", "hex", "entropy")}
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    found = found.select("row", F.struct(*spans).alias("found"))
    text = masked(F.col("row.text"), labelled(spans), mask)
    clean = found.select("row", text.alias("clean"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in columns:
        same = F.col("clean") == F.col("row.text")
        columns["n_chars"] = F.when(same, F.col("row.n_chars")).otherwise(F.length("clean").cast("long"))
    return clean.select(*[c.alias(n) for n, c in columns.items()])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of secrets of each known format, their digest and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = {n: F.col(n) for n in ("assign", "access", "hex")}
    counts = [F.size(c).cast("long").alias(f"n_{n}") for n, c in base.items()]
    known = labelled(base).alias("known")
    every = labelled(base | {"entropy": F.col("entropy")}).alias("every")
    return found.select("doc_id", *counts, known, every).select(
        "doc_id",
        *[f"n_{n}" for n in base],
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.col("every")).alias("spans"),
    )
