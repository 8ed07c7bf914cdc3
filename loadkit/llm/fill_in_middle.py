"""Fill-in-the-middle training texts: a document's middle moved behind its prefix and suffix.

Cuts lie between units, which are runs of the letters A to Z or single other characters. To find
them without going through every text letter by letter, a rolling hash over the characters cuts
texts into chunks where their content says so. Equal passages then give equal chunks, whatever
surrounds them. A chunk's summary is worked out once: its number of units, and whether letters
stand at its edges. Summaries add up to a text's number of units and lead to the chunk of a cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm.arrays import gram_hashes, text_chunks
from loadkit.llm.tables import read_table

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
#: Characters that the rolling hash sees, and how many places on average lie between two cuts.
ROLLING = 16
SPACING = 256
#: Characters of chunks whose summaries a task remembers, and the longest chunk that it remembers.
REMEMBERED_CHARS = 8_000_000
LONGEST_REMEMBERED = 4096

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def chunk_ends(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks end in texts laid end to end; every text that isn't empty ends with one.

    A chunk ends behind ``ROLLING`` characters of a text whose hash is a multiple of ``SPACING``.
    """
    hashes = gram_hashes(codes, ROLLING) >> np.uint64(20)
    ends = np.flatnonzero(hashes % np.uint64(SPACING) == 0) + ROLLING
    begins = starts[np.searchsorted(starts, ends, "left") - 1]
    ends = ends[ends - begins >= ROLLING]
    return np.unique(np.concatenate([ends, starts[1:][np.diff(starts) > 0]]))


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return ((codes | 32) >= 97) & ((codes | 32) <= 122)


class UnitFinder:
    """Numbers of units in texts and the places of cuts, from remembered summaries of chunks."""

    def __init__(self):
        self._units: dict[str, int] = {}
        self._size = 0

    def units(self, chunk: str) -> int:
        """The units in a chunk by itself. It is looked up by its whole text, so hashes can't mislead."""
        known = self._units.get(chunk)
        if known is None:
            known = sum(1 for _ in UNIT.finditer(chunk))
            if len(chunk) <= LONGEST_REMEMBERED:
                self._size += len(chunk)
                if self._size > REMEMBERED_CHARS:
                    self._units, self._size = {}, len(chunk)
                self._units[chunk] = known
        return known

    def texts(self, texts: pa.Array) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: itself, where its chunks begin, the units before each and where a run goes on.

        A run of letters that goes on from one chunk into the next is one unit, counted with the
        first. Both arrays of numbers have one more entry for the end of the text.
        """
        for first, last, codes, starts in text_chunks(texts):
            ends = chunk_ends(codes, starts)
            letter = _is_letter(codes)
            bounds = np.searchsorted(ends, starts, "right")
            for row in range(last - first):
                text = texts[first + row].as_py() or ""
                begin, own = starts[row], ends[bounds[row] : bounds[row + 1]]
                edges = np.concatenate([[0], own - begin])
                goes_on = np.zeros(len(edges), bool)
                inner = own[:-1]
                goes_on[1:-1] = letter[inner - 1] & letter[inner]
                counts = [self.units(text[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                before = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) - goes_on[:-1])])
                yield text, edges, before, goes_on


def place_of(cut: int, text: str, edges: np.ndarray, before: np.ndarray, goes_on: np.ndarray) -> int:
    """How many characters the first ``cut`` units of a text have.

    ``before`` leads to the last chunk in which the cut can lie, and only that chunk is read.
    """
    chunk = int(np.searchsorted(before, cut, "left")) - 1
    if chunk < 0:
        return 0
    left = cut - int(before[chunk]) + int(goes_on[chunk])
    place = int(edges[chunk])
    for unit in UNIT.finditer(text, place):
        left -= 1
        if left <= 0:
            return unit.end()
    return len(text)


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of units of each text, and the characters before and between its two cuts."""
    finder = UnitFinder()
    for batch in batches:
        draws = zip(batch.column("draw_1").to_pylist(), batch.column("draw_2").to_pylist(), strict=True)
        rows = []
        for (text, *chunks), (one, two) in zip(finder.texts(batch.column("text")), draws, strict=True):
            n = int(chunks[1][-1])
            low, high = sorted((one % (n + 1), two % (n + 1)))
            begin = place_of(low, text, *chunks)
            rows.append((n, begin, place_of(high, text, *chunks) - begin))
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 3)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "text", "draw_3", "draw_4")), *columns],
            names=["doc_id", "text", "draw_3", "draw_4", "n", "prefix_chars", "middle_chars"],
        )


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``(doc_id, text, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    Each text is cut at two random places between its ``n`` units. Form ``psm`` puts the prefix
    first, then the suffix, then the middle; ``spm`` puts the suffix first. One text in ten stays
    ``plain``. So do texts that are empty or contain one of the marks ``<P>``, ``<S>`` and ``<M>``,
    as their parts couldn't be told apart again.

    The draws come from ``seed`` and doc_id, so every run gives the same result, and rows that
    repeat an id are drawn alike. A null text counts as empty, a missing id as the id ``null``.
    Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i + 1}") for i in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = docs.select(F.col("doc_id").cast("long"), text.alias("text"), *draws).mapInArrow(
        _cuts,
        "doc_id long, text string, draw_3 long, draw_4 long, n long, prefix_chars long, middle_chars long",
    )
    marked = F.col("text").rlike("|".join((PREFIX, SUFFIX, MIDDLE)))
    plain = (F.col("text") == "") | marked | (F.col("draw_3") % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("draw_4") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    begin, size = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix = F.substring("text", F.lit(1), begin)
    middle = F.substring("text", begin + 1, size)
    suffix = F.substring("text", begin + size + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return cut.withColumn("form", form).select(
        "doc_id",
        "text",
        "n",
        "form",
        *[F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")],
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    prefix = F.when(form == "psm", F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2)))
    suffix = F.when(form == "psm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The form and cuts of every document, with digests of its output and of the text restored from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *("n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
