"""Token counts of texts without tokenising them one by one.

A byte-level tokenizer first splits a text into pre-tokens, such as a word with the space before
it, and then cuts each of these into pieces. Most pre-tokens of a corpus are repeats. So pieces are
counted once per distinct pre-token, and a text's count is the sum over its pre-tokens. No ids of
texts are ever made.
"""

from __future__ import annotations

import os
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadkit.llm.packing import read_vocabulary
from loadkit.llm.tables import materialize, read_table

VOCABULARY = "byte_bpe_50k.json"
#: Pre-tokens that make up more than one in so many of the corpus go to every task; that can't be more than so many.
COMMON = 1_000_000
#: Longest pre-token, in characters, that goes to every task.
COMMON_CHARS = 40
#: Stretches between spaces, and pre-tokens, that a task remembers.
REMEMBERED = 200_000

_SPACE_INSIDE_GAP = re.compile(r"\s \s")
_LONE_SPACE = re.compile(r"(?<!\s) | (?!\s)")


class PreTokenizer:
    """Splits texts as a tokenizer does before it looks for pieces.

    A space always begins a pre-token unless white space lies on both sides of it. So texts are
    cut at spaces, and only new stretches between them go through the tokenizer's own rules.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(vocabulary)
        self._rules = tokenizer.pre_tokenizer
        self._marks = {mark.content for mark in tokenizer.get_added_tokens_decoder().values()}
        either = "|".join(map(re.escape, sorted(self._marks, key=len, reverse=True)))
        self._mark = re.compile(f"({either})") if either else re.compile("(?!)")

    def stretches(self, text: str) -> tuple[list[str], list[str]]:
        """The stretches of a text that follow no space, and those that do, without that space.

        The tokenizer's own marks, such as ``<|endoftext|>``, are stretches of their own.
        """
        heads, others = [], []
        for part in self._mark.split(text) if self._mark.search(text) else (text,):
            if part in self._marks:
                heads.append(part)
            elif part:
                own = _LONE_SPACE.split(part) if _SPACE_INSIDE_GAP.search(part) else part.split(" ")
                heads.append(own[0])
                others += own[1:]
        return heads, others

    def pre_tokens(self, space: str, stretch: str) -> list[str]:
        """The pre-tokens of a stretch, given with the space before it if there is one.

        A word and the punctuation behind it are told by plain string methods, on either side of a
        line break too; all else is left to the tokenizer's rules.
        """
        word = stretch.rstrip(string.punctuation)
        if word.isalpha():
            return [space + word, stretch[len(word) :]] if len(word) < len(stretch) else [space + word]
        lines = stretch.split("\n")
        if len(lines) > 1 and all(line and line == line.strip() for line in lines):
            later = [p for line in lines[1:] for p in ("\n", *self.pre_tokens("", line))]
            return self.pre_tokens(space, lines[0]) + later
        if stretch in self._marks:
            return [stretch]
        whole = space + stretch
        return [whole[a:b] for _, (a, b) in self._rules.pre_tokenize_str(whole)]


def _distinct(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Distinct pre-tokens and how often they occur, summed over many texts."""
    splitter, counts = PreTokenizer(vocabulary), Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["pre_token", "n"]
        )

    heads: Counter[str] = Counter()
    others: Counter[str] = Counter()

    def settle() -> None:
        for found, space in ((heads, ""), (others, " ")):
            for stretch, n in found.items():
                for pre_token in splitter.pre_tokens(space, stretch):
                    counts[pre_token] += n
            found.clear()

    for batch in batches:
        for text in batch.column("text"):
            first, rest = splitter.stretches(text.as_py())
            heads.update(first)
            others.update(rest)
            if len(heads) + len(others) > REMEMBERED:
                settle()
            if len(counts) > REMEMBERED:
                yield rows()
                counts.clear()
    settle()
    yield rows()


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Into how many pieces each pre-token is cut."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    for batch in batches:
        found = tokenizer.encode_batch_fast(batch.column("pre_token").to_pylist(), add_special_tokens=False)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([len(x) for x in found], pa.int64())], names=["pre_token", "n", "pieces"]
        )


class _CommonPieces:
    """Adds up the pieces of common pre-tokens; stretches made of nothing else are remembered."""

    def __init__(self, splitter: PreTokenizer, common: dict[str, int], space: str):
        self._splitter, self._common, self._space = splitter, common, space
        self._known: dict[str, int] = {}

    def count(self, stretches: list[str], others: list[str]) -> int:
        """The pieces in common pre-tokens; all other pre-tokens are added to ``others``."""
        known, common, total = self._known, self._common, 0
        for stretch in stretches:
            pieces = known.get(stretch)
            if pieces is None:
                pieces, before = 0, len(others)
                for pre_token in self._splitter.pre_tokens(self._space, stretch):
                    if pre_token in common:
                        pieces += common[pre_token]
                    else:
                        others.append(pre_token)
                if len(others) == before and len(known) < REMEMBERED:
                    known[stretch] = pieces
            total += pieces
        return total


def _frequencies(
    batches: Iterator[pa.RecordBatch], vocabulary: str, common: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    """Each text's pieces in common pre-tokens, and the frequencies of its other pre-tokens."""
    splitter = PreTokenizer(vocabulary)
    first, later = _CommonPieces(splitter, common, ""), _CommonPieces(splitter, common, " ")
    for batch in batches:
        totals, names, counts, ends = [], [], [], [0]
        for text in batch.column("text"):
            heads, others = splitter.stretches(text.as_py())
            left: list[str] = []
            totals.append(first.count(heads, left) + later.count(others, left))
            rare = Counter(left)
            names += rare.keys()
            counts += rare.values()
            ends.append(len(names))
        entries = pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(counts, pa.int64())], names=["pre_token", "times"]
        )
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("row", "doc_id", "n_bytes")),
                pa.array(totals, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries),
            ],
            names=["row", "doc_id", "n_bytes", "common_pieces", "others"],
        )


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``vocabulary`` is the text of a file for a byte-level tokenizer. ``n_tokens`` is what that
    tokenizer gives for the whole text without special tokens added; marks of its own that stand
    in a text count as one token. ``over_limit`` tells texts with more than ``limit`` tokens.

    Every text is split twice: once to find the distinct pre-tokens, once to add up. Common
    pre-tokens, at most ``COMMON`` of them, are added up where the text is; only the others are
    joined by their text. So no frequent word makes a large group.

    Null and empty texts have no tokens. Repeated rows and rows without an id are counted like all
    others. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    distinct = texts.select("text").mapInArrow(lambda b: _distinct(b, vocabulary), "pre_token string, n long")
    known = (
        distinct.groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(lambda b: _pieces(b, vocabulary), "pre_token string, n long, pieces long")
    )
    known = materialize(known, "pre-tokens")
    total = known.agg(F.sum("n")).first()[0] or 0
    is_common = (F.col("n") * COMMON > total) & (F.length("pre_token") <= COMMON_CHARS)
    table = known.where(is_common).select("pre_token", "pieces").toArrow()
    common = dict(zip(table["pre_token"].to_pylist(), table["pieces"].to_pylist(), strict=True))

    rows = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "text",
    )
    counted = rows.mapInArrow(
        lambda b: _frequencies(b, vocabulary, common),
        "row long, doc_id long, n_bytes long, common_pieces long, others array<struct<pre_token:string,times:long>>",
    )
    counted = materialize(counted, "pre-token-frequencies")
    others = (
        counted.select("row", F.inline("others"))
        .join(known.where(~is_common).select("pre_token", "pieces"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("other_pieces"))
    )
    tokens = F.col("common_pieces") + F.coalesce("other_pieces", F.lit(0))
    return (
        counted.drop("others")
        .join(others, "row", "left")
        .select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), read_vocabulary(name=VOCABULARY))
