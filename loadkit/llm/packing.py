"""Packing tokenised documents into sequences of fixed length by best-two-fit.

A sequence is filled greedily, always with the longest piece that fits. Then its shortest
piece gives way to two unpacked pieces if together they fill the gap more tightly.

Which piece goes where depends on lengths alone. So the plan is made from the number of
pieces of each length, a table no longer than a sequence; equal sequences are planned once
with a repeat count; and pieces find their places by a join on length and rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from loadkit.llm.tables import materialize, read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a task remembers; frequent ones are among the first so many.
REMEMBERED_WORDS = 250_000
#: Characters of the texts whose words are looked up together.
CHARACTERS = 1 << 21
#: What the vocabulary puts at the end of a word's last token.
END_OF_WORD = "</w>"
#: Words of letters that go through the tokenizer as one text.
LEARNED_TOGETHER = 500
#: Places written into one row of the plan before it is spread over the cluster.
_PLAN_ROW = 100_000


class WordTokenizer:
    """Ids of texts for a vocabulary in lower case that never joins characters across white space.

    Most words of a corpus are repeats, so ids are looked up word by word and only new words
    go through the tokenizer.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._known: dict[str, bytes] = {}
        # For words that need no normalising, as they are lower-case letters already.
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        ids = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends_word = np.zeros(1 + max(ids.values()), bool)
        self._ends_word[[i for token, i in ids.items() if token.endswith(END_OF_WORD)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = pc.split_pattern(pa.array([_fold(text).replace("\n", " ") for text in texts], pa.large_string()), " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # A full stop or comma after a letter is a token of its own, so "word," needs only "word".
        new = {w for w in words if w not in self._known}
        closed = {w for w in new if w[-1:] in {".", ","} and w[-2:-1].lower().isalpha()}
        self._learn({w[:-1] for w in closed} | (new - closed) | {".", ","})
        self._known.update((w, self._known[w[:-1]] + self._known[w[-1]]) for w in closed)
        found = [self._known[w] for w in words]
        while len(self._known) > REMEMBERED_WORDS:
            self._known.popitem()  # the last word learned

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first, place = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        bounds = np.concatenate([[0], np.cumsum(sizes[place])])
        taken = np.repeat(first[place] - bounds[:-1], sizes[place]) + np.arange(bounds[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[taken]
        bounds = bounds[split.offsets.to_numpy()].tolist()
        return [ids[start:end].tobytes() for start, end in pairwise(bounds)]

    def _learn(self, words: set[str]) -> None:
        letters = [word for word in words if word.isalpha() and word not in self._known]
        for low in range(0, len(letters), LEARNED_TOGETHER):
            part = letters[low : low + LEARNED_TOGETHER]
            found = self._encode_letters(part)
            if found:
                self._known.update(zip(part, found, strict=True))
        ordered = [word for word in words if word not in self._known]
        found = self._tokenizer.encode_batch_fast(ordered, add_special_tokens=False)
        for word, encoding in zip(ordered, found, strict=True):
            ids = encoding.ids
            self._known[word] = pack(f"<{len(ids)}I", *ids)

    def _encode_letters(self, words: list[str]) -> list[bytes] | None:
        """The ids of words of letters, read as one text and cut where words end.

        None if the words aren't in the form that the tokenizer would give them.
        """
        text = " ".join(words)
        if text != text.lower() or not is_normalized("NFC", text):
            return None
        ids = np.array(self._letters.encode(text, add_special_tokens=False).ids, "<u4")
        ends = (4 * (1 + np.flatnonzero(self._ends_word[ids]))).tolist()
        if len(ends) != len(words):
            return None
        joined = ids.tobytes()
        return [joined[start:end] for start, end in pairwise([0, *ends])]


def _fold(text: str) -> str:
    """Lower case, as the tokenizer makes it, where that can't change what a text says.

    A capital sigma has two lower-case forms, and marks such as ``<|endoftext|>`` are read before
    letters are lowered; texts with either are left to the tokenizer.
    """
    return text if "\u03a3" in text or "<|" in text else text.lower()


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(vocabulary)
    end = pack("<I", END_OF_DOCUMENT)
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        parts = np.cumsum([len(text) for text in texts]) // CHARACTERS
        bounds = [0, *(1 + np.flatnonzero(np.diff(parts))).tolist(), len(texts)] if texts else []
        for low, high in pairwise(bounds):
            rows: list[tuple[int, int, int, int, int]] = []
            for row, ids in enumerate(tokenizer.encode(texts[low:high]), low):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    rows.append((row, piece, start // 4, len(own) // 4, zlib.crc32(own)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(columns[0]), columns[1].cast(pa.int32()), *columns[2:]],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Sequences as ``(lengths of their pieces, how many sequences are alike)``.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    lengths = sorted(left)
    plan = []

    def longest(most: int) -> int:
        place = bisect_right(lengths, most)
        return lengths[place - 1] if place else 0

    def take(length: int) -> None:
        left[length] -= 1
        if not left[length]:
            lengths.remove(length)

    def give_back(length: int) -> None:
        left[length] += 1
        if left[length] == 1:
            insort(lengths, length)

    while lengths:
        pieces, gap = [], capacity
        while best := longest(gap):
            take(best)
            pieces.append(best)
            gap -= best
        if gap and len(pieces) > 1:
            room, two = gap + pieces[-1], (pieces[-1], 0, 0)
            for first in reversed(lengths[: bisect_right(lengths, room)]):
                if 2 * first < two[0] or two[0] == room:
                    break
                second = longest(min(first, room - first))
                if second == first and left[first] < 2:
                    place = bisect_right(lengths, first) - 1
                    second = lengths[place - 1] if place else 0
                if second:
                    two = max(two, (first + second, first, second))
            if two[1]:
                give_back(pieces.pop())
                for length in two[1:]:
                    take(length)
                    pieces.append(length)
        used = Counter(pieces)
        more = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            if more:
                left[length] -= n * more
                if not left[length]:
                    lengths.remove(length)
        plan.append((pieces, 1 + more))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """``(length, first rank, pieces, first sequence, offset)`` of runs of pieces of one length."""
    ranks: Counter[int] = Counter()
    sequence = 0
    for pieces, repeats in plan:
        offset = 0
        for length in pieces:
            for done in range(0, repeats, _PLAN_ROW):
                n = min(_PLAN_ROW, repeats - done)
                yield length, ranks[length], n, sequence + done, offset
                ranks[length] += n
            offset += length
        sequence += repeats


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    ``vocabulary`` is the text of a tokenizer file. A document is its ids and an end mark;
    only documents longer than ``capacity`` are cut. Returns doc_id, piece, start (ids of the
    document before it), length, ids_crc32, sequence_id and offset.

    Null and empty texts are documents of one end mark. Rows without an id and repeated rows
    are packed like all others. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = materialize(
        docs.mapInArrow(
            lambda batches: _pieces(batches, vocabulary, capacity),
            "doc_id long, piece int, start long, length long, ids_crc32 long",
        ),
        "pieces",
    )
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    runs = list(_places(plan_sequences(counts, capacity)))
    names = ["length", "rank", "n", "sequence_id", "offset"]
    columns = zip(*runs, strict=True) if runs else [[]] * 5
    table = pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns, strict=True)})
    places = spark.createDataFrame(table).select(
        "length", "rank", "sequence_id", "offset", F.posexplode(F.expr("sequence(1, n)")).alias("i", "one")
    )
    places = places.select(
        "length", (F.col("rank") + F.col("i")).alias("rank"), (F.col("sequence_id") + F.col("i")).alias("sequence_id"), "offset"
    )

    # A row's number names its file split, which is bounded, so no length's pieces meet in one task.
    numbered = pieces.withColumn("row", F.monotonically_increasing_id())
    numbered = numbered.withColumn("part", F.shiftright("row", 33))
    before = F.expr("sum(n) over (partition by length order by part) - n")
    earlier = numbered.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", before.alias("before"))
    within = F.expr("row_number() over (partition by length, part order by row) - 1")
    ranked = numbered.withColumn("within", within).join(earlier, ["length", "part"])
    return (
        ranked.withColumn("rank", F.col("within") + F.col("before"))
        .join(places, ["length", "rank"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_vocabulary())
