"""Documents that hold benchmark passages, found with spaced seeds.

A seed hashes some of the words in a stretch and ignores the rest, by a fixed mask. Texts
that differ only in ignored words share the seed, so passages with substituted words are
still found. Overlaps are then compared word by word around each shared seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm import bitmap
from loadkit.llm.arrays import mix, plain, span_hashes, text_chunks, words
from loadkit.llm.tables import materialize, read_table

#: Word positions that count, of a stretch of 12 words; no single substitution hits all masks.
MASKS = ("111011001011", "110100110111", "101111010011")
#: Words that an overlap must share, after taking off ``MISMATCH`` for each differing word in it.
LEAST_SHARED = 12
MISMATCH = 4
#: An overlap with more substitutions counts too, if this share of its words agree ...
LEAST_SHARE = 2 / 3
#: ... and they are as many as this share of the item, or of so many words of a longer item.
LONG_ITEM = 24
SEED_MAP_BITS = 1 << 25
ID_MAP_BITS = 1 << 23


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of the words of letters and digits in runs of rows, and where each row's begin."""
    for first, last, codes, starts in text_chunks(texts):
        codes = plain(codes, digits=True)
        begins, ends, bounds = words(codes, starts)
        yield first, last, span_hashes(codes, begins, ends), bounds


def _seeds(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the seed at every word position and the positions whose stretch fits its text."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    for number, mask in enumerate(MASKS, 1):
        places = np.flatnonzero(room >= len(mask))
        seed = np.full(len(places), number, np.uint64)
        with np.errstate(over="ignore"):
            for step in (i for i, bit in enumerate(mask) if bit == "1"):
                seed = seed * np.uint64(0x9E3779B97F4A7C15) + hashes[places + step]
        yield mix(seed), places


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column("item")
        for first, _, hashes, bounds in _word_hashes(batch.column("text")):
            for seeds, places in _seeds(hashes, bounds):
                rows = np.searchsorted(bounds, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(seeds.view(np.int64)),
                        items.take(pa.array(first + rows)),
                        pa.array(places - bounds[rows]),
                    ],
                    names=["seed", "item", "item_at"],
                )


def _document_seeds(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The seeds of documents that may occur in the benchmark."""
    for batch in batches:
        ids = batch.column("doc_id")
        for first, _, hashes, bounds in _word_hashes(batch.column("text")):
            for seeds, places in _seeds(hashes, bounds):
                hit = bitmap.contains(wanted, (seeds % np.uint64(SEED_MAP_BITS)).astype(np.int64))
                rows = np.searchsorted(bounds, places[hit], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(seeds[hit].view(np.int64)),
                        ids.take(pa.array(first + rows)),
                        pa.array(places[hit] - bounds[rows]),
                    ],
                    names=["seed", "doc_id", "doc_at"],
                )


def _word_arrays(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Word hashes of each text whose id may be in ``wanted``, as bytes."""
    for batch in batches:
        if wanted is not None:
            batch = batch.filter(pa.array(bitmap.contains(wanted, batch.column("place").to_numpy())))
        for first, last, hashes, bounds in _word_hashes(batch.column("text")):
            parts = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(parts, pa.binary())],
                names=[batch.schema.names[0], "words"],
            )


def _most_equal(equal: np.ndarray) -> int:
    """The most equal words in any stretch of which at least ``LEAST_SHARE`` is equal."""
    totals = np.concatenate([[0], np.cumsum(np.where(equal, 1, -LEAST_SHARE / (1 - LEAST_SHARE)))]).round(6)
    agreeing = np.concatenate([[0], np.cumsum(equal)])
    # from each place, the last one with no smaller total ends the longest such stretch
    later = np.maximum.accumulate(totals[::-1])
    ends = len(equal) - np.searchsorted(later, totals)
    return int((agreeing[ends] - agreeing).max())


def _overlaps(batches: Iterator[pa.RecordBatch], least_shared: int) -> Iterator[pa.RecordBatch]:
    """The overlaps of document and item when the item begins at word ``shift``."""
    for batch in batches:
        shared, enough = [], []
        for doc, item, shift in zip(
            batch.column("words").to_pylist(),
            batch.column("item_words").to_pylist(),
            batch.column("shift").to_pylist(),
            strict=True,
        ):
            doc, item = np.frombuffer(doc, np.uint64), np.frombuffer(item, np.uint64)
            needed = LEAST_SHARE * min(len(item), LONG_ITEM)
            doc, item = doc[max(shift, 0) :], item[max(-shift, 0) :]
            length = min(len(doc), len(item))
            equal = doc[:length] == item[:length]
            gains = np.where(equal, 1, -MISMATCH)
            totals = np.concatenate([[0], np.cumsum(gains)])
            shared.append(int((totals - np.minimum.accumulate(totals)).max()))
            enough.append(shared[-1] >= least_shared or _most_equal(equal) >= needed)
        found = pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item"), pa.array(shared, pa.int64())],
            names=["doc_id", "item", "shared_words"],
        )
        yield found.filter(pa.array(enough, pa.bool_()))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, least_shared: int = LEAST_SHARED
) -> DataFrame:
    """``(doc_id, item, shared_words)`` for each document and benchmark item that overlap.

    Words are runs of letters and digits in lower case. An overlap is a stretch in which both
    texts agree word by word but for substitutions; ``shared_words`` counts the words that
    agree less four for each that differs. An overlap counts if that reaches ``least_shared``, or
    if two thirds of its words agree and make up two thirds of the item (of an item of more than
    24 words, 16 words). So passages with one word in five replaced are found, short ones too.

    Texts shorter than a mask (12 words), empty or null match nothing, and neither do
    documents without a doc_id. Items with equal texts are reported as the one with the
    smallest id. Repeated documents give one row per id and item. Other columns are ignored.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string"))
        .where("text is not null")
        .groupBy("text")
        .agg(F.min("item").alias("item"))
        .where("item is not null")
        .select("item", "text")
    )
    seeds = materialize(
        items.mapInArrow(_item_seeds, "seed long, item string, item_at long"), "benchmark-seeds"
    )
    wanted = bitmap.build(seeds.select(F.pmod("seed", F.lit(SEED_MAP_BITS))), SEED_MAP_BITS)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    hits = docs.mapInArrow(
        lambda batches: _document_seeds(batches, wanted), "seed long, doc_id long, doc_at long"
    )
    hits = materialize(
        hits.join(seeds, "seed")
        .select("doc_id", "item", F.expr("doc_at - item_at").alias("shift"))
        .distinct(),
        "seed-hits",
    )
    named = bitmap.build(hits.select(bitmap.place("doc_id", ID_MAP_BITS)), ID_MAP_BITS)
    texts = docs.select("doc_id", "text", bitmap.place("doc_id", ID_MAP_BITS).alias("place")).mapInArrow(
        lambda batches: _word_arrays(batches, named), "doc_id long, words binary"
    )
    item_words = items.mapInArrow(lambda batches: _word_arrays(batches, None), "item string, words binary")
    return (
        hits.join(item_words.withColumnRenamed("words", "item_words"), "item")
        .join(texts, "doc_id")
        .mapInArrow(lambda batches: _overlaps(batches, least_shared), "doc_id long, item string, shared_words long")
        .groupBy("doc_id", "item")
        .agg(F.max("shared_words").alias("shared_words"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds passages of the benchmark, with the items and the longest overlap."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_list("item")).alias("items"), F.max("shared_words").alias("shared_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold passages of the benchmark.

    Documents without an id stay, as nothing can name them.
    """
    found = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(materialize(found, "contaminated"), "doc_id", "left_anti").select(*docs.columns)
