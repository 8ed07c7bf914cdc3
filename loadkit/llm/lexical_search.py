"""Ranked search for words in texts, with an index of compressed quadtrees.

The terms and documents of a block form a grid, with a document's impact for a term in their cell.
A quadtree halves both sides of the grid again and again, and each of its cells stores the highest
impact below it (a K2-treap). A query follows the rows of all its terms down at once. The sum of
their maxima bounds the score of every document in a range, so ranges are opened best first, and
those that can't reach the best scores found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadkit.llm.arrays import lower_ascii, span_hashes, text_chunks, words
from loadkit.llm.tables import materialize, materialize_large_rows, read_table
from loadkit.workspace import new_folder

#: Term occurrences and documents in one quadtree; a longer document has a quadtree of its own.
BLOCK_TERMS = 500_000
BLOCK_DOCUMENTS = 4096
#: Document ranges opened at a time.
OPENED = 512
#: Terms of the queries that are answered in one pass over the index.
PASS_TERMS = 200_000

_IS_TERM = np.zeros(129, bool)
_IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), 128]] = True
#: By the four bits that say which quarters of a cell are filled: how many are, before each quarter and in all.
_FILLED_BEFORE = np.array([[(bits & ((1 << q) - 1)).bit_count() for q in range(5)] for bits in range(16)], np.uint8)


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hash of every term, where each row's terms begin)`` for runs of texts.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.
    """
    for first, _, codes, starts in text_chunks(texts):
        codes = np.where(_IS_TERM[np.minimum(codes, 128)], lower_ascii(codes), np.uint32(32))
        begins, ends, bounds = words(codes, starts)
        yield first, span_hashes(codes, begins, ends), bounds


def _spread(values: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**31 with a zero bit put before each of their bits."""
    values = values.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | values << shift) & mask
    return values


@dataclass
class TermGrid:
    """The quadtree of one block, cell by cell from the root down.

    ``quarters`` tells which quarters of a cell are filled and ``maxima`` the highest impact in it.
    """

    depth: int
    quarters: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> TermGrid:
        """The quadtree of a non-empty grid with positive ``impacts`` at the given rows and columns."""
        depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        places = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(places)
        places, maxima = places[order], impacts[order].astype(np.int32)
        levels = [(np.zeros(len(places), np.uint8), maxima)]
        for _ in range(depth):
            quarter = np.left_shift(1, places & 3).astype(np.uint8)
            places = places >> 2
            heads = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
            places, maxima = places[heads], np.maximum.reduceat(maxima, heads)
            levels.append((np.bitwise_or.reduceat(quarter, heads), maxima))
        quarters, maxima = (np.concatenate(parts) for parts in zip(*reversed(levels), strict=True))
        return cls(depth, quarters, maxima)

    def __post_init__(self) -> None:
        # One more cell stands for everything that is empty. Filled quarters follow in the order of their cells.
        self._filled = np.append(self.quarters, np.uint8(0))
        self._best = np.append(self.maxima, np.int32(0))
        sizes = _FILLED_BEFORE[self._filled, 4]
        self._first = (1 + np.cumsum(sizes, dtype=np.int64) - sizes).astype(np.int32)

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, best: BestDocuments, ids: np.ndarray) -> None:
        """Offer ``best`` every column that may belong to it.

        A column's score is the sum of its impacts in ``rows``, times ``weights``.
        """
        serial, empty = count(), len(self.quarters)
        waiting = [(0, next(serial), 0, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int32), np.full(1, 1 << 62))]
        while waiting:
            _, _, level, columns, cells, bounds = heappop(waiting)
            open_ = bounds >= best.least
            if not open_.any():
                continue
            columns, cells = columns[open_], cells[open_]
            below = self.depth - level - 1
            filled, first = self._filled[cells], self._first[cells]
            found = []
            for side in (0, 1):
                quarter = 2 * (rows >> below & 1) + side
                below_cells = np.where(filled >> quarter & 1, first + _FILLED_BEFORE[filled, quarter], empty)
                found.append((2 * columns + side, below_cells, self._best[below_cells] @ weights))
            columns, cells, bounds = (np.concatenate(parts) for parts in zip(*found, strict=True))
            chosen = np.flatnonzero(bounds >= best.least)
            if level + 1 == self.depth:
                best.offer(ids[columns[chosen]], bounds[chosen])
                continue
            chosen = chosen[np.argsort(-bounds[chosen], kind="stable")]
            for i in range(0, len(chosen), OPENED):
                part = chosen[i : i + OPENED]
                group = (level + 1, columns[part], cells[part], bounds[part])
                heappush(waiting, (-int(bounds[part[0]]), next(serial), *group))


class BestDocuments:
    """The ``most`` highest scores above 0 and their documents; of equal scores, the smaller ids."""

    def __init__(self, most: int):
        self._most = most
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self._most]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self._most:
            self.least = int(self.scores[-1])


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts with a term, and of all their terms."""
    texts = terms = 0
    for batch in batches:
        for _, _, bounds in term_hashes(batch.column("text")):
            texts += int((np.diff(bounds) > 0).sum())
            terms += int(bounds[-1])
    yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([terms])], names=["texts", "terms"])


INDEX_SCHEMA = "ids binary, terms binary, frequencies binary, depth int, quarters binary, maxima binary"


def _block(ids: list[np.ndarray], hashes: list[np.ndarray], sizes: list[np.ndarray], texts: int, total: int) -> pa.RecordBatch:
    """One row of the index."""
    sizes = np.concatenate(sizes)
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs, times = np.unique(term * len(sizes) + np.repeat(np.arange(len(sizes)), sizes), return_counts=True)
    term, column = np.divmod(pairs, len(sizes))
    long = 50 + (50 * sizes.astype(np.int64) * texts) // total
    impacts = 1_000_000_000 * times // (1000 * times + 20 * long[column])
    # Frequent terms come first, and rare ones in the order of their documents, so that cells lie together.
    frequencies = np.bincount(term)
    heads = np.cumsum(frequencies) - frequencies
    order = np.lexsort((column[heads], -frequencies))
    row = np.empty_like(order)
    row[order] = np.arange(len(order))
    grid = TermGrid.build(row[term], column, impacts)
    parts = [np.concatenate(ids), terms[order], frequencies[order].astype(np.int32)]
    columns = [*parts, np.array([grid.depth], np.int32), grid.quarters, grid.maxima]
    return pa.RecordBatch.from_arrays(
        [pa.array(c) if i == 3 else pa.array([c.tobytes()], pa.binary()) for i, c in enumerate(columns)],
        names=["ids", "terms", "frequencies", "depth", "quarters", "maxima"],
    )


def _blocks(batches: Iterator[pa.RecordBatch], texts: int, total: int) -> Iterator[pa.RecordBatch]:
    ids, hashes, sizes = [], [], []
    held = documents = 0
    for batch in batches:
        doc_ids = batch.column("doc_id").to_numpy()
        for first, found, bounds in term_hashes(batch.column("text")):
            own = np.diff(bounds)
            if held and (held + len(found) > BLOCK_TERMS or documents + len(own) > BLOCK_DOCUMENTS):
                yield _block(ids, hashes, sizes, texts, total)
                ids, hashes, sizes, held, documents = [], [], [], 0, 0
            ids.append(doc_ids[first : first + len(own)])
            hashes.append(found)
            sizes.append(own)
            held, documents = held + len(found), documents + len(own)
    if held:
        yield _block(ids, hashes, sizes, texts, total)


@dataclass
class SearchIndex:
    """``blocks`` is a table of quadtrees over ``texts`` documents that have terms.

    A quadtree takes megabytes, so a task holds one at a time, however many its part of the table has.
    """

    blocks: DataFrame
    texts: int


def build_index(docs: DataFrame) -> SearchIndex:
    """Index every term of every text of ``docs``, to be searched any number of times.

    A term's impact grows with its occurrences and shrinks with the length of the text, compared
    with the mean. Texts that are null or have no term don't count. Rows without a doc_id are left
    out altogether, as no result could name them; rows that repeat one count as documents of their
    own. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    sizes = rows.select("text").mapInArrow(_lengths, "texts long, terms long")
    texts, total = (value or 0 for value in sizes.agg(F.sum("texts"), F.sum("terms")).first())
    blocks = rows.mapInArrow(lambda batches: _blocks(batches, texts, total), INDEX_SCHEMA)
    return SearchIndex(materialize_large_rows(blocks, "search-index"), texts)


def _row_numbers(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``wanted`` terms a block has, and in which rows."""
    rows = np.flatnonzero(np.isin(terms, wanted))
    rows = rows[np.argsort(terms[rows])]
    return np.searchsorted(wanted, terms[rows]), rows


def _document_frequencies(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(wanted), np.int64)
    for batch in batches:
        for terms, frequencies in zip(batch.column("terms"), batch.column("frequencies"), strict=True):
            places, rows = _row_numbers(np.frombuffer(terms.as_py(), np.uint64), wanted)
            totals[places] += np.frombuffer(frequencies.as_py(), np.int32)[rows]
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["place", "n"])


def _search(
    batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], wanted: np.ndarray, weights: np.ndarray, most: int
) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each query, given as places in ``wanted``."""
    best = [BestDocuments(most) for _ in queries]
    for batch in batches:
        for i in range(batch.num_rows):
            ids, terms, _, depth, quarters, maxima = (batch.column(c)[i].as_py() for c in range(6))
            grid = TermGrid(depth, np.frombuffer(quarters, np.uint8), np.frombuffer(maxima, np.int32))
            places, rows = _row_numbers(np.frombuffer(terms, np.uint64), wanted)
            row_of = np.full(len(wanted), -1)
            row_of[places] = rows
            ids = np.frombuffer(ids, np.int64)
            for query, found in zip(queries, best, strict=True):
                own = query[row_of[query] >= 0]
                if len(own):
                    grid.best_columns(row_of[own], weights[own], found, ids)
    for number, found in enumerate(best):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found.ids), number)), pa.array(found.ids), pa.array(found.scores)],
            names=["query", "doc_id", "score"],
        )


def _passes(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Query ids and their distinct terms, in groups that are answered together."""
    ids, terms, held = [], [], 0
    for row in queries.toLocalIterator():
        own = [np.unique(hashes) for _, hashes, _ in term_hashes(pa.array([row[1]], pa.string()))][0]
        if ids and held + len(own) > PASS_TERMS:
            yield ids, terms
            ids, terms, held = [], [], 0
        ids.append(row[0])
        terms.append(own)
        held += len(own)
    if ids:
        yield ids, terms


def search(index: SearchIndex, queries: DataFrame, most: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` best documents for each row of ``queries``.

    ``queries`` has item_id and text. A document scores the sum of its impacts for the query's
    distinct terms, each weighed by how rare the term is. Only scores above 0 count, and of equal
    scores the smaller doc_id ranks first. The result is exact.

    Queries without a known term have no rows. Rows that repeat a query are answered each.
    """
    spark = queries.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for ids, terms in _passes(queries.select("item_id", F.col("text").cast("string"))):
        wanted = np.unique(np.concatenate(terms))
        places = [np.searchsorted(wanted, own) for own in terms]
        counts = (
            index.blocks.select("terms", "frequencies")
            .mapInArrow(lambda b, w=wanted: _document_frequencies(b, w), "place long, n long")
            .groupBy("place")
            .agg(F.sum("n").alias("n"))
            .collect()
        )
        weights = np.zeros(len(wanted), np.int64)
        for place, n in counts:
            weights[place] = math.floor(1000 * math.log((2 * index.texts + 2) / (2 * n + 1)))
        found = index.blocks.mapInArrow(
            lambda b, p=places, w=wanted, v=weights: _search(b, p, w, v, most), "query long, doc_id long, score long"
        )
        path = new_folder(spark, "search-candidates")
        found.write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {kind}")
        ranked = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        results = results.union(materialize(ranked, "search-results"))
    return results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = build_index(read_table(spark, folder, "documents"))
    return search(index, read_table(spark, folder, "benchmark"))
