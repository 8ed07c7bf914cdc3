"""Removal of long strings that occur more than once anywhere in the corpus, byte for byte.

Every stretch of ``LENGTH`` bytes has an anchor: the least hash of the shorter strings in it.
Equal stretches have equal anchors, so repeats can only meet under one anchor. Neighbouring
stretches with one anchor form a run, and equal runs are repeated as a whole. What is left,
runs that share an anchor and differ, is searched with suffix arrays. They are built by
two-stage sorting: only suffixes smaller than their successors are compared, the others follow
from one scan over the buckets of first bytes; neighbours in the array then show the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm import bitmap
from loadkit.llm.arrays import CHUNK_CHARS, gram_hashes, mix, row_runs, span_hashes
from loadkit.llm.tables import materialize, read_table

LENGTH = 200
ANCHOR_LENGTH = 100
MAP_BITS = 1 << 26
#: Bytes of text that one suffix array covers at most, if the runs under one anchor can be told apart.
BLOCK_BYTES = 1_000_000
#: Runs under an anchor with more text are cut into shorter ones under anchors of these lengths, one after the other.
FINER_ANCHORS = (150, 175, 188)
RUN_SCHEMA = "anchor long, run long, doc_id long, content long, start long, n long, periodic boolean"


def _byte_chunks(texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Runs of rows as ``(first row, bytes end to end, where each begins)``."""
    for first, rows in row_runs(texts, CHUNK_CHARS, len):
        values = [text.encode() for text in rows]
        yield first, b"".join(values), np.concatenate([[0], np.cumsum([len(v) for v in values])])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every window of ``width``, joined from both sides of block borders."""
    blocks = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: len(values) - width + 1], left[width - 1 : len(values)])


def _runs(data: bytes, starts: np.ndarray, anchor_length: int = ANCHOR_LENGTH) -> dict[str, np.ndarray]:
    """For each run: its ``anchor``, a hash of all its bytes (``run``), its first stretch, the
    number of stretches, and whether the anchor recurs in one of them (``periodic``)."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < LENGTH:
        codes, starts = np.zeros(LENGTH, np.uint32), np.zeros(1, np.int64)
    hashes, width = gram_hashes(codes, anchor_length), LENGTH - anchor_length + 1
    # The last seven bits hold the place, counted up in one pass and down in the other. Both
    # passes find the same place unless the least hash occurs twice.
    place = np.arange(len(hashes), dtype=np.uint64) & np.uint64(127)
    hashes &= ~np.uint64(127)
    up, down = _least(hashes | place, width), _least(hashes | (np.uint64(127) - place), width)
    recurs = (up & np.uint64(127)) + (down & np.uint64(127)) != 127
    anchors = up & ~np.uint64(127)

    room = np.zeros(len(codes), np.int64)
    room[: starts[-1]] = np.repeat(starts[1:], np.diff(starts)) - np.arange(starts[-1])
    fits = room[: len(anchors)] >= LENGTH
    fresh = np.ones(len(anchors), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | ~fits[:-1]
    fresh[starts[starts < len(anchors)]] = True
    # An anchor also recurs if the next stretch of its run has the same hash at another place.
    recurs[1:] |= ~fresh[1:] & (((up[1:] ^ up[:-1]) & np.uint64(127)) != 0)
    begins = np.flatnonzero(fresh & fits)
    edges = np.append(np.flatnonzero(fresh | ~fits), len(anchors))
    sizes = edges[np.searchsorted(edges, begins, "right")] - begins
    before = np.concatenate([[0], np.cumsum(recurs)])
    return {
        "anchor": mix(anchors[begins]),
        "run": span_hashes(codes, begins, begins + sizes + LENGTH - 1),
        "start": begins,
        "n": sizes,
        "periodic": before[begins + sizes] > before[begins],
    }


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchor of every run, twice if it recurs in the run."""
    for batch in batches:
        for _, data, starts in _byte_chunks(batch.column("text")):
            runs = _runs(data, starts)
            anchors = np.repeat(runs["anchor"], 1 + runs["periodic"])
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64))], names=["anchor"])


def _select_runs(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray, by: str, with_text: bool
) -> Iterator[pa.RecordBatch]:
    """The runs whose ``anchor`` or ``run`` hash may be in ``wanted``."""
    for batch in batches:
        for first, data, starts in _byte_chunks(batch.column("text")):
            runs = _runs(data, starts)
            hit = bitmap.contains(wanted, (runs[by] % np.uint64(MAP_BITS)).astype(np.int64))
            runs = {name: values[hit] for name, values in runs.items()}
            begins, sizes = runs["start"], runs["n"]
            rows = np.searchsorted(starts, begins, "right") - 1
            columns = {
                "anchor": pa.array(runs["anchor"].view(np.int64)),
                "run": pa.array(runs["run"].view(np.int64)),
                "doc_id": batch.column("doc_id").take(pa.array(first + rows)),
                "content": batch.column("content").take(pa.array(first + rows)),
                "start": pa.array(begins - starts[rows]),
                "n": pa.array(sizes),
                "periodic": pa.array(runs["periodic"]),
            }
            if with_text:
                parts = [data[b : b + n + LENGTH - 1] for b, n in zip(begins, sizes, strict=True)]
                columns["bytes"] = pa.array(parts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)


def _words_at(codes: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from every place on as one number, with ``depth`` zero bytes after the end."""
    padded = np.concatenate([codes, np.zeros(depth + 16, np.uint8)]).astype(np.uint64)
    words = padded[: len(codes) + depth + 8].copy()
    for step in range(1, 8):
        words <<= np.uint64(8)
        words |= padded[step : step + len(words)]
    return words


def _sorted_suffixes(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the first ``depth`` bytes from there on, eight more at a time.

    Only suffixes that are still equal are compared further. At the end a shorter suffix comes first.
    """
    order, group, tied = places[::-1].copy(), np.zeros(len(places), np.int64), np.arange(len(places))
    for offset in range(0, depth, 8):
        groups = group[tied]
        keys = words[order[tied] + offset]
        apart = np.flatnonzero((groups[1:] == groups[:-1]) & (keys[1:] != keys[:-1]))
        if len(apart):  # groups that still are equal throughout need no sorting
            mixed = np.zeros(len(places), bool)
            mixed[groups[apart]] = True
            mixed = np.flatnonzero(mixed[groups])
            rank = mixed[np.lexsort((keys[mixed], groups[mixed]))]
            order[tied[mixed]], keys[mixed] = order[tied[rank]], keys[rank]
        fresh = np.ones(len(tied) + 1, bool)
        fresh[1:-1] = (groups[1:] != groups[:-1]) | (keys[1:] != keys[:-1])
        group[tied] = tied[np.flatnonzero(fresh[:-1])][np.cumsum(fresh[:-1]) - 1]
        tied = tied[~(fresh[:-1] & fresh[1:])]
        if not len(tied):
            break
    return order


def suffix_array(data: bytes, depth: int = LENGTH) -> np.ndarray:
    """The suffixes of ``data`` in the order of their first ``depth`` bytes, by two-stage sorting."""
    size, codes = len(data), np.frombuffer(data, np.uint8)
    if not size:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if the next byte that differs from its first is larger.
    changes = np.flatnonzero(codes[1:] != codes[:-1])
    rises = np.append(codes[1:][changes] > codes[:-1][changes], False)
    smaller = rises[np.searchsorted(changes, np.arange(size))]
    direct = _sorted_suffixes(_words_at(codes, depth), np.flatnonzero(smaller), depth)
    counts = np.bincount(codes, minlength=256)
    tails = np.cumsum(counts)
    # The sorted suffixes fill the ends of the buckets of their first bytes.
    firsts = codes[direct]
    sorted_tails = np.cumsum(np.bincount(firsts, minlength=256))
    filled = np.full(size, -1, np.int64)
    filled[(tails - sorted_tails)[firsts] + np.arange(len(direct))] = direct
    order, heads, larger = filled.tolist(), (tails - counts).tolist(), (~smaller).tolist()
    # The last suffix has no successor and is the least of its bucket.
    order[heads[data[-1]]] = size - 1
    heads[data[-1]] += 1
    for i in order:  # the list fills up ahead of the scan
        if i > 0 and larger[i - 1]:
            first = data[i - 1]
            order[heads[first]] = i - 1
            heads[first] += 1
    return np.array(order)


def _search_block(block: pa.Table) -> pa.Table:
    """The stretches in a block's runs that equal another one, as ranges of their documents."""
    parts, sizes = block["bytes"].to_pylist(), block["n"].to_numpy()
    data = b"".join(parts)
    bases = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    whole = np.zeros(len(data), bool)
    for base, n in zip(bases, sizes, strict=False):
        whole[base : base + n] = True
    order = suffix_array(data)
    order = order[whole[order]]
    words = _words_at(np.frombuffer(data, np.uint8), 0)
    left, right = order[:-1], order[1:]
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        equal = words[left + offset] == words[right + offset]
        left, right = left[equal], right[equal]
    repeated = np.zeros(len(data) + 1, bool)
    repeated[left] = repeated[right] = True
    before = np.concatenate([[False], repeated[:-1]])
    cut = np.zeros(len(repeated), bool)
    cut[bases] = True
    begins = np.flatnonzero(repeated & (~before | cut))
    edges = np.append(np.flatnonzero(~repeated | cut), len(repeated))
    ends = edges[np.searchsorted(edges, begins, "right")]
    rows = np.searchsorted(bases, begins, "right") - 1
    return pa.table(
        {
            "doc_id": block["doc_id"].take(pa.array(rows)),
            "content": block["content"].take(pa.array(rows)),
            "start": pa.array(block["start"].to_numpy()[rows] + begins - bases[rows]),
            "n": pa.array(ends - begins),
        }
    )


def _finer_runs(batches: Iterator[pa.RecordBatch], anchor_length: int) -> Iterator[pa.RecordBatch]:
    """Cut runs into shorter ones with longer anchors, or into single stretches at the full length.

    Of equal runs in a batch only one keeps its ``bytes``, to be compared with others elsewhere; all
    of them are ``repeated``. So text that repeats itself doesn't grow when it is cut up.
    """
    for batch in batches:
        for row, (data, n) in enumerate(zip(batch.column("bytes").to_pylist(), batch.column("n").to_pylist(), strict=True)):
            if anchor_length < LENGTH:
                runs = _runs(data, np.array([0, len(data)]), anchor_length)
                anchors, begins, sizes = runs["anchor"], runs["start"], runs["n"]
            else:
                anchors = gram_hashes(np.frombuffer(data, np.uint8).astype(np.uint32), LENGTH)
                begins, sizes = np.arange(n), np.ones(n, np.int64)
            first: dict[bytes, int] = {}
            own = [data[b : b + n + LENGTH - 1] for b, n in zip(begins.tolist(), sizes.tolist(), strict=True)]
            same = np.array([first.setdefault(part, i) for i, part in enumerate(own)], np.int64)
            repeated = np.bincount(same, minlength=len(own))[same] > 1
            rows = pa.array(np.full(len(own), row))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.view(np.int64)),
                    *(batch.column(c).take(rows) for c in ("doc_id", "content")),
                    pa.array(begins + batch.column("start")[row].as_py()),
                    pa.array(sizes),
                    pa.array(repeated),
                    pa.array([part if same[i] == i else None for i, part in enumerate(own)], pa.binary()),
                ],
                names=["anchor", "doc_id", "content", "start", "n", "repeated", "bytes"],
            )


def _search(texts: DataFrame) -> DataFrame:
    """The repeated stretches in the runs of ``texts``, by suffix arrays over whole anchors."""
    blocks = 1 + (texts.agg(F.sum(F.length("bytes"))).first()[0] or 0) // max(1, BLOCK_BYTES // 4)
    block = F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block")
    return texts.groupBy(block).applyInArrow(_search_block, "doc_id long, content long, start long, n long")


def _search_open_runs(texts: DataFrame) -> DataFrame:
    """The repeated stretches in runs that share an anchor and differ, however many share it.

    ``texts`` has each run's ``bytes`` and the ``anchor_bytes`` of all runs under its anchor. Equal
    stretches stay under one anchor whatever the anchor's length. So the runs of a very common
    anchor are cut up under longer anchors until few enough share one. Stretches that still are too
    many then differ in nothing, and are grouped by their bytes.
    """
    fields = ("doc_id", "content", "start", "n")
    few = F.col("anchor_bytes") <= BLOCK_BYTES
    found = _search(texts.where(few))
    large = texts.where(~few)
    for anchor_length in (*FINER_ANCHORS, LENGTH):
        if large.isEmpty():
            return found
        finer = large.mapInArrow(
            lambda b, size=anchor_length: _finer_runs(b, size),
            "anchor long, doc_id long, content long, start long, n long, repeated boolean, bytes binary",
        )
        finer = materialize(finer, "finer-runs")
        found = found.union(finer.where("repeated").select(*fields))
        finer = finer.where("bytes is not null").drop("repeated")
        if anchor_length == LENGTH:
            again = finer.groupBy("bytes").count().where("count > 1").select("bytes")
            return found.union(finer.join(again, "bytes").select(*fields))
        sizes = finer.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("anchor_bytes"))
        finer = materialize(finer.join(sizes, "anchor"), "finer-texts")
        found = found.union(_search(finer.where(few)))
        large = finer.where(~few)
    return found


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(doc_id, content, start, n)``: stretches of ``LENGTH`` bytes that also begin elsewhere.

    ``docs`` has doc_id, text and ``content``, a hash of the text. A range stands for the ``n``
    stretches that begin at ``start`` and after it.
    """
    spot = lambda column: F.pmod(column, F.lit(MAP_BITS))
    anchors = docs.mapInArrow(_anchors, "anchor long")
    shared = anchors.groupBy("anchor").count().where("count > 1")
    wanted = bitmap.build(shared.select(spot("anchor")), MAP_BITS)
    runs = docs.mapInArrow(lambda b: _select_runs(b, wanted, "anchor", False), RUN_SCHEMA)
    runs = materialize(runs, "runs")

    kinds = runs.groupBy("anchor", "run").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "content", "start")).alias("first"), F.first("n").alias("n"), F.first("periodic").alias("periodic")
    )
    kinds = materialize(kinds, "run-kinds")
    whole = runs.join(kinds.where("copies > 1").select("anchor", "run"), ["anchor", "run"])
    whole = whole.select("doc_id", "content", "start", "n")

    open_anchors = kinds.groupBy("anchor").agg(
        F.count("*").alias("kinds"),
        F.min("copies").alias("least"),
        F.max("periodic").alias("periodic"),
        F.sum(F.col("n") + LENGTH - 1).alias("bytes"),
    )
    open_anchors = open_anchors.where("least = 1 and (kinds > 1 or periodic)").select("anchor", "bytes")
    pool = kinds.join(open_anchors, "anchor").select("anchor", "run", "copies", "bytes", "first.*")
    pool = materialize(pool, "open-runs")
    named = bitmap.build(pool.select(spot("run")), MAP_BITS)
    texts = docs.mapInArrow(lambda b: _select_runs(b, named, "run", True), f"{RUN_SCHEMA}, bytes binary")
    key = ["anchor", "run", "doc_id", "content", "start"]
    texts = texts.dropDuplicates(key)
    chosen = pool.select(*[F.col(c).alias(f"chosen_{c}") for c in key], F.col("bytes").alias("anchor_bytes"))
    same = [F.col(c).eqNullSafe(F.col(f"chosen_{c}")) for c in key]  # a row without an id may stand for its copies
    texts = materialize(texts.join(chosen, same).select(*texts.columns, "anchor_bytes"), "open-texts")
    return whole.union(_search_open_runs(texts))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bytes without the repeated stretches, and how much was removed."""
    for batch in batches:
        columns: list[list] = [[], [], [], []]
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            data = (text or "").encode()
            kept, end, spans = [], 0, 0
            for start, n in sorted((r["start"], r["n"]) for r in ranges or []):
                if start > end or not spans:
                    kept.append(data[end:start])
                    spans += 1
                end = max(end, start + n + LENGTH - 1)
            kept.append(data[end:])
            rest = b"".join(kept)
            for column, value in zip(columns, (len(data), len(data) - len(rest), spans, rest), strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary()),
             pa.array([hashlib.sha256(c).hexdigest() for c in columns[3]])],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
        )


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256)`` for every row of ``docs``.

    Each byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in any
    document, is removed from its UTF-8 text; ``kept`` holds the bytes that stay. All copies go,
    the first one too. Null texts count as empty. Repeated rows count as documents of their own,
    so their long strings are repeats. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("content"))
    ranges = repeated_ranges(rows).distinct().groupBy("doc_id", "content")
    ranges = ranges.agg(F.collect_list(F.struct("start", "n")).alias("ranges")).withColumnRenamed("doc_id", "id")
    same = rows["doc_id"].eqNullSafe(ranges["id"]) & (rows["content"] == ranges["content"])
    return (
        rows.join(ranges, same, "left")
        .select(rows["doc_id"], "text", "ranges")
        .mapInArrow(
            _cut,
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string",
        )
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur twice are removed."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")
