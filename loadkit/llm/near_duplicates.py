"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A signature needs only two random permutations: the first scatters the shingles, the second
is read at successive circular shifts, one per coordinate (C-MinHash). Texts that agree on
a whole band of coordinates become candidates; links are confirmed on full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm import bitmap
from loadkit.llm.arrays import lower_ascii, mix, pair_hashes, span_hashes, text_chunks, words
from loadkit.llm.components import connected_components
from loadkit.llm.tables import materialize, read_table

BANDS, BAND_ROWS = 25, 4
UNIVERSE = 1 << 20
#: Shingles held by one task at a time; larger groups of candidates are split.
TASK_SHINGLES = 2_000_000
#: Documents times shingles in one part of a group: what comparing all its pairs would take.
TASK_COMPARISONS = 4_000_000_000
#: Bits in the map of candidate ids that tasks receive (1 MB, whatever the corpus).
MAP_BITS = 1 << 23


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and every circular shift of the other as a sliding view."""
    random = np.random.default_rng(20_011)
    scatter = random.permutation(UNIVERSE)
    ring = random.permutation(UNIVERSE).astype(np.uint32)
    size = BANDS * BAND_ROWS
    ring = np.concatenate([ring, ring[: size - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, size)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash of a non-empty set of 64-bit shingle hashes."""
    scatter, shifts = _permutations()
    places = scatter[(shingles % np.uint64(UNIVERSE)).astype(np.int64)]
    parts = [shifts[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
    return np.minimum.reduce(parts)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per signature and band."""
    rows = signatures.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), rows.shape[:2])
    for row in range(BAND_ROWS):
        keys = pair_hashes(keys, rows[:, :, row])
    return keys


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of ``width``-word shingle hashes of each text, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its only shingle; one without
    words has none.
    """
    for first, last, codes, starts in text_chunks(texts):
        codes = lower_ascii(codes)
        begins, ends, bounds = words(codes, starts)
        hashes = span_hashes(codes, begins, ends)
        joined = hashes
        for step in range(1, width):
            joined = pair_hashes(joined[: len(hashes) - step], hashes[step:])
        for row in range(last - first):
            low, high = bounds[row], bounds[row + 1]
            if high - low >= width:
                yield np.unique(joined[low : high - width + 1])
            else:
                whole = hashes[low : low + 1]
                for word in range(low + 1, high):
                    whole = pair_hashes(whole, hashes[word : word + 1])
                yield whole


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size, digest and band keys of the shingle set of every document."""
    for batch in batches:
        sizes, digests, minima = [], [], []
        for shingles in shingle_sets(batch.column("text"), width):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            if len(shingles):
                minima.append(signature(shingles))
        keys = band_keys(np.array(minima)).ravel() if minima else np.zeros(0, np.uint64)
        offsets = np.concatenate([[0], np.cumsum(np.array(sizes, int) > 0) * BANDS])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def _candidate_sets(
    batches: Iterator[pa.RecordBatch], width: int, wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the documents whose id's place in the bit map ``wanted`` is set."""
    for batch in batches:
        batch = batch.filter(pa.array(bitmap.contains(wanted, batch.column("place").to_numpy())))
        sets = [x.tobytes() for x in shingle_sets(batch.column("text"), width)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"]
        )


def _linked(
    flat: np.ndarray, starts: np.ndarray, i: int, others: np.ndarray, threshold: int
) -> np.ndarray:
    """Which of the sets numbered ``others`` are linked with set ``i``, by exact counts."""
    sizes = np.diff(starts)
    own, lengths = flat[starts[i] : starts[i + 1]], sizes[others]
    begins = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) + np.repeat(starts[others] - begins, lengths)
    shared = np.add.reduceat(_members(own, flat[places]), begins)
    return others[100 * shared >= threshold * (len(own) + lengths - shared)]


def _members(own: np.ndarray, values: np.ndarray) -> np.ndarray:
    """1 for each value that is in the sorted set ``own``, else 0."""
    places = np.minimum(np.searchsorted(own, values), len(own) - 1)
    return (own[places] == values).astype(np.int64)


def _link_group(group: pa.Table, threshold: int) -> pa.Table:
    """A spanning forest of the links in one group of candidate documents.

    Visitors (members of other parts of a split group) are compared with residents only. Documents
    that already share a component need no further link and aren't compared, so a group of copies
    takes time in proportion to its size.
    """
    group = group.sort_by([("visitor", "descending"), ("id", "ascending")])
    ids = group["id"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    flat = np.concatenate(sets)
    visitors = int(group["visitor"].to_numpy().sum())
    component = np.unique(group["component"].to_numpy(), return_inverse=True)[1]

    left, right = [], []
    for i in range(visitors or len(ids) - 1):
        later = visitors or i + 1
        others = later + np.flatnonzero(component[later:] != component[i])
        if not len(others):
            continue
        found = _linked(flat, starts, i, others, threshold)
        joined, first = np.unique(component[found], return_index=True)
        left += [ids[i]] * len(first)
        right += ids[found[first]].tolist()
        component[np.isin(component, joined)] = component[i]
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def _links(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    return (
        members.join(sets, "id")
        .groupBy("hub", "part")
        .applyInArrow(lambda group: _link_group(group, threshold), "a long, b long")
    )


def near_duplicate_components(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``threshold`` percent; ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the document with that id.

    Documents with equal sets are compared once, as one. Candidates meet in groups named
    after the smallest id of a band's bucket. A large group is split into parts of bounded
    size, and documents that its main component has not absorbed then visit the other parts,
    so that no candidate pair goes unchecked and none is written out.

    Texts that are null or hold no word have no shingles and are linked with nothing. Rows
    without a doc_id are linked with nothing and kept. Rows that repeat a doc_id count as one
    document with several texts. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(
        docs.mapInArrow(
            lambda batches: _sketch(batches, width),
            "doc_id long, n_shingles long, set_key binary, bands array<long>",
        ),
        "sketches",
    )
    texts = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("id"),
            F.min_by("bands", "doc_id").alias("bands"),
            F.first("n_shingles").alias("n_shingles"),
        )
    )
    texts = materialize(texts, "distinct-sets")
    buckets = texts.select("id", "n_shingles", F.explode("bands").alias("key"))
    hubs = buckets.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("top"))
    pairs = buckets.join(hubs.where("hub < top"), "key").select("hub", "id", "n_shingles").distinct()
    pairs = materialize(pairs, "candidates")
    # each of p parts has a p-th of the documents and of the shingles
    shingles = F.sum("n_shingles")
    parts = F.greatest(shingles / TASK_SHINGLES, F.sqrt(F.count("*") * (shingles / TASK_COMPARISONS)))
    parts = pairs.groupBy("hub").agg(F.ceil(parts).cast("int").alias("parts"))
    members = pairs.join(parts, "hub").select(
        "hub",
        "id",
        "parts",
        F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"),
        F.lit(False).alias("visitor"),
        F.col("id").alias("component"),
    )
    wanted = bitmap.build(pairs.select(bitmap.place("id", MAP_BITS)), MAP_BITS)
    sets = docs.where("doc_id is not null").select(
        F.col("doc_id").alias("id"), "text", bitmap.place("doc_id", MAP_BITS).alias("place")
    )
    sets = materialize(
        sets.mapInArrow(
            lambda batches: _candidate_sets(batches, width, wanted), "id long, shingles binary"
        ).where("length(shingles) > 0"),
        "sets",
    )
    links = materialize(_links(members, sets, threshold), "pairs")
    components = connected_components(links)

    split = members.where("parts > 1").drop("component").join(components, "id", "left")
    split = materialize(
        split.withColumn("component", F.coalesce("component", "id")), "split-groups"
    )
    if not split.isEmpty():
        main = (
            split.groupBy("hub", "component")
            .count()
            .groupBy("hub")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        )
        visits = (
            split.join(main, "hub")
            .where("component <> main")
            .withColumn("to", F.explode(F.expr("sequence(0, parts - 1)")))
            .where("to <> part")
            .withColumns({"part": F.col("to"), "visitor": F.lit(True)})
        )
        more = _links(split.unionByName(visits.select(*split.columns)), sets, threshold)
        components = connected_components(links.union(more))

    owners = texts.join(components, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(owners, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of 80 % or more on two-word shingles."""
    return near_duplicate_components(read_table(spark, folder, "documents"), width=2)


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: one with the smallest id.

    Rows are compared one by one, so rows that repeat an id with other texts are judged by their
    texts. Rows without an id stay, and so do rows without words.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("key"))
    rows = materialize(rows, "numbered-rows")
    known = rows.where("row.doc_id is not null")
    texts = known.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))
    found = near_duplicate_components(texts, width, threshold).select(F.col("doc_id").alias("key"), "component_id")
    ids = known.select("key", F.col("row.doc_id").alias("doc_id"))
    found = materialize(found.join(ids, "key"), "components")
    first = found.groupBy("component_id").agg(F.min(F.struct("doc_id", "key"))["key"].alias("first"))
    gone = found.join(first, F.col("key") == F.col("first"), "left_anti").select("key")
    return rows.join(gone, "key", "left_anti").select(*[F.col("row")[c].alias(c) for c in docs.columns])
