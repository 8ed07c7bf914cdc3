"""A quality classifier over supervised subword embeddings.

Each word, character trigram and repetition of a word has a learned vector, found by hashing.
A document is the average of its vectors, and a softmax over two classes says how good it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm.arrays import span_hashes, text_chunks, text_sums, words
from loadkit.llm.folds import held_out, labels_by_id, sample_per_label
from loadkit.llm.tables import read_table

BUCKET_BITS = 16
DIMENSIONS = 8
#: Labelled documents taken of each class for training, at most.
ROWS_PER_CLASS = 4000
EPOCHS = 8
LEARNING_RATE = 20.0
_REPEATED = 0  # the bucket of a word equal to the one before it


@dataclass
class QualityModel:
    """``vectors`` is buckets x dimensions, ``output`` dimensions x two classes."""

    vectors: np.ndarray
    output: np.ndarray

    def preferences(self) -> np.ndarray:
        """How far each bucket moves a document towards the upper class.

        Averaging and the output layer are both linear, so documents can be scored with one
        number per bucket.
        """
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def _features(codes: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and, for each text, where its buckets begin; for words, trigrams and repetitions."""
    shift = np.uint64(64 - BUCKET_BITS)
    begins, ends, bounds = words(codes, starts)
    hashes = span_hashes(codes, begins, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][bounds[:-1] < len(hashes)]] = False
    repeats = np.flatnonzero(again)
    room = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(codes))
    places = np.flatnonzero(room >= 3)
    wide = codes.astype(np.uint64)
    gram = wide[places] | wide[places + 1] << np.uint64(21) | wide[places + 2] << np.uint64(42)
    with np.errstate(over="ignore"):
        gram = (gram + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return [
        ((hashes >> shift).astype(np.int64), bounds),
        ((gram >> shift).astype(np.int64), np.searchsorted(places, starts)),
        (np.full(len(repeats), _REPEATED), np.searchsorted(repeats, bounds)),
    ]


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct buckets and the share of its features in each."""
    for batch in batches:
        buckets, shares = [], []
        for first, last, codes, starts in text_chunks(batch.column("text")):
            features = _features(codes, starts)
            for row in range(last - first):
                own = np.concatenate([f[b[row] : b[row + 1]] for f, b in features])
                used, counts = np.unique(own, return_counts=True)
                buckets.append(used.astype(np.int32).tobytes())
                shares.append((counts / max(1, len(own))).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
            names=["label", "buckets", "shares"],
        )


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS) -> QualityModel:
    """Stochastic gradient descent over ``(class, buckets, shares)``, one document a step."""
    random = np.random.default_rng(3)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    for epoch in range(epochs):
        rate = LEARNING_RATE * (1 - epoch / epochs)
        for i in random.permutation(len(examples)):
            label, buckets, shares = examples[i]
            hidden = shares @ vectors[buckets]
            odds = np.exp(hidden @ output - (hidden @ output).max())
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= 0.02 * rate * np.outer(hidden, error)
            vectors[buckets] -= rate * shares[:, None] * back
    return QualityModel(vectors, output)


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit a model to a bounded sample of labelled documents.

    ``labels`` has doc_id and ``label``, 0 or 1. The sample is about ``rows_per_class`` ids of
    each class, small enough to go to every task. Labels without a document teach nothing.
    """
    chosen = sample_per_label(labels, "label", rows_per_class, "doc_id")
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    table = rows.select("label", "text").mapInArrow(_shares, "label int, buckets binary, shares binary").toArrow()
    examples = sorted(zip(*(table[c].to_pylist() for c in table.column_names), strict=True))
    return fit([(c, np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for c, b, s in examples])


def _score(batches: Iterator[pa.RecordBatch], preferences: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [np.zeros(0)]
        for first, last, codes, starts in text_chunks(batch.column("text")):
            total, count = np.zeros(last - first), np.zeros(last - first)
            for buckets, bounds in _features(codes, starts):
                total += text_sums(preferences[buckets], bounds)
                count += np.diff(bounds)
            scores.append(1 / (1 + np.exp(-total / np.maximum(count, 1))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.concatenate(scores))], names=["doc_id", "score"]
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row: the probability, 0 to 1, of the upper class.

    Texts that are null or empty have no features and score 0.5. Repeated rows and rows
    without an id are scored like all others. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    preferences = model.preferences()
    return rows.mapInArrow(lambda batches: _score(batches, preferences), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of two of three folds."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    fold = held_out(3, 1)
    model = train(docs, labels_by_id(labels, "quality").where(~fold))
    return score_quality(docs, model).select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
