"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit of the codewords a binary classifier over
letter n-grams says on which side a text lies; decoding picks the codeword with the least
logistic loss against those answers, so single wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm.arrays import plain, text_chunks, text_sums
from loadkit.llm.folds import held_out, sample_per_label
from loadkit.llm.tables import read_table

BUCKET_BITS = 15
#: Training rows taken of each language, at most.
ROWS_PER_LANGUAGE = 4000
#: How steeply a text's mean log-odds turn into confidence.
STEEPNESS = 8.0
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``codes`` is languages x bits of +1 and -1; ``weights`` is bits x n-gram buckets."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language, any two of them far apart.

    Up to seven languages get every split of the languages into two sides. Beyond that,
    random splits are drawn, 12 for each doubling of the languages, and the draw with the
    largest smallest distance is kept.
    """
    if languages <= 7:
        splits = np.arange(1, max(2, 2**languages // 2))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random = np.random.default_rng(5)
    bits = 12 * int(np.ceil(np.log2(languages)))
    draws = [random.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return min(draws, key=lambda c: (c @ c.T - 2 * bits * np.eye(languages)).max())


def _buckets(codes: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram length, the bucket of the n-gram at each position and which positions count.

    N-grams have one to three characters, start with a letter or a space before a letter, and
    stay within their text.
    """
    flat = plain(codes).astype(np.uint64)
    room = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(codes))
    found, gram = [], np.zeros(len(codes), np.uint64)
    solid = flat != 32
    for size in (1, 2, 3):
        gram[: len(codes) - size + 1] |= flat[size - 1 :] << np.uint64(21 * (size - 1))
        valid = (room >= size) & solid
        if size > 1:
            valid[:-1] |= (room[:-1] >= size) & solid[1:]
        with np.errstate(over="ignore"):
            mixed = (gram + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), valid))
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in each language, summed over a task's rows."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = np.array(batch.column("lang").to_pylist(), object)
        for first, last, codes, starts in text_chunks(batch.column("text")):
            lengths = np.diff(starts)
            for label in set(labels[first:last]):
                total = totals.setdefault(label, np.zeros(1 << BUCKET_BITS, np.int64))
                own = np.repeat(labels[first:last] == label, lengths)
                for buckets, valid in _buckets(codes, starts):
                    total += np.bincount(buckets[own & valid], minlength=len(total))
    for label, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
            names=["lang", "bucket", "n"],
        )


def train(rows: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit the binary classifiers on columns ``text`` and ``lang`` of a bounded sample.

    About ``rows_per_language`` rows of each language are counted in parallel; only one count
    per language and bucket reaches the driver. Rows without text or language are ignored.
    """
    rows = rows.select("text", "lang").where("text is not null and lang is not null")
    counts = (
        sample_per_label(rows, "lang", rows_per_language)
        .mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = np.array(counts["lang"].to_pylist(), object)
    languages = sorted(set(names))
    table = np.zeros((len(languages), 1 << BUCKET_BITS))
    for i, language in enumerate(languages):
        own = names == language
        table[i, counts["bucket"].to_numpy()[own]] = counts["n"].to_numpy()[own]
    shares = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True) if languages else table
    codes = codewords(len(languages))
    weights = [
        np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0))
        if (bit > 0).any() and (bit < 0).any()
        else np.zeros(1 << BUCKET_BITS)
        for bit in codes.T
    ]
    return LanguageModel(languages, codes, np.array(weights, np.float32))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best, score, second = [], [], []
        for _, _, codes, starts in text_chunks(batch.column("text")):
            margins = np.zeros((len(model.weights), len(starts) - 1))
            grams = np.zeros(len(starts) - 1)
            for buckets, valid in _buckets(codes, starts):
                grams += text_sums(valid, starts)
                for bit, weights in enumerate(model.weights):
                    margins[bit] += text_sums(weights[buckets] * valid, starts)
            margins *= STEEPNESS / np.maximum(grams, 1)
            loss = np.logaddexp(0, -model.codes[:, :, None] * margins[None]).sum(axis=1)
            odds = np.exp(loss.min(axis=0) - loss)
            odds /= odds.sum(axis=0)
            best.append(odds.argmax(axis=0))
            ranked = np.sort(odds, axis=0)
            score.append(ranked[-1])
            second.append(ranked[-2] if len(ranked) > 1 else np.zeros(len(ranked[-1])))
        if best:
            names = np.array(model.languages, object)[np.concatenate(best)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "has_letter")),
                    pa.array(names, pa.string()),
                    pa.array(np.concatenate(score)),
                    pa.array(np.concatenate(second)),
                ],
                names=["doc_id", "has_letter", "lang_pred", "score", "second"],
            )


def identify_languages(docs: DataFrame, model: LanguageModel, margin: float = 0.2) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row of ``docs``.

    ``score`` is the share of the best codeword; a text is ambiguous when the runner-up comes
    within ``margin`` of it. Texts that are null or hold no letter, and all texts if the model
    knows no language, are ``und`` with score 0 and ambiguous.
    """
    text = F.col("text").cast("string")
    letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", text.alias("text"), letter.alias("has_letter"))
    if model.languages:
        kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
        found = rows.mapInArrow(
            lambda batches: _predict(batches, model),
            f"doc_id {kind}, has_letter boolean, lang_pred string, score double, second double",
        )
    else:
        found = rows.selectExpr("doc_id", "false as has_letter", "'' as lang_pred", "0d as score", "0d as second")
    known = F.col("has_letter")
    return found.select(
        "doc_id",
        F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        (~known | (F.col("score") - F.col("second") < margin)).alias("ambiguous"),
    )


def keep_identified(docs: DataFrame, margin: float = 0.2) -> DataFrame:
    """``docs`` without the rows whose language can't be told, learned from their own labels.

    Rows go whose text is null, has no letter or is ambiguous; a missing ``lang`` is filled
    in with the language found. Without any label to learn from, no row has a language and
    all go.
    """
    # The row travels along with its prediction, so no join is needed.
    model = train(docs)
    packed = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = identify_languages(packed, model, margin).where("not ambiguous")
    columns = {c: F.col("doc_id")[c] for c in docs.columns}
    columns["lang"] = F.coalesce(columns["lang"], F.col("lang_pred"))
    return found.select(*[column.alias(name) for name, column in columns.items()])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four of five folds."""
    docs = read_table(spark, folder, "documents")
    fold = held_out(5, 0)
    found = identify_languages(docs, train(docs.where(~fold)))
    return found.select("doc_id", fold.alias("held_out"), "lang_pred", "score", "ambiguous")
