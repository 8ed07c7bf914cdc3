"""Toxicity by two class-conditional Kneser-Ney models over words and pairs of words.

One model is counted on toxic documents and one on ordinary ones. Both fall back on the same
counts of how many different words a word follows. So expressions too rare to tell the classes apart
count alike for both. A document's score compares its length-normalised log-likelihoods under the
two models.

The difference of the two log-likelihoods is a sum of one weight per word and one per pair of
words. So the models become a table of weights, which grows with the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm import bitmap
from loadkit.llm.arrays import plain, span_hashes, text_chunks, text_sums, words
from loadkit.llm.folds import held_out, labels_by_id, sample_per_label
from loadkit.llm.tables import materialize, read_table

DISCOUNT = 0.75
#: How far the classes must differ, by the log-likelihood ratio G, for an expression to have chances of its own.
SIGNIFICANT = 16.0
#: Weights of expressions that make up more than one in so many go to every task; there can't be more than so many.
COMMON = 1_000_000
#: One labelled document in so many is kept from the counts, to set the scale of the scores ...
SCALE_FOLDS = 10
#: ... of each class at most about so many.
SCALE_ROWS = 4000
MAP_BITS = 1 << 26
CLASSES = ("ordinary", "toxic")
_START = 1  # stands before the first word of a text


@dataclass
class ToxicityModel:
    """``weights`` has a ``key`` per word or pair, its ``weight`` and whether it is ``common``."""

    weights: DataFrame
    bias: float = 0.0
    slope: float = 1.0


def _expressions(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, words, pairs, where each row's words begin)`` for runs of texts.

    Words are runs of letters in lower case, told apart by hashes of 32 bits. A pair has the hash
    of the word before in its upper half.
    """
    for first, _, codes, starts in text_chunks(texts):
        codes = plain(codes)
        begins, ends, bounds = words(codes, starts)
        found = span_hashes(codes, begins, ends) >> np.uint64(32)
        before = np.full(len(found), _START, np.uint64)
        before[1:] = found[:-1]
        before[bounds[:-1][bounds[:-1] < len(found)]] = _START
        yield first, found.view(np.int64), (before << np.uint64(32) | found).view(np.int64), bounds


def _may_have_label(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(bitmap.contains(wanted, batch.column("place").to_numpy()))).select(["doc_id", "text"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many ordinary and toxic texts each word and each pair of words occurs."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for first, single, pairs, bounds in _expressions(batch.column("text")):
            rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            used, place = np.unique(np.concatenate([single, pairs]), return_inverse=True)
            once = np.unique(np.tile(rows, 2) * len(used) + place)
            rows, place = np.divmod(once, max(1, len(used)))
            toxic = np.bincount(place, labels[first + rows] > 0, minlength=len(used)).astype(np.int64)
            ordinary = np.bincount(place, minlength=len(used)) - toxic
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, ordinary, toxic)], names=["key", *CLASSES])


def _difference(all_ordinary: Column, all_toxic: Column) -> Column:
    """G: how unlikely an expression's counts are if both classes use it alike."""
    both = F.col("ordinary") + F.col("toxic")
    parts = []
    for name, size in (("ordinary", all_ordinary), ("toxic", all_toxic)):
        expected = both * size / (all_ordinary + all_toxic)
        parts.append(F.when(F.col(name) > 0, F.col(name) * F.log(F.col(name) / expected)).otherwise(0.0))
    return 2 * (parts[0] + parts[1])


def expression_weights(counts: DataFrame) -> DataFrame:
    """``(key, weight, n)``: the log of how much likelier toxic texts make a word, or a pair beyond its words.

    ``counts`` has in how many ``ordinary`` and ``toxic`` texts each ``key`` occurs. A class's chance
    of a word is its discounted share there, and for the freed rest the word's share of all different
    pairs in either class. A pair's chance is its discounted share among pairs with the same first
    word, and for the freed rest that of its second word alone. Both classes free the same share.
    Expressions that the classes use alike, as far as can be told, weigh nothing and have no row.
    """
    both = F.col("ordinary") + F.col("toxic")
    share = lambda name, size: F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / size
    pairs = counts.where(F.shiftrightunsigned("key", 32) > 0)
    pairs = pairs.select("*", F.shiftrightunsigned("key", 32).alias("left"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("word"))
    single = counts.where(F.shiftrightunsigned("key", 32) == 0).withColumnRenamed("key", "word")
    sums = single.agg(*[F.sum(c).alias(c) for c in CLASSES], F.count("*").alias("kinds")).first()
    sizes = {c: F.lit(float(max(1, sums[c] or 0))) for c in CLASSES}
    freed = DISCOUNT * sums["kinds"] / max(1, sum(sums[c] or 0 for c in CLASSES))
    contexts = pairs.groupBy("word").agg(F.count("*").alias("contexts"))
    kinds = float(max(1, pairs.count()))
    fallback = freed * F.col("contexts") / kinds
    single = single.where(_difference(*sizes.values()) > SIGNIFICANT).join(contexts, "word")
    chance = {c: (1 - freed) * share(c, sizes[c]) + fallback for c in CLASSES}
    single = single.select("word", *[chance[c].alias(f"word_{c}") for c in CLASSES], both.alias("n"))
    single = materialize(single, "word-weights")
    alone = F.coalesce(F.log(F.col("word_toxic") / F.col("word_ordinary")), F.lit(0.0))

    lefts = pairs.groupBy("left").agg(*[F.sum(c).alias(f"all_{c}") for c in CLASSES], F.count("*").alias("kinds"))
    double = pairs.where(_difference(*sizes.values()) > SIGNIFICANT).join(lefts.where("all_ordinary > 0 and all_toxic > 0"), "left")
    double = double.join(contexts, "word").join(single.drop("n"), "word", "left")
    spared = DISCOUNT * F.col("kinds") / (F.col("all_ordinary") + F.col("all_toxic"))
    plain_share = F.col("contexts") / kinds  # of a second word that both classes use alike
    chance = {
        c: (1 - spared) * share(c, F.col(f"all_{c}")) + spared * F.coalesce(f"word_{c}", plain_share) for c in CLASSES
    }
    weight = F.log(chance["toxic"] / chance["ordinary"]) - alone
    return single.select(F.col("word").alias("key"), alone.alias("weight"), "n").union(
        double.select("key", weight.alias("weight"), both.alias("n"))
    )


def _likelihoods(
    batches: Iterator[pa.RecordBatch], keys: np.ndarray, weights: np.ndarray, others: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Words and summed common weights of each text, and the keys that may have other weights."""
    for batch in batches:
        sizes, totals, rest, ends = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for _, single, pairs, bounds in _expressions(batch.column("text")):
            total = np.zeros(len(bounds) - 1)
            left = []
            for own in (single, pairs):
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                known = keys[place] == own
                total += text_sums(np.where(known, weights[place], 0.0), bounds)
                left.append(np.where(~known & bitmap.contains(others, own % MAP_BITS), own, 0))
            left = np.column_stack(left).ravel()
            asked = np.concatenate([[0], np.cumsum(left != 0)])
            sizes.append(np.diff(bounds))
            totals.append(total)
            ends.append(ends[-1][-1] + asked[2 * bounds[1:]])
            rest.append(left[left != 0])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(rest)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(totals)), lists],
            names=["row", "doc_id", "words", "common", "others"],
        )


def likelihood_ratios(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_id, words, ratio)``: the mean log-likelihood ratio per word of every row.

    Common weights are added up where the text is; only the others are joined, so no frequent
    expression makes a large group.
    """
    table = weights.where("common").select("key", "weight").orderBy("key").toArrow()
    keys, values = (np.append(table[c].to_numpy(), 0) for c in ("key", "weight"))
    order = np.argsort(keys)
    keys, values = keys[order], values[order].astype(np.float32)
    rare = weights.where("not common").select("key", "weight")
    others = bitmap.build(rare.select(F.pmod("key", F.lit(MAP_BITS))), MAP_BITS)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = materialize(
        rows.mapInArrow(
            lambda b: _likelihoods(b, keys, values, others), "row long, doc_id long, words long, common double, others array<long>"
        ),
        "likelihoods",
    )
    more = found.select("row", F.explode("others").alias("key")).join(rare, "key").groupBy("row").agg(F.sum("weight").alias("more"))
    total = F.col("common") + F.coalesce("more", F.lit(0.0))
    ratio = total / F.greatest("words", F.lit(1))
    return found.drop("others").join(more, "row", "left").select("doc_id", "words", ratio.alias("ratio"))


def _calibrate(ratios: np.ndarray, labels: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic regression by Newton steps; ``share`` weighs each row."""
    scale = max(1e-9, float(np.abs(ratios).max(initial=0)))
    features = np.column_stack([np.ones(len(ratios)), ratios / scale])
    weights = np.zeros(2)
    for _ in range(25):
        odds = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        bend = (features * (share * odds * (1 - odds))[:, None]).T @ features
        slope = features.T @ (share * (labels - odds)) - 0.001 * weights
        weights += np.linalg.solve(bend + 0.001 * np.eye(2), slope)
    return float(weights[0]), float(weights[1] / scale)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count both models over all labelled documents and set the scale of their comparison.

    ``labels`` has doc_id and ``label``, 1 for toxic. One labelled document in ``SCALE_FOLDS`` is
    not counted; a bounded sample of these shows how ratios turn into chances.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    scale = held_out(SCALE_FOLDS, 7)
    counted = labels.where(~scale)
    wanted = bitmap.build(counted.select(bitmap.place(F.col("doc_id").cast("long"), MAP_BITS)), MAP_BITS)
    likely = texts.withColumn("place", bitmap.place("doc_id", MAP_BITS))
    likely = likely.mapInArrow(lambda b: _may_have_label(b, wanted), "doc_id long, text string")
    # labels are too many to send to every task, so texts that have one are dealt by id, at any size
    counts = (
        likely.join(counted.hint("shuffle_hash"), "doc_id")
        .select("label", "text")
        .mapInArrow(_count, "key long, ordinary long, toxic long")
        .groupBy("key")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    weights = materialize(expression_weights(materialize(counts, "expression-counts")), "weights")
    total = weights.agg(F.sum("n")).first()[0] or 0
    weights = weights.withColumn("common", F.col("n") * COMMON > total)

    chosen = sample_per_label(labels.where(scale), "label", SCALE_ROWS, "doc_id")
    sample = texts.join(F.broadcast(chosen), "doc_id")
    found = likelihood_ratios(sample.select("doc_id", "text"), weights).join(F.broadcast(chosen), "doc_id").toArrow()
    truth = found["label"].to_numpy()
    sizes = {row[0]: row[1] for row in labels.groupBy("label").count().collect()}
    share = np.array([sizes[c] / max(1, (truth == c).sum()) for c in truth]) / max(1, sum(sizes.values())) * len(truth)
    return ToxicityModel(weights, *_calibrate(found["ratio"].to_numpy(), truth, share))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row: the probability, 0 to 1, that a text is toxic.

    Texts that are null or hold no letter can't be toxic and score 0. Repeated rows and rows
    without an id are scored like all others. Other columns are ignored.
    """
    chance = 1 / (1 + F.exp(-(model.bias + model.slope * F.col("ratio"))))
    score = F.when(F.col("words") > 0, chance).otherwise(0.0)
    return likelihood_ratios(docs, model.weights).select("doc_id", score.alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of three of four folds."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    fold = held_out(4, 2)
    model = train(docs, labels_by_id(labels, "toxic").where(~fold))
    return score_toxicity(docs, model).select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
