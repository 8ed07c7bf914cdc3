"""Quality and toxicity: accuracy on documents held out of training, and odd rows."""

from __future__ import annotations

import math
import random

import pytest

from loadkit.llm import quality, toxicity
from loadkit.llm.tables import read_table


def held_out_results(spark, folder, found, label):
    truth = read_table(spark, folder, "labels").select("doc_id", label)
    return [(r[label], r.predicted) for r in found.where("held_out").join(truth, "doc_id").collect()]


def test_quality_of_held_out_documents(spark, sf001):
    results = held_out_results(spark, sf001, quality.document_quality(spark, sf001), "quality")
    assert sum(a == b for a, b in results) > 0.97 * len(results)


def made_up_documents(n, seed):
    """Ordinary words made of syllables; every fourth text also has words of another kind."""
    rng = random.Random(seed)

    def word(parts):
        return "".join(rng.choices(parts, k=rng.randint(1, 3)))

    texts = {}
    for i in range(n):
        words = [word(["the", "on", "er", "in", "ha", "st"]) for _ in range(rng.randint(20, 200))]
        for _ in range(len(words) // 15 if i % 4 == 0 else 0):
            words[rng.randrange(len(words))] = "gr" + word(["ump", "owl", "uff"])
        texts[i] = " ".join(words)
    return texts


@pytest.fixture()
def toxic_model(spark, make_docs):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, label int")
    return toxicity.train(make_docs(made_up_documents(400, 1)), labels)


def test_toxic_words_are_found_in_new_documents(make_docs, toxic_model):
    scores = toxicity.score_toxicity(make_docs(made_up_documents(200, 2)), toxic_model).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scores) > 195


def test_odd_texts_get_defined_scores(spark, make_docs, toxic_model):
    rows = [(1, None), (2, ""), (3, "12 !"), (None, "the on er"), (5, "growl " * 50_000), (5, "the on er in")]
    docs = make_docs(rows).withColumnRenamed("lang", "score")
    found = toxicity.score_toxicity(docs, toxic_model).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in found if r.doc_id in (1, 2, 3)} == {0.0}
    labels = spark.createDataFrame([(5, 1), (3, 0), (77, 0)], "doc_id long, label int")
    graded = quality.score_quality(docs, quality.train(docs, labels)).collect()
    assert len(graded) == 6 and all(0 <= r.score <= 1 for r in graded)
    assert {r.score for r in graded if r.doc_id in (1, 2)} == {0.5}
    empty = make_docs({})
    assert toxicity.score_toxicity(empty, toxicity.train(empty, labels.limit(0))).collect() == []
    assert quality.score_quality(empty, quality.train(empty, labels.limit(0))).collect() == []


def test_a_toxic_phrase_of_ordinary_words_is_found(spark, make_docs):
    """Every word is as frequent in either class; only two of them in a row tell toxic texts."""

    def texts(seed):
        rng = random.Random(seed)
        found = {}
        for i in range(600):
            words = rng.choices([f"{a}{b}" for a in "bdfgklmn" for b in ("a", "e", "i", "o", "u", "an", "el")], k=60)
            words[10:10] = ["pack", "up"] if i % 4 == 0 else ["up", "pack"]
            found[i] = " ".join(words)
        return found

    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, label int")
    model = toxicity.train(make_docs(texts(1)), labels)
    scores = toxicity.score_toxicity(make_docs(texts(2)), model).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scores) == 600


def test_weights_equal_their_definition(spark):
    """Chances of both classes, worked out one by one from a small table of counts."""
    rng = random.Random(6)
    single = {w: (rng.randint(0, 300), rng.randint(0, 300)) for w in range(2, 16)}
    pairs = {(v, w): (rng.randint(0, 60), rng.randint(0, 60)) for v in single for w in single if rng.random() < 0.6}
    rows = [(w, *n) for w, n in single.items()] + [((v << 32) + w, *n) for (v, w), n in pairs.items()]
    counts = spark.createDataFrame(rows, "key long, ordinary long, toxic long")
    found = {r.key: r.weight for r in toxicity.expression_weights(counts).collect()}

    sizes = [sum(n[c] for n in single.values()) for c in (0, 1)]
    freed = 0.75 * len(single) / sum(sizes)

    def differs(n):
        expected = [sum(n) * size / sum(sizes) for size in sizes]
        return 2 * sum(x * math.log(x / e) for x, e in zip(n, expected, strict=True) if x) > 16

    def chances(w):
        shared = sum(1 for _, x in pairs if x == w) / len(pairs)
        if not differs(single[w]):
            return [shared, shared]
        return [(1 - freed) * max(n - 0.75, 0) / size + freed * shared for n, size in zip(single[w], sizes, strict=True)]

    want = {w: math.log(chances(w)[1] / chances(w)[0]) for w in single if differs(single[w])}
    for (v, w), n in pairs.items():
        row = [m for (x, _), m in pairs.items() if x == v]
        totals = [sum(m[c] for m in row) for c in (0, 1)]
        if differs(n) and all(totals):
            spared = 0.75 * len(row) / sum(totals)
            o, t = ((1 - spared) * max(x - 0.75, 0) / size + spared * p for x, size, p in zip(n, totals, chances(w), strict=True))
            want[(v << 32) + w] = math.log(t / o) - math.log(chances(w)[1] / chances(w)[0])
    assert len(want) > 20 and found == pytest.approx(want)
