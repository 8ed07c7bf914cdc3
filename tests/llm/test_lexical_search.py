"""Search results equal a plain scan that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadkit.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plainly(docs, items, most):
    """Every document's score for every item, by the definition."""
    found = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, total = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, tf in found:
            m = 50 + 50 * sum(tf.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m))
                for t in set(terms(text)) if tf[t]
            )
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=str)


def corpus(seed, size):
    """Made up for the test: words with very different frequencies, copies, and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "日本", "x-y", "A1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 60))) for _ in range(size)]
    texts += [texts[3]] * 30 + [None, "", " ... ", "w1 " * 5000, "W1 w2", "z\x00w3"]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True)), [" ".join(rng.choices(vocabulary, k=12)) for _ in range(12)]


@pytest.mark.parametrize("documents, opened, passes", [(8192, 512, 200_000), (16, 3, 15), (1, 1, 200_000)])
def test_results_equal_a_plain_scan(spark, make_docs, monkeypatch, documents, opened, passes):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", documents)
    monkeypatch.setattr(search, "OPENED", opened)
    monkeypatch.setattr(search, "PASS_TERMS", passes)
    docs, queries = corpus(documents, 250)
    items = list(enumerate([*queries, "w0", "w1 W1 w1", "unknown", "", None, docs[3][1]]))
    index = search.build_index(make_docs(docs).repartition(3))
    found = search.search(index, spark.createDataFrame(items, "item_id int, text string"), most=10)
    assert sorted(map(tuple, found.collect()), key=str) == plainly(docs, items, 10)


def test_odd_tables(spark, make_docs):
    items = spark.createDataFrame([("a", "one two"), ("a", "one two")], "item_id string, text string")
    assert search.search(search.build_index(make_docs({})), items).count() == 0
    docs = [(None, "one"), (4, "one three"), (4, "two"), (5, None), (6, "three")]
    index = search.build_index(make_docs(docs).selectExpr("*", "1 as terms", "2 as ids"))
    assert search.search(index, items.limit(0)).count() == 0
    rows = [tuple(r) for r in search.search(index, items).collect()]
    assert sorted(rows) == sorted(2 * plainly(docs, [("a", "one two")], 50))


def test_quadtree_keeps_every_cell():
    rng = np.random.default_rng(2)
    cells = np.unique(rng.integers(0, [70, 900], (500, 2)), axis=0)
    impacts = rng.integers(1, 1000, len(cells))
    grid = search.TermGrid.build(cells[:, 0], cells[:, 1], impacts)
    for row in range(70):
        best = search.BestDocuments(1000)
        grid.best_columns(np.array([row]), np.array([1]), best, np.arange(1024))
        own = cells[:, 0] == row
        assert dict(zip(best.ids.tolist(), best.scores.tolist())) == dict(zip(cells[own, 1].tolist(), impacts[own].tolist()))


def test_a_task_holds_one_quadtree_at_a_time(spark, make_docs):
    text = "w1 w2 " * (search.BLOCK_TERMS // 3)
    index = search.build_index(make_docs([(i, text) for i in range(6)]).coalesce(1))

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["rows"])

    assert [n for n, in index.blocks.coalesce(1).mapInArrow(rows, "rows long").collect()] == [1] * 6
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000") == "10000"
