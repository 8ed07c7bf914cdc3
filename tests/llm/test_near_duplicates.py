"""Near-duplicate components against a comparison of all pairs of whole texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadkit.llm import near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(texts, width, threshold=80):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def edited_copies(n, seed, changes):
    """Made-up texts: some bases, each with edited copies."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = {}
    while len(texts) < n:
        base = rng.choices(vocabulary, k=rng.randint(3, 120))
        for _ in range(rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.randint(0, changes)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[len(texts) * 3 + 5] = " ".join(words)
    return texts


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("width", [2, 5])
def test_matches_all_pairs(make_docs, width):
    texts = edited_copies(250, seed=width, changes=9)
    found = result(near_duplicates.near_duplicate_components(make_docs(texts), width))
    assert found == brute_force(texts, width)


def test_split_groups_lose_no_link(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", 1500)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    texts = {}
    for i in range(120):
        words = list(base)
        for _ in range(rng.randint(2, 9)):
            words[rng.randrange(100)] = f"x{rng.randrange(9999)}"
        texts[i] = " ".join(words)
    found = result(near_duplicates.near_duplicate_components(make_docs(texts), 2))
    assert found == brute_force(texts, 2)


def test_odd_rows(make_docs):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "one two"), (6, "one two")]
    rows += [(None, "one"), (7, "long " * 30_000 + "end")]
    df = near_duplicates.near_duplicate_components(make_docs(rows).withColumnRenamed("lang", "id"), 2)
    found = sorted(df.collect(), key=str)
    by_id = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
    assert len(found) == len(rows)
    assert by_id == {
        1: (0, 1, True),
        2: (0, 2, True),
        3: (0, 3, True),
        4: (1, 4, True),
        5: (1, 4, False),
        6: (1, 6, True),
        7: (2, 7, True),
        None: (1, None, True),
    }


def test_empty_table(make_docs):
    assert near_duplicates.near_duplicate_components(make_docs({})).collect() == []


def test_drop_keeps_one_of_each_group(make_docs):
    text = "a b c d e f g h i j k l m n o p"
    rows = [(3, text), (2, text), (2, text), (9, text + " q"), (5, "other words here"), (None, text)]
    left = near_duplicates.drop_near_duplicates(make_docs(rows))
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 5]
    assert left.columns == make_docs({}).columns


def test_rows_that_repeat_an_id_are_judged_by_their_texts(make_docs):
    a, b = "a b c d e f g h i j", "k l m n o p q r s t"
    left = near_duplicates.drop_near_duplicates(make_docs([(3, a), (5, a), (5, b), (4, ""), (4, None)]))
    assert sorted((r.doc_id, r.text) for r in left.select("doc_id", F.coalesce("text", F.lit("-")).alias("text")).collect()) == [
        (3, a), (4, ""), (4, "-"), (5, b),
    ]


def test_a_large_group_of_near_copies_takes_linear_time():
    """With all pairs compared, this group would take hours."""
    rng = np.random.default_rng(1)
    base = np.sort(rng.integers(0, 2**63, 40).astype(np.uint64))
    sets = [np.sort(np.append(np.delete(base, i % 40), np.uint64(i))).tobytes() for i in range(100_000)]
    ids = list(range(len(sets)))
    group = pa.table({"id": ids, "shingles": pa.array(sets, pa.binary()), "visitor": [False] * len(ids), "component": ids})
    links = near_duplicates._link_group(group, 80)
    assert len(links) == len(ids) - 1
