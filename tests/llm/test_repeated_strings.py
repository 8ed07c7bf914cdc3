"""Removal of repeated strings against a count of all strings of that length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from loadkit.llm import repeated_strings


def brute_force(texts, length=200):
    data = [(text or "").encode() for _, text in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for (doc_id, _), d in zip(texts, data, strict=True):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        found.append((doc_id, len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return sorted(found, key=str)


def made_up(seed):
    rng = random.Random(seed)

    def text(n):
        return "".join(rng.choices("abcdeé \n", k=n))

    passages = [text(rng.choice([100, 190, 198, 201, 260, 900])) for _ in range(12)]
    texts = [(i, text(rng.randint(0, 400)) + rng.choice(passages) + text(rng.randint(0, 300))) for i in range(150)]
    texts += [(200 + i, rng.choice(texts)[1][rng.randint(0, 90) :]) for i in range(30)]
    return texts + [(300, "ab" * 400), (301, "x" * 199), (302, "y" * 201), (303, None), (304, ""), (None, texts[0][1])]


@pytest.mark.parametrize("block", [1_000_000, 3000])
def test_matches_all_strings(make_docs, monkeypatch, block):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", block)
    texts = made_up(block)
    texts += texts[5:7]
    rows = repeated_strings.remove_repeated_strings(make_docs(texts).withColumnRenamed("lang", "content")).collect()
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows), key=str)
    assert found == brute_force(texts)


@pytest.mark.parametrize("block", [1_000_000, 3000])
def test_text_that_repeats_at_once(make_docs, monkeypatch, block):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", block)
    rng = random.Random(3)
    texts = []
    for period in range(1, 202):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=period - 1)) + "\n"
        texts.append((period, f"{rng.random()} {line * (2 + 201 // period)}{rng.random()}"))
    rows = repeated_strings.remove_repeated_strings(make_docs(texts)).collect()
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows), key=str)
    assert found == brute_force(texts)


@pytest.mark.parametrize("block", [1, 20_000])
def test_a_very_common_passage_in_many_surroundings(make_docs, monkeypatch, block):
    """Its runs are too many for one suffix array, and neighbours of the passage are shared by some."""
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", block)
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    edges = ["".join(rng.choices("abcdefgh ", k=90)) for _ in range(12)]
    texts = [
        (i, rng.choice(edges)[rng.randint(0, 60) :] + passage + rng.choice(edges)[: rng.randint(0, 90)] + str(rng.random()))
        for i in range(200)
    ]
    rows = repeated_strings.remove_repeated_strings(make_docs(texts)).collect()
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows), key=str)
    assert found == brute_force(texts)


def test_passages_shared_with_rows_without_an_id(make_docs):
    rng = random.Random(6)

    def text(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    texts = []
    for i in range(60):
        passage = text(rng.randint(200, 230))
        texts += [(None, text(150) + passage + text(150)), (i, text(150) + passage + text(150))]
    rows = repeated_strings.remove_repeated_strings(make_docs(texts)).collect()
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows), key=str)
    assert found == brute_force(texts)


def test_suffix_array():
    rng = random.Random(1)
    for size in (0, 1, 2, 50, 500):
        data = bytes(rng.choices(b"abc", k=size))
        assert repeated_strings.suffix_array(data, 1000).tolist() == sorted(range(size), key=lambda i: data[i:])


def test_empty_table(make_docs):
    assert repeated_strings.remove_repeated_strings(make_docs({})).collect() == []
