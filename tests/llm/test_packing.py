"""Packing: ids against the tokenizer on whole texts, and sequences without gaps or overlaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadkit.llm import packing
from loadkit.llm.tables import read_table


def expected_pieces(texts, capacity):
    tokenizer = Tokenizer.from_str(packing.read_vocabulary())
    found = set()
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            own = ids[start : start + capacity]
            found.add((doc_id, piece, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
    return found


def check_sequences(rows, capacity):
    """Every sequence is gapless from 0 and no longer than the capacity; returns how many there are."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_round_trip(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    rows = packing.pack_documents(docs, packing.read_vocabulary(), 512).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected_pieces(texts, 512)
    total = sum(r.length for r in rows)
    assert check_sequences(rows, 512) <= 1.01 * total / 512 + 1


def test_odd_rows(make_docs):
    texts = [(1, None), (2, ""), (3, "Tab\tand\r\nline \x1c\x85 é ́x <|endoftext|> don't 123"), (4, "same"), (4, "same")]
    texts += [(7, "ΟΔΟΣ, Straße. ÉCOLE.. <|ENDOFTEXT|> A., 5, x.y, İ. ."), (8, "ÉCOLE, Été. ABC.DEF")]
    texts += [(None, "no id"), (5, "word " * 9000), (6, "x" * 20_000)]
    rows = packing.pack_documents(make_docs(texts).withColumnRenamed("lang", "length"), packing.read_vocabulary()).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected_pieces(texts, 4096)
    assert len(rows) == len(expected_pieces(texts, 4096)) + 1
    check_sequences(rows, 4096)
    assert packing.pack_documents(make_docs({}), packing.read_vocabulary()).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_piece_and_wastes_little(seed):
    rng = random.Random(seed)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[min(1000, int(rng.lognormvariate(5, 1)) + 1)] += 1
    used, sequences = defaultdict(int), 0
    for pieces, repeats in packing.plan_sequences(counts, 1000):
        assert sum(pieces) <= 1000
        sequences += repeats
        for length in pieces:
            used[length] += repeats
    assert used == counts
    total = sum(length * n for length, n in counts.items())
    assert sequences <= 1.002 * total / 1000 + 1


def test_two_pieces_replace_the_shortest():
    (pieces, _), *_ = packing.plan_sequences({60: 1, 35: 1, 21: 1, 19: 1}, 100)
    assert sorted(pieces) == [19, 21, 60]


def test_new_words_are_read_together():
    """Ids are those of the whole texts, but words of letters go through the tokenizer as one text."""
    vocabulary = packing.read_vocabulary()
    tokenizer, whole = packing.WordTokenizer(vocabulary), Tokenizer.from_str(vocabulary)
    # Made-up words; some change when they are normalised.
    texts = [" ".join(f"{a}{b}{end}" for a in "abcdexyzéö" for b in ("lin", "dor", "ßt")) for end in ("", "%%%", "'", ".,")]
    texts += ["", "क़लम यह İx יִ éa ıjs", "it's 'tis x' rock'n'roll' a<|b a<| <|>", "ΣΑΣ' ΟΔΟΣ"]
    single = []

    class Counted:
        def encode_batch_fast(self, words, **options):
            single.extend(words)
            return whole.encode_batch_fast(words, **options)

    tokenizer._tokenizer = Counted()
    for _ in range(2):
        found = tokenizer.encode(texts[:5])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole.encode(t).ids for t in texts[:5]]
    assert not any(word.isalpha() for word in single)
    for text in texts:
        assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == whole.encode(text).ids
