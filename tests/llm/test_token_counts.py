"""Token counts equal those of the tokenizer itself, for common and rare pre-tokens alike."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from loadkit.llm import token_counts
from loadkit.llm.packing import read_vocabulary

VOCABULARY = read_vocabulary(name=token_counts.VOCABULARY)
TOKENIZER = Tokenizer.from_str(VOCABULARY)
#: Made up for the test: white space of all kinds around spaces, marks, accents, scripts and contractions.
TEXTS = [
    None, "", " ", "  ", "   ", "\n", " \n", "\n \n", "a", " a", "a ", "a  b", "a   b", "a \nb", "a\n b", "a\n\n  b \t c",
    "it's we'll I'd 'twas ''s", "<|endoftext|>", "a <|endoftext|> b", "a\n <|endoftext|>  b<|endoftext|>", "<|endoftext",
    "naïve café, 123 456!? -- ...", "日本語のテキスト 漢字", "emoji 😀😀 and ‍ joiners", "a b   c", "x\x1f y \x1c z", "࢏\U00010940 new letters",
    "word " * 3000, "z" * 20000, " " * 5000, "1234567890" * 500, "a\x00b \x00 c", "one\ntwo,\nthree's\n" * 4000, "x\n\ny\n",
]


def expected(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("common", [1, 300, 1_000_000])
def test_counts_equal_the_tokenizer(make_docs, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    rng = random.Random(4)
    mixed = ["".join(rng.choices(["a", "the", " ", "  ", "\n", "\t", "'s", "9", ",", "é", "Q"], k=40)) for _ in range(150)]
    texts = dict(enumerate(TEXTS + mixed))
    got = {r.doc_id: r for r in token_counts.count_tokens(make_docs(texts), VOCABULARY, limit=20).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts.items():
        want = expected(text)
        assert (got[doc_id].n_tokens, got[doc_id].over_limit) == (want, want > 20), repr(text)[:80]
        assert got[doc_id].n_bytes == len((text or "").encode())


def test_odd_tables(spark, make_docs):
    assert token_counts.count_tokens(make_docs({}), VOCABULARY).count() == 0
    clashing = make_docs([(1, "some words"), (1, "some words"), (None, "rare zyxw")]).selectExpr(
        "*", "1 as row", "2 as pre_token", "3 as n_tokens"
    )
    rows = token_counts.count_tokens(clashing, VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in rows) == sorted(
        [("1", expected("some words"))] * 2 + [("None", expected("rare zyxw"))]
    )
