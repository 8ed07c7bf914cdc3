"""Cuts equal those of a plain walk over all units, and every text comes back from its output."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from loadkit.llm import fill_in_middle as fim


def plainly(doc_id, text):
    """The same transformation, unit by unit."""
    text = text or ""
    key = "null" if doc_id is None else str(doc_id)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    """Made up for the test: letters, marks, astral characters, long runs and repeated passages."""
    rng = random.Random(9)
    passage = "".join(rng.choices("abc XYZ.\n", k=3000))
    fixed = [None, "", "a", "é", "\n\n", "<P>", "a<S>b", "<", "<<P", "a<", "😀a😀", "a" * 50_000, "ab" * 9000, " " * 9000, passage, "x" + passage + "y"]
    return fixed + ["".join(rng.choices("aBc é<>PSM😀\n1", k=rng.randint(1, 900))) for _ in range(300)]


@pytest.mark.parametrize("spacing", [1, 7, 256])
def test_every_cut_is_found(monkeypatch, spacing):
    monkeypatch.setattr(fim, "SPACING", spacing)
    monkeypatch.setattr(fim, "REMEMBERED_CHARS", 2000)
    short = [t for t in texts() if t and len(t) < 4000]
    for text, *chunks in fim.UnitFinder().texts(pa.array(short)):
        ends = [0] + [m.end() for m in fim.UNIT.finditer(text)]
        assert chunks[1][-1] == len(ends) - 1
        for cut in {0, 1, len(ends) // 2, len(ends) - 1} | set(range(0, len(ends), 13)):
            assert fim.place_of(cut, text, *chunks) == ends[min(cut, len(ends) - 1)]


def test_output_equals_the_plain_walk_and_is_restored(make_docs):
    docs = dict(enumerate(texts()))
    found = fim.fill_in_middle(make_docs(docs)).withColumn("back", fim.restored(fim.F.col("output"), fim.F.col("form")))
    rows = found.collect()
    assert len(rows) == len(docs) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, docs[r.doc_id])
        assert r.back == (docs[r.doc_id] or "")


def test_odd_tables(make_docs):
    assert fim.fill_in_middle(make_docs({})).count() == 0
    odd = make_docs([(None, "a b"), (2, "c d"), (2, "c d")]).selectExpr("*", "1 as n", "2 as output", "3 as draw_1")
    rows = fim.fill_in_middle(odd).collect()
    assert [(r.doc_id, r.output) for r in rows] == [(i, plainly(i, t)[4]) for i, t in [(None, "a b"), (2, "c d"), (2, "c d")]]
