"""Tokenising, exact and approximate word counts, and their plans."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from loadkit.operators import words as W
from loadkit.plans import words as jobs

# Made-up lines: inner and leading spaces, an empty line, a line of spaces,
# punctuation, a tab, a trailing CR and a no-break space.
LINES = ["to be  or ", " to be", "", "   ", "To be,", "a\tb", "x \r", "a\xa0b"]
TOKENS = [["to", "be", "", "or"], ["", "to", "be"], [""], [], ["To", "be,"], ["a\tb"], ["x", "\r"], ["a\xa0b"]]


def _lines(spark):
    return spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_no int, line string")


def test_tokens(spark):
    out = W.tokenize(_lines(spark), keep=["line_no"]).collect()
    got = {}
    for r in out:
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, want in enumerate(TOKENS):
        assert [w for _, w in sorted(got.get(i, []))] == want
        assert " ".join(w for _, w in sorted(got.get(i, []))) == (LINES[i].rstrip(" ") if want else "")


def test_counts_and_top(spark):
    tokens = W.tokenize(_lines(spark), positions=False)
    counts = {r.word: r.n for r in W.word_count(tokens).collect()}
    assert counts == Counter(w for t in TOKENS for w in t)
    top = [(r.word, r.n) for r in W.top_words(W.word_count(tokens), 3).collect()]
    assert top == [("", 3), ("be", 2), ("to", 2)]


def test_top_words_plan_is_take_ordered(spark, sf0001):
    plan = jobs.word_count_top10(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_pruned_scan(spark, sf0001):
    plan = jobs.word_count_all(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_per_book_top_words(spark, sf001):
    got = jobs.top_words_per_book(spark, sf001)
    exact = W.word_count(
        W.tokenize(spark.read.parquet(f"{sf001}/book_lines.parquet"), keep=["book_id"], positions=False), ["book_id"]
    ).collect()
    per_book = {}
    for r in exact:
        per_book.setdefault(r.book_id, []).append((-r.n, r.word))
    want = {(b, i + 1, w, -n) for b, ws in per_book.items() for i, (n, w) in enumerate(sorted(ws)[:10])}
    assert {(r.book_id, r.rank, r.word, r.n) for r in got.collect()} == want


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = jobs.word_count_all(spark, sf001).count()
    est = jobs.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def _check_approx_top(exact_rows, approx_rows):
    exact = {r.word: r.n for r in exact_rows}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    approx = {r.word: r.est_n for r in approx_rows}
    assert len(approx) == min(10, len(exact))
    for word, est in approx.items():
        assert abs(est - exact[word]) <= 0.001 * total
        assert exact[word] >= tenth - 0.002 * total
    for word, n in exact.items():
        if n > tenth + 0.002 * total:
            assert word in approx


def test_approx_top_words_bounds(spark, sf001):
    _check_approx_top(jobs.word_count_all(spark, sf001).collect(), jobs.approx_top_words(spark, sf001).collect())


def test_approx_top_words_with_few_counters(spark):
    """With many distinct words and few counters the summaries prune, and still bound the error."""
    df = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("word")
    ).repartition(4)
    exact = W.word_count(df).collect()
    approx = W.approx_top_words(df, 10, counters=1000).collect()
    _check_approx_top(exact, approx)
    assert approx[0].word == "hot"


def test_documents_lines(spark):
    df = spark.createDataFrame([("a b\r\nc\rd\n",), (None,)], "text string")
    lines = [r.line for r in W.split_text_lines(df, "text").collect()]
    assert lines == ["a b", "c", "d", ""]


def test_tokens_on_random_lines(spark):
    """Random lines over spaces, tabs, CRs and no-break spaces split like plain Python."""
    import random

    rng = random.Random(11)
    alphabet = [" ", " ", "a", "B", "\t", "\r", "\xa0", ",", "​"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no int, line string")
    got = {}
    for r in W.tokenize(df, keep=["line_no"]).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, line in enumerate(lines):
        want = [] if line and not line.strip(" ") else line.rstrip(" ").split(" ")
        assert [w for _, w in sorted(got.get(i, []))] == want, repr(line)
