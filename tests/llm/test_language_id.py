"""Language identification: codewords, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadkit.llm import language_id
from loadkit.llm.tables import read_table


@pytest.mark.parametrize("languages", [2, 3, 4, 7, 8, 40])
def test_codewords_are_far_apart(languages):
    codes = language_id.codewords(languages)
    distance = (codes[:, None] != codes[None]).sum(axis=2) + 1000 * np.eye(languages, dtype=int)
    assert distance.min() >= (codes.shape[1] // 2 if languages <= 7 else codes.shape[1] // 4)


def test_held_out_accuracy(spark, sf001):
    found = language_id.document_languages(spark, sf001).where("held_out")
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_odd_rows(spark, make_docs):
    english = make_docs({i: f"the house and the garden number {i}" for i in range(20)}, lang="en")
    german = make_docs({i: f"das Haus und der Garten Nummer {i}" for i in range(20, 40)}, lang="de")
    model = language_id.train(english.union(german).union(make_docs({50: None, 51: "x"}, lang=None)))
    rows = [(1, None), (2, ""), (3, "123 !?"), (None, "the garden"), (5, "der Garten " * 60_000), (5, "THE HOUSE")]
    docs = make_docs(rows).withColumnRenamed("source", "score")
    found = [(r.doc_id, r.lang_pred) for r in language_id.identify_languages(docs, model).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "und"), (2, "und"), (3, "und"), (None, "en"), (5, "de"), (5, "en")], key=str
    )
    assert language_id.identify_languages(make_docs({}), model).collect() == []
    untrained = language_id.train(make_docs({}))
    assert {r.lang_pred for r in language_id.identify_languages(docs, untrained).collect()} == {"und"}


def test_keeping_identified_rows(make_docs):
    english = make_docs({i: f"the house and the garden number {i}" for i in range(20)}, lang="en")
    german = make_docs({i: f"das Haus und der Garten Nummer {i}" for i in range(20, 40)}, lang="de")
    docs = english.union(german).union(make_docs({50: "12 34", 51: "das Haus", 52: None}, lang=None))
    left = {r.doc_id: r.lang for r in language_id.keep_identified(docs).collect()}
    assert left == {**dict.fromkeys(range(20), "en"), **dict.fromkeys(range(20, 40), "de"), 51: "de"}
