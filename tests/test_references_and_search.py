"""Proposed references against a comparison of all pairs of columns, and phrase searches on made-up books."""

from __future__ import annotations

from collections import Counter

import pytest

from loadkit.operators import phrases
from loadkit.operators.references import KINDS, column_values, propose_references
from loadkit.plans.catalog import LOADED_TABLES
from loadkit.sources.parquet import read_table
from tests.test_landing import bag, spark_bag


def made_up(spark):
    orders = [(i, i % 20 if i % 50 else None, str(i % 20), "x") for i in range(200)] + [(900, 77, "77", None)]
    return {
        "orders": spark.createDataFrame(orders, "id bigint, customer int, customer_text string, `odd.name` string"),
        "customers": spark.createDataFrame([(i, str(i), 1.5) for i in range(21)], "id bigint, code string, rate double"),
        "copies": spark.createDataFrame([(i, None) for i in range(21)] * 2, "id int, nothing string"),
        "empty": spark.createDataFrame([], "id int, code string"),
        "no_keys": spark.createDataFrame([(1.0,)], "rate double"),
        "one": spark.createDataFrame([("x",)], "letter string"),
    }


def all_pairs(tables):
    columns = {
        (name, column): (KINDS[kind], [r[0] for r in table.select(f"`{column}`").collect()])
        for name, table in tables.items()
        for column, kind in table.dtypes
        if kind in KINDS
    }
    keys = {k: (kind, set(v)) for k, (kind, v) in columns.items() if v and None not in v and len(set(v)) == len(v)}
    for column, (kind, cells) in columns.items():
        counts = Counter(c for c in cells if c is not None)
        filled = sum(counts.values())
        for key, (key_kind, values) in keys.items():
            if kind == key_kind and filled and key[0] != column[0]:
                orphans = sum(n for v, n in counts.items() if v not in values)
                unused = len(values - set(counts))
                if (filled - orphans) * 100 >= 95 * filled and (len(values) - unused) * 100 >= 90 * len(values):
                    yield (*column, *key, filled, orphans, unused)


@pytest.mark.parametrize("source", ["made_up", "sf0.001", "odd"])
def test_references(source, spark, data_root):
    tables = made_up(spark) if source == "made_up" else {
        name: read_table(spark, f"{data_root}/{source}", name) for name in LOADED_TABLES
    }
    expected = bag(all_pairs(tables))
    assert expected
    assert spark_bag(propose_references(tables)) == expected


def test_numbers_are_compared_as_numbers(spark):
    tables = {"wide": spark.createDataFrame([(7,), (7,)], "id bigint"), "narrow": spark.createDataFrame([(7, "7")], "id int, code string")}
    values = column_values(tables)
    assert dict(values.dtypes)["number"] == "bigint"
    assert spark_bag(values) == bag([(0, 7, None, 2), (1, 7, None, 1), (2, None, "7", 1)])


def test_phrases_across_blocks_of_places(spark, scratch, monkeypatch):
    book = [(1, n, "the cat sat") for n in range(1, 8)] + [(2, 1, "cat sat the cat sat")]
    index = phrases.write_index(spark.createDataFrame(book, "book_id bigint, line_no int, line string"), f"{scratch}/blocks")
    for places in (2, 4, 100):
        monkeypatch.setattr(phrases, "PLACES_PER_BLOCK", places)
        found = phrases.search_phrases(index, phrases.opening_phrases(index, 3), 3)
        assert spark_bag(found) == bag([
            ("the cat sat", 1, 1, 7, 1), ("the cat sat", 2, 2, 1, 1), ("cat sat the", 1, 1, 6, 1), ("cat sat the", 2, 2, 1, 1),
        ])


def test_phrases_across_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "LINES_PER_BLOCK", 2)
    books = [
        (1, 1, "The CAT,"), (1, 2, ""), (1, 3, " -- "), (1, 5, "sat; the cat sat"), (1, 9, "THE"), (1, 10, "cat"), (1, 11, "sat"),
        (2, 1, "a a a a"), (2, 2, "a"),
        (3, 1, "the cat"), (3, 2, "ran. The cat sat"),
        (4, 1, "too short"), (5, 1, "?"),
        (6, 1, "Ça va 2nd the cat"), (7, 1, "sat"),
    ]
    index = phrases.write_index(spark.createDataFrame(books, "book_id bigint, line_no int, line string"), f"{scratch}/index")
    found = phrases.search_phrases(index, phrases.opening_phrases(index, 3), 3)
    assert spark_bag(found) == bag([
        ("the cat sat", 1, 1, 3, 1), ("the cat sat", 2, 3, 1, 2), ("a a a", 1, 2, 3, 1), ("the cat ran", 1, 3, 1, 1),
        ("ça va 2nd", 1, 6, 1, 1),
    ])
    assert [r.book_id for r in phrases.search_phrases(index, phrases.opening_phrases(index, 3), 3, k=1).where("phrase = 'the cat sat'").collect()] == [1]
