"""Small document tables, made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Build a documents table from ``{doc_id: text}`` or from (doc_id, text) pairs."""

    def make(texts, lang="en", source="web"):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENT_SCHEMA)

    return make
