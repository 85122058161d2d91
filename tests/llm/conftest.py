"""Small document tables for the tests of text operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id bigint, text string, source string, score double"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source); the column ``score`` has a name that some
    operators use for results."""

    def make(rows):
        return spark.createDataFrame([(*r, "s", 1.0)[:2] + ((*r, "s")[2], 1.0) for r in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id and source, repeated rows, and a very long text."""
    long_text = "one two three four five six seven " * 3000
    return [(1, None), (2, ""), (None, "a b c"), (3, "a b c", None), (3, "a b c", None), (4, " \n\t"), (5, long_text), (6, "x" * 5000)]
