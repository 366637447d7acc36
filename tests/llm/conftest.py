"""Rows that the tests of the text operators share."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""
    def build(rows, schema=DOCUMENT):
        rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(rows, schema).repartition(3)
    return build

