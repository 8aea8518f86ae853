"""Small made-up collections shared by the tests of this folder."""

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (id, text) or (id, text, source) rows."""

    def build(rows):
        rows = [(i, t, "en", source[0] if source else "made-up", len(t or "")) for i, t, *source in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
