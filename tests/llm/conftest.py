"""Small document tables for the corpus tests."""

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from texts or (text, lang, source) rows, with columns whose names operators use too."""

    def build(rows, first_id=0):
        full = []
        for i, row in enumerate(rows, first_id):
            text, lang, source = row if isinstance(row, tuple) else (row, "en", "a")
            full.append((i, text, lang, source, None if text is None else len(text), "x", "y", "z"))
        return spark.createDataFrame(full, DOCUMENT)

    return build
