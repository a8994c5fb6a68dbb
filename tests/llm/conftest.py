import os

import pytest

NASTY = [None, "", " \t\n", "a", "É ß 漢字 🎉 ▁x", "same text here", "same  text\nhere", "same text here", "x" * 5000]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, long and equal texts; a repeated row, a missing id, and columns named like results."""
    rows = [(i, t, "old", 7) for i, t in enumerate(NASTY)] + [(3, "a", "old", 7), (None, "a", "old", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, code int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
