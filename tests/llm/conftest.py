import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture
def documents(spark):
    """Build a documents table with columns whose names clash with those that operators add."""

    def build(texts):
        rows = [(i, text, "own", "own", "own") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, gram string, row string").repartition(3)

    return build
