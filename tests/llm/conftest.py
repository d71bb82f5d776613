"""Rows invented for the tests: texts with nulls, blanks, repeats, ties and columns with clashing names."""

import os

import pytest

DOCS = "doc_id long, text string, score double, component_id long, found string"


@pytest.fixture
def docs(spark):
    def make(texts):
        return spark.createDataFrame([(i, text, 0.5, -1, "x") for i, text in enumerate(texts)], DOCS)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
