import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with a column whose name clashes with results."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "src", 0, "other") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, score string")
    return build
