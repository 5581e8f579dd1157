import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with the usual columns and one whose name clashes with an operator's own."""
    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en" if i % 2 else None, None, None if t is None else len(t), "kept as it is")
                for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, score string")

    return make
