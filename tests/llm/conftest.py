import os

import pytest


@pytest.fixture(scope="session")
def text_table(spark):
    """Texts made up for the tests, dealt over several partitions; more columns than the jobs need."""
    def make(texts, first=0):
        rows = [(first + i, t, None, "high") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, low string").repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Empty, very short, very long and repeated texts."""
    return [None, "", "\n\n", " ", "a", "word " * 5000, "x" * 30_000, "é😀 　 end", "same text here", "same text here"]


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
