import os

import pytest

from servicelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty and long texts, ties, repeated rows, extra columns."""
    long_text = "word and more words. " * 20_000
    texts = [None, "", " \t\n", "plain text here", "plain text here", "I'll say they're  <|endoftext|> here\xa0 \x85 x",
             "naïve 日本語 😀 text\n\n\nwith lines", long_text, "a" * 5_000]
    rows = [(i, t, i * 2) for i, t in enumerate(texts)] + [(3, texts[3], 6), (None, "no id", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, length long")
