import os

import pytest

LONG = "word " * 30_000
# (doc_id, text, lang, extra columns whose names the operators use themselves)
ODD = [
    (3, "The  quick\tbrown fox!\n\nThe  quick\tbrown fox!", "en"),
    (1, None, "en"),
    (2, "", None),
    (2, "", None),
    (None, "no id here", "de"),
    (5, LONG, "en"),
    (6, "same words in this text", None),
    (7, "same words in this text", "en"),
    (7, "same words in this text", "en"),
    (8, "日本語 ünï \U0001F600 <|endoftext|> \x01 \x1c", "ja"),
]
CLASHES = {"part": "'x'", "row": "'x'", "a": "1", "b": "2", "shard": "9", "fingerprint": "'f'", "kind": "0",
           "_id": "'y'", "_toxic": "0", "toxic": "'t'", "id": "0", "row_number": "0", "text_hash": "0", "start": "0", "words": "'w'", "toxicity": "'t'"}


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, repeated rows, a long text and columns of clashing names."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    return docs.selectExpr("*", *[f"{v} AS `{k}`" for k, v in CLASHES.items()])


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
