import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, empty and very long texts, repeats, and columns whose names
    operators use for their own results."""
    rows = [
        (1, "one two three four five six seven eight nine ten eleven", "en", "a"),
        (1, "one two three four five six seven eight nine ten eleven", "en", "a"),
        (2, None, None, None),
        (3, "", "en", "a"),
        (4, " \t\n ", "en", None),
        (5, "word " * 60_000, "en", "a"),
        (6, "x" * 300_000, None, "b"),
        (None, "a row without an id", "en", "b"),
        (7, "Ünïcödé 🎉 text, with +49 30 1234567 and a@b.example", "de", "b"),
        (8, "12345 67890", "de", "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clashing = ("id", "score", "language", "host", "digest", "tokens", "component_id", "kept", "spans", "dropped_lines", "place")
    for name in clashing:
        docs = docs.selectExpr("*", f"'mine' AS {name}")
    return docs
