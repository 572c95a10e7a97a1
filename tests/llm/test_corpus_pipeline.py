"""The pipeline's stages on odd rows: what must go goes, everything else stays."""

import random

import pytest

import corpus_pipeline
from ledgerlake.llm.frames import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, language string, score double, rejected string, dropped_lines string"
OTHERS = ("mine", "mine", 0.25, "mine", "mine")
BENCHMARK = "which of these ten words stands at the end of it"


def written(rng: random.Random, words: str, size: int = 40) -> str:
    return " ".join(rng.choice(words.split()) + str(rng.choice("abcdefgh")) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two invented languages, and odd ones."""
    rng = random.Random(4)
    english, german = "the house and garden with water under stone", "das haus und der garten mit wasser unter stein"
    plain = [(i, written(rng, (english, german)[i % 2]), ("en", "de")[i % 2], f"s{i % 3}") for i in range(100)]
    odd = [
        (200, plain[0][1], "en", "s0"),  # a copy
        (1, plain[1][1], "de", "s1"),  # a repeated row
        (201, None, None, None),
        (202, "", "en", "s1"),
        (203, "123 !!", None, None),
        (204, f"{plain[2][1][:60]} {BENCHMARK} {plain[4][1][:60]}", "en", None),
    ]
    return [(*r, len(r[1] or ""), *OTHERS) for r in plain + odd]


def stages(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(spark, stage(spark, docs, folder), name)
        yield name, docs


def test_stages(spark, rows, tmp_path):
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = {}
    for name, found in stages(spark, docs, str(tmp_path)):
        kept[name] = sorted(r.doc_id for r in found.select("doc_id").collect())
        if name != "packing":
            assert found.columns == docs.columns and {tuple(r)[5:] for r in found.collect()} == {OTHERS}
    assert kept["language"] == kept["lines"] == sorted([*range(100), 1, 200, 204])
    assert kept["near_duplicates"] == [*range(100), 204]
    assert kept["benchmark"] == kept["packing"] == [*range(100)]


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, found in stages(spark, spark.createDataFrame([], COLUMNS), str(tmp_path)):
        assert found.count() == 0
