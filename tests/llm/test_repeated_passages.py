"""Removing repeated passages, against a plain pass over all windows."""

import random
import re

import numpy as np
import pytest

from ledgerlake.llm import substring_dedup
from ledgerlake.llm.fm_index import Bits

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, window):
    seen, out = set(), {}
    for row_id, text in sorted(rows):
        own = WORD.findall(text or "")
        gone = set()
        for i in range(len(own) - window + 1):
            here = tuple(own[i : i + window])
            if here in seen:
                gone.update(range(i, i + window))
            seen.add(here)
        out[row_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def found_in(spark, docs, window=20):
    rows = substring_dedup.drop_repeats(spark, docs, window=window).collect()
    for r in rows:
        assert r.n_removed == sum(s.end - s.start for s in r.spans)
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows}


@pytest.mark.parametrize("window, most", [(20, 1000), (20, 1), (7, 3), (64, 1000), (1, 1000)])
def test_repeated_passages(spark, monkeypatch, window, most):
    """Made-up texts of passages, edited copies and short cycles; few segments to a shard."""
    monkeypatch.setattr(substring_dedup, "MOST_SEGMENTS", most)
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 500)
    rng = random.Random(window)
    words = ["a", "A", "ü", "x\x1cy", "b", "c", "d e", "f"]
    passages = [[rng.choice(words) for _ in range(rng.choice((30, 90)))] for _ in range(6)]
    rows = []
    for i in range(-20, 130):
        text = [w for _ in range(rng.randrange(4)) for w in rng.choice(passages) + rng.choices(words, k=rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            if text:
                text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, rng.choice((" ", "\n", "\t  ")).join(text)))
    rows += [(500, "a b " * 100), (501, "a " * 300), (502, None), (503, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found_in(spark, docs, window) == by_hand(rows, window)


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found_in(spark, docs) == by_hand([(r.doc_id, r.text) for r in docs.collect()], 20)


def test_odd_rows(spark, odd_documents):
    found = substring_dedup.drop_repeats(spark, odd_documents).collect()
    assert len(found) == odd_documents.count()
    # A text of one repeated word keeps its first window.
    assert [(r.n_words, r.n_removed) for r in found if r.doc_id == 5] == [(60_000, 59_999)]
    assert {r.n_removed for r in found if r.doc_id != 5} == {0}
    assert substring_dedup.drop_repeats(spark, odd_documents.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, "w " * 30), (3, "v " * 10 + "u " * 20), (3, "v " * 10 + "u " * 20)], "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.drop_repeats(spark, twice).collect()] == [0, 0, 0]


def test_packed_bits():
    bits = np.random.default_rng(5).random(1000) < 0.3
    places = np.arange(1001)
    packed = Bits(bits)
    assert (packed.rank(places) == np.concatenate(([0], np.cumsum(bits)))).all()
    assert (packed[places[:-1]] == bits).all()
