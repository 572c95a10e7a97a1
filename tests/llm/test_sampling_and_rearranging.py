"""The draw towards a target and the fill-in-middle form against plain computations."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ledgerlake.llm import fill_in_middle, importance

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs(text):
    own = WORD.findall((text or "").translate(FOLD))
    found = [" ".join(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)]
    return len(own), [zlib.crc32(run.encode()) % 10_000 for run in found]


@pytest.mark.parametrize("percent", [5, 40])
def test_draw_equals_a_plain_computation(spark, sf001, percent):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    own = {r.doc_id: runs(r.text) for r in docs.collect()}
    ours = Counter(b for _, buckets in own.values() for b in buckets)
    target = Counter(b for r in benchmark.collect() for b in runs(r.text)[1])
    s, t = sum(ours.values()), sum(target.values())
    expected, able = {}, []
    for i, (n_words, buckets) in own.items():
        weight = sum(
            n * math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((ours[b] + 1) * (t + 10_000))))
            for b, n in Counter(buckets).items()
        )
        h = int(sha(f"42:{i}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = (len(buckets), weight, score, None)
        able += [(-score, i)] if n_words >= 20 else []
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        expected[i] = (*expected[i][:3], rank)
    found = importance.resample(spark, docs, benchmark, percent=percent).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == expected


@pytest.mark.parametrize("k", [1, 2, 3, 7, 9])
def test_kth_largest_with_ties_and_extremes(spark, k):
    values = [5, 5, -(2**62), 2**62, 0, -1, 5, 6, 0]
    rows = spark.createDataFrame([(v,) for v in values], "x long")
    assert importance.kth_largest(rows, "x", k) == sorted(values, reverse=True)[k - 1]


def test_draw_on_odd_rows(spark, odd_documents):
    target = spark.createDataFrame([("word word",), (None,)], "text string")
    found = importance.resample(spark, odd_documents, target, percent=100, least_words=5)
    rows = found.collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_documents.collect())
    drawn = sorted((r["rank"], r.doc_id) for r in rows if r["rank"])
    # Documents 1 (twice), 5 and 7 have enough words; the row without an id is never drawn.
    assert [r for r, _ in drawn] == [1, 2, 3, 4] and sorted(i for _, i in drawn) == [1, 1, 5, 7]
    assert all((r.score is None) == (r.doc_id is None) for r in rows)
    assert [r.n_features for r in rows if r.doc_id in (2, 3, 4)] == [0, 0, 0]
    assert importance.resample(spark, odd_documents.limit(0), target).count() == 0


def rearranged_by_hand(row_id, text):
    text = text or ""
    n = len(text)
    h = [int(sha(f"1:{row_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not n or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, suffix + prefix + middle
    return "psm", a, b - a, prefix + suffix + middle


@pytest.mark.parametrize("piece_chars", [7, 1 << 14])
def test_fill_in_middle(spark, sf001, monkeypatch, piece_chars):
    monkeypatch.setattr(fill_in_middle, "PIECE_CHARS", piece_chars)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "text", "'mine' AS form", "1 AS n")
    # Made-up texts with markers and characters of several bytes.
    extra = [(-1, "a text with a <S> marker", "", 1), (-2, "🎉ü" * 40, "", 1), (-3, None, "", 1), (-3, None, "", 1), (-3, "ab", "", 1)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    pieces = fill_in_middle.rearranged(fill_in_middle.planned(docs))
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    expected = Counter((i, len(t), *rearranged_by_hand(i, t)) for i, t in rows)
    assert Counter((r.id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in fill_in_middle.texts(pieces).collect()) == expected
    found = fill_in_middle.digests(pieces).collect()
    assert Counter((r.id, r.output_sha256, r.restored_sha256) for r in found) == Counter(
        (i, sha(rearranged_by_hand(i, t)[3]), sha(t)) for i, t in rows
    )
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_fill_in_middle_on_odd_rows(spark, odd_documents):
    def run(docs):
        return fill_in_middle.digests(fill_in_middle.rearranged(fill_in_middle.planned(docs)))

    rows = odd_documents.collect()
    assert Counter((r.id, r.restored_sha256) for r in run(odd_documents).collect()) == Counter(
        (r.doc_id, sha(r.text or "")) for r in rows
    )
    assert run(odd_documents.limit(0)).count() == 0
