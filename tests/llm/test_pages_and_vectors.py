"""Page and vector operators against brute force and round trips."""

import io
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.llm import top_k, url_filter, warc
from ledgerlake.session import new_work_dir


@pytest.mark.parametrize("queries_at_once", [2048, 3])
def test_top_k_equals_all_scores(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(top_k, "QUERIES_AT_ONCE", queries_at_once)
    monkeypatch.setattr(top_k, "CANDIDATES_AT_ONCE", 50)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(0, 0.02, (300, 20)) * rng.integers(1, 4, (300, 1)), 2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 19 + [None]), (1003, [float("nan")] * 20), (None, [9.0] * 20), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vec array<double>")
    found = defaultdict(list)
    for r in top_k.exact_top_k(spark, table.where("vec_id % 20 = 0"), table, k=7).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = np.floor(1024 * vectors).astype(int)
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7]
        assert sorted(found.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not found
    assert top_k.exact_top_k(spark, table.limit(0), table).count() == 0


PAGES = [
    (1, "https://example.org/ä b?q=1", "<p>same</p>"),
    (2, "https://example.org/2", "<p>same</p>"),
    (2, "https://example.org/2", "<p>same</p>"),
    (3, None, None),
    (4, "x", ""),
    (None, "https://example.org/none", "<p>same</p>"),
    (5, "https://example.org/5", "WARC/1.1\r\n\r\n" * 1000),
    *((i, f"https://example.org/{i}", f"<html>{'common part of every page ' * 20}{i}</html>") for i in range(10, 400)),
]


@pytest.mark.parametrize("archive_bytes", [1 << 26, 20_000])
def test_archives_are_a_round_trip(spark, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archives = warc.write_archives(spark, pages, new_work_dir(spark, "archives"))
    found = warc.read_archives(archives).collect()
    assert Counter(r.page_id for r in found) == Counter(p[0] for p in PAGES)
    kept = {r.page_id: r.payload for r in found if r.record_type == "response" and r.page_id is not None}
    for r in found:
        payload = (next(html for i, _, html in PAGES if i == r.page_id) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (r.payload if r.record_type == "response" else bytes(kept[r.refers_to])) == payload
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {1: 2, 3: 4}


def test_dictionary_leads_the_archive():
    class Kept(io.BytesIO):
        def close(self):
            self.written = self.getvalue()

    stream = Kept()
    writer = warc.ArchiveWriter(stream)
    for i, url, html in PAGES[7:]:
        writer.add(warc.record(i, url, html.encode(), None, "2025-01-01T00:00:00Z"))
    writer.close()
    assert stream.written[:4] == b"\x5d\x2a\x4d\x18"
    assert len(list(warc.read_records(io.BytesIO(stream.written)))) == len(PAGES) - 7


def test_rules_and_learned_combinations(spark):
    urls = [f"https://s{i}.example.com/de/{i}" for i in range(30)] + [f"http://s{i}.example.com/fr/{i}" for i in range(30)]
    asked = {
        "https://new.example.net/de/1": ("new.example.net", "/de/1", None, "block"),
        "https://new.example.net/fr/1": ("new.example.net", "/fr/1", None, "allow"),
        "HTTP://A.Example.COM/de/x?y#z": ("a.example.com", "/de/x", "com/de/", "block"),
        "https://a.example.com/de/ok/1": ("a.example.com", "/de/ok/1", "example.com/de/ok/", "allow"),
        "https://notexample.com/de/ok/1": ("notexample.com", "/de/ok/1", "com/de/", "block"),
        "no scheme": ("", "", None, "allow"),
        "https://host?a=/b": ("host", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, *asked, None]], "url string, token0 string")
    found = url_filter.judge_urls(spark, pages, ["com/fr/", "example.com/de/ok/"], ["com/de/"]).collect()
    assert len(found) == len(urls) + len(asked) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found if r.url in asked} == asked
    assert url_filter.judge_urls(spark, pages.limit(0), ["com/"], []).count() == 0


@pytest.mark.parametrize("others", [0, 30_000])
def test_patterns_deep_in_a_url_are_learned_at_every_size(spark, others):
    """Made-up urls; what stands in the third path part or second parameter decides."""
    rows = [f"http://block{i % 7}.example/a{i}/b/casino/c{i}?x={i}" for i in range(25)]
    rows += [f"http://block{i % 7}.example/q{i}?x={i}&track=1" for i in range(25)]
    rows += [f"http://allow{i % 9}.example/a{i}/b/news/c{i}?x={i}&page=2" for i in range(60 + others)]
    unseen = {
        "http://new.test/1/2/3/casino": "block",
        "http://new.test/1?a=1&b=2&track=9#x": "block",
        "http://new.test/1/2/3/news": "allow",
        "http://new.test/1?casino=1": "allow",
    }
    pages = spark.createDataFrame([(u,) for u in [*rows, *unseen]], "url string")
    hosts = [f"allow{i}.example/" for i in range(9)], [f"block{i}.example/" for i in range(7)]
    found = {r.url: r.verdict for r in url_filter.judge_urls(spark, pages, *hosts).collect() if r.url in unseen}
    assert found == unseen


def test_mined_rules_equal_counts(spark):
    rng = random.Random(8)
    urls = {f"http://{rng.choice('ab')}.{rng.choice('cd')}/{rng.choice('ef')}/{rng.choice('gh')}?{rng.choice('ij')}&{n}": None for n in range(400)}
    urls = {u: ("e/g" in u or "b.c" in u) and rng.random() < 0.97 for u in urls}
    rows = spark.createDataFrame(list(urls.items()), "url string, blocked boolean")
    sets = url_filter.url_items(spark, rows, 20)
    items = [(set(r["items"]), r.blocked) for r in sets.collect()]
    counts = Counter()
    for own, blocked in items:
        for size in range(1, len(own) + 1):
            for some in combinations(sorted(own), size):
                counts[some, blocked] += 1
    expected = {k for (k, blocked), n in counts.items() if blocked and n >= 20 and n / (n + counts[k, False]) >= 0.95}
    assert {tuple(sorted(r["items"])) for r in url_filter.mine_rules(spark, sets).collect()} == expected and expected
