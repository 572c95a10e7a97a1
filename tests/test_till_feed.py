"""Till export parsing against a brute-force parser written with the csv module."""

import csv
import datetime as dt
import re

import pytest

from ledgerlake.sources import till_feed
from ledgerlake.sources.landing import read_landing

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def brute_force(file_name, line_no, line):
    """Returns None for a skipped line, ('ok', fields) or ('bad', reason)."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text == "":
        return None
    fields = next(csv.reader([text]))
    if len(fields) != 7:
        return ("bad", "field_count")
    f = [x if x != "" else None for x in fields]

    def int_ok(v):
        return INT.match(v) is not None and -(2**63) <= int(v) < 2**63

    if f[0] is None or not int_ok(f[0]):
        return ("bad", "transaction_id")
    for i, name in ((1, "store_id"), (2, "product_id")):
        if f[i] is not None and not int_ok(f[i]):
            return ("bad", name)
    try:
        ok = f[3] is not None and TS.match(f[3]) and dt.datetime.strptime(f[3], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        ok = False
    if not ok:
        return ("bad", "transaction_datetime")
    if f[4] is not None and not int_ok(f[4]):
        return ("bad", "quantity")
    if f[5] is not None and not DEC.match(f[5]):
        return ("bad", "discount_percent")
    return (
        "ok",
        (
            file_name,
            line_no,
            int(f[0]),
            None if f[1] is None else int(f[1]),
            None if f[2] is None else int(f[2]),
            dt.datetime.strptime(f[3], "%Y-%m-%d %H:%M:%S"),
            None if f[4] is None else int(f[4]),
            None if f[5] is None else float(f[5]),
            f[6],
        ),
    )


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_parse_matches_brute_force(spark, folder, request):
    landing_dir = request.getfixturevalue(folder)
    feed = read_landing(spark, landing_dir, "pos_feed_lines")
    classified = till_feed.classify(feed)
    parsed = sorted(till_feed.parsed_lines(classified).collect(), key=lambda r: (r[0], r[1]))
    bad = sorted(till_feed.quarantined_lines(classified).collect(), key=lambda r: (r[0], r[1]))
    exp_ok, exp_bad = [], []
    for r in feed.collect():
        res = brute_force(r["file_name"], r["line_no"], r["line"])
        if res is None:
            continue
        if res[0] == "ok":
            exp_ok.append(res[1])
        else:
            exp_bad.append((r["file_name"], r["line_no"], r["line"], res[1]))
    assert [tuple(r) for r in parsed] == sorted(exp_ok, key=lambda r: (r[0], r[1]))
    assert [tuple(r) for r in bad] == sorted(exp_bad, key=lambda r: (r[0], r[1]))
    assert len(bad) > 0


def test_odd_lines(spark):
    # Made-up export lines covering each rule.
    lines = [
        ("f.csv", 1, "﻿transaction_id;store_id"),
        ("f.csv", 2, '7,1,2,2024-01-01 10:00:00,3,0.10,"Girocard, kontaktlos"\r'),
        ("f.csv", 3, "\r"),
        ("f.csv", 4, "8,,,2024-01-01 10:00:00,,,"),
        ("f.csv", 5, "9,S1,2,2024-01-01 10:00:00,3,0.10,Bar"),
        ("f.csv", 6, '10,1,2,2024-01-01 10:00:00,3,"0,10",Bar'),
        ("f.csv", 7, "11,1,2,01.01.2024 10:00,3,0.10,Bar"),
        ("f.csv", 8, "12,1,2,2024-01-01 10:00:00.000,3,0.10,Bar"),
        ("f.csv", 9, ",,,,,,"),
        ("f.csv", 10, "13,1,2,2024-01-01 10:00:00,drei,0.10,Bar"),
        ("f.csv", 11, "14,1,2,2024-01-01 10:00:00,3"),
        ("f.csv", 12, "15,1,2,2024-02-30 10:00:00,3,0.10,Bar"),
    ]
    feed = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    c = {r["line_no"]: r for r in till_feed.classify(feed).collect()}
    assert set(c) == {2, 4, 5, 6, 7, 8, 9, 10, 11, 12}
    assert c[2]["reason"] is None and c[2]["payment_method"] == "Girocard, kontaktlos"
    assert c[4]["reason"] is None and c[4]["store_id"] is None and c[4]["payment_method"] is None
    assert c[5]["reason"] == "store_id"
    assert c[6]["reason"] == "discount_percent"
    assert c[7]["reason"] == "transaction_datetime" and c[8]["reason"] == "transaction_datetime"
    assert c[9]["reason"] == "transaction_id"
    assert c[10]["reason"] == "quantity"
    assert c[11]["reason"] == "field_count"
    assert c[12]["reason"] == "transaction_datetime"


def test_carriage_returns_and_very_many_quotes(spark):
    record = "1,2,3,2024-01-02 10:00:00,1,0.0,Bar"
    lines = ["header", "\r\r", record + "\r\r", record + "\r", '"a",' * 20_000, '1,2,3,2024-01-02 10:00:00,1,0.0,"Bar, ""x"""']
    feed = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    found = {r.line_no: (r.reason, r.payment_method) for r in till_feed.classify(feed).collect()}
    assert found[2][0] == found[5][0] == "field_count"
    assert found[3] == (None, "Bar\r") and found[4] == (None, "Bar") and found[6] == (None, 'Bar, "x"')


def test_mended_lines(spark, tmp_path):
    """Made-up export lines: those with a clear meaning are mended once, the others stay."""
    lines = [
        ("f", 1, "header"),
        ("f", 2, "9,S1,2,2024-01-01 10:00:00,3,0.10,Bar"),
        ("f", 3, '10,S7,2,31.01.2024 10:05,3,"0,10",Bar\r'),
        ("f", 4, "11,1,2,2024-01-01 10:00:00.250,3,,Bar"),
        ("f", 5, "12,1,2,2024-01-01 10:00:00,3,0.10,Bar"),
        ("f", 6, "13,s1,2,2024-01-01 10:00:00,3,0.10,Bar"),
        ("f", 7, "14,S1,2,31.02.2024 10:00,3,0.10,Bar"),
        ("f", 8, "15,S1,2,2024-01-01 10:00:00,drei,0.10,Bar"),
        ("f", 9, "16,S1,2,2024-01-01 10:00:00,3"),
        ("f", 10, '17,1,2,2024-01-01 10:00:00,3,",",Bar'),
        ("f", 11, "9,S1,2,2024-01-01 10:00:00,3,0.10,Bar"),
    ]
    raw = str(tmp_path)
    till_feed.ingest_feed(spark.createDataFrame(lines, "file_name string, line_no long, line string"), raw)
    for _ in range(2):
        mended = sorted(tuple(r)[1:] for r in till_feed.repair_quarantine(spark, raw).collect())
        assert mended == [
            (2, 9, 1, 2, dt.datetime(2024, 1, 1, 10), 3, 0.1, "Bar", "store_id"),
            (3, 10, 7, 2, dt.datetime(2024, 1, 31, 10, 5), 3, 0.1, "Bar", "store_id,transaction_datetime,discount_percent"),
            (4, 11, 1, 2, dt.datetime(2024, 1, 1, 10), 3, None, "Bar", "transaction_datetime"),
            (11, 9, 1, 2, dt.datetime(2024, 1, 1, 10), 3, 0.1, "Bar", "store_id"),
        ]
        parsed = spark.read.parquet(f"{raw}/pos_feed_parsed.parquet").select("line_no").collect()
        assert sorted(r.line_no for r in parsed) == [2, 3, 4, 5, 11]
        left = spark.read.parquet(f"{raw}/pos_feed_quarantine.parquet").select("line_no", "line", "reason").collect()
        assert sorted((r.line_no, r.reason) for r in left) == [
            (6, "store_id"), (7, "transaction_datetime"), (8, "quantity"), (9, "field_count"), (10, "discount_percent"),
        ]
        assert all(lines[r.line_no - 1][2] == r.line for r in left)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_quarantined_line_is_mended_or_stays(spark, folder, request, tmp_path):
    raw = str(tmp_path)
    till_feed.ingest_feed(read_landing(spark, request.getfixturevalue(folder), "pos_feed_lines"), raw)

    def keys(df):
        return [tuple(r) for r in df.select("file_name", "line_no").collect()]

    before = keys(spark.read.parquet(f"{raw}/pos_feed_quarantine.parquet"))
    parsed = keys(spark.read.parquet(f"{raw}/pos_feed_parsed.parquet"))
    mended = keys(till_feed.repair_quarantine(spark, raw))
    left = keys(spark.read.parquet(f"{raw}/pos_feed_quarantine.parquet"))
    assert mended and sorted(mended + left) == sorted(before)
    assert sorted(parsed + mended) == sorted(keys(spark.read.parquet(f"{raw}/pos_feed_parsed.parquet")))
