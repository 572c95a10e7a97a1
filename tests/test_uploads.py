"""Missing uploads are found, and quiet stores and days are not taken for them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.uploads import missing_upload_gaps
from ledgerlake.sources.landing import read_landing


def test_complete_lines_raise_no_alarm(spark, sf001):
    assert missing_upload_gaps(read_landing(spark, sf001, "pos_transactions")).count() <= 1


def test_lost_uploads_are_found(spark, sf001):
    """Of every store with enough lines, a random run of days with 30 lines or more is lost."""
    lines = read_landing(spark, sf001, "pos_transactions").where("store_id is not null")
    counts = {}
    for r in lines.groupBy("store_id", F.to_date("transaction_datetime").alias("date")).count().collect():
        counts.setdefault(r.store_id, {})[r.date] = r["count"]
    rng, trials = random.Random(4), []
    for _ in range(4):
        lost = []
        for store, days in counts.items():
            dates = sorted(days)
            start = rng.randrange(1, len(dates)) if len(dates) > 2 else 0
            end, n = start, 0
            while n < 30 and end < len(dates) - 1:
                n += days[dates[end]]
                end += 1
            if start and n >= 30 and sum(days.values()) - n >= 70:
                lost.append((store, dates[start], dates[end - 1]))
        gone = spark.createDataFrame(lost, "store long, first date, last date")
        day = F.to_date("transaction_datetime")
        left = lines.join(F.broadcast(gone), (F.col("store_id") == F.col("store")) & day.between(F.col("first"), F.col("last")), "left_anti")
        found = missing_upload_gaps(left).collect()
        trials += [any(r.store_id == s and r.first_date <= a and b <= r.last_date for r in found) for s, a, b in lost]
        assert sum(not any(r.store_id == s for s, _, _ in lost) for r in found) <= 1
    assert len(trials) > 40 and sum(trials) >= 0.95 * len(trials)


def test_figures_of_a_gap(spark):
    """Made-up lines: store 1 sells 10 a day and loses two days; all stores rest on the fifth."""
    rows = [
        (store, dt.datetime(2024, 1, day))
        for store, n in ((1, 10), (2, 20), (3, 20))
        for day in range(1, 31)
        for _ in range(n)
        if day != 5 and not (store == 1 and day in (11, 12))
    ]
    lines = spark.createDataFrame([*rows, (None, dt.datetime(2024, 1, 11))], "store_id long, transaction_datetime timestamp_ntz")
    assert [tuple(r) for r in missing_upload_gaps(lines).collect()] == [
        (1, dt.date(2024, 1, 11), dt.date(2024, 1, 12), 80, pytest.approx(20.0))
    ]
    assert missing_upload_gaps(lines.limit(0)).count() == 0
