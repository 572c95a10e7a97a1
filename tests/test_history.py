"""Past versions of daily sales, and date ranges answered from daily summaries."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import quality, silver, summaries, versions
from ledgerlake.plans.common import enriched_from_landing
from ledgerlake.sources.landing import landing_tables


@pytest.mark.parametrize("day", [dt.date(2021, 3, 1), dt.date(2023, 12, 31), dt.date(2030, 1, 1)])
def test_sales_as_known_equal_those_of_the_lines_received(spark, sf0001, day):
    stores, products, lines = landing_tables(spark, sf0001)
    stores, products = silver.clean_stores(stores), silver.clean_products(products)
    found = versions.daily_sales_versions(lines, stores, products)
    received = quality.latest_per_transaction(lines.where(F.to_date("received_at") <= F.lit(day)), versions.RANK[1:])
    known = silver.enrich_transactions(received, stores, products).groupBy(F.to_date("transaction_datetime").alias("date"))
    expected = {r.date: (round(r.s or 0, 2), r.n) for r in known.agg(F.sum("total_amount").alias("s"), F.count("*").alias("n")).collect()}
    got = {r.date: (r.total_sales, r.num_lines) for r in versions.sales_as_known(found, day).collect()}
    assert {d: x for d, x in got.items() if x != (0.0, 0)} == expected


def test_versions_of_a_moved_and_an_unmatched_transaction(spark):
    """Made-up lines: a correction moves one sale to another date, a later one voids it."""
    when = dt.datetime
    rows = [
        (1, 1, 1, when(2024, 1, 1, 9), 1, when(2024, 1, 2)),
        (1, 1, 1, when(2024, 1, 1, 9), 1, when(2024, 1, 3)),  # a copy changes nothing
        (1, 1, 1, when(2024, 1, 5, 9), 2, when(2024, 1, 6)),
        (1, 9, 1, when(2024, 1, 5, 9), 2, when(2024, 1, 8)),  # no such store
        (2, 1, 1, when(2024, 1, 5, 9), None, when(2024, 1, 6)),
    ]
    lines = spark.createDataFrame(
        [(i, s, p, t, q, 0.0, "Bar", r) for i, s, p, t, q, r in rows],
        "transaction_id long, store_id long, product_id long, transaction_datetime timestamp_ntz, quantity long, "
        "discount_percent double, payment_method string, received_at timestamp_ntz",
    )
    stores = spark.createDataFrame([(1, "Nord", "X")], "store_id long, region string, city string")
    products = spark.createDataFrame([(1, "Obst", 1.0, 1.07)], "product_id long, category string, unit_price double, price_incl_vat double")
    day = [None, *(dt.date(2024, 1, d) for d in range(1, 10))]
    found = versions.daily_sales_versions(lines, stores, products).orderBy("date", "known_from").collect()
    assert [tuple(r) for r in found] == [
        (day[1], day[2], day[5], 1.07, 1),
        (day[1], day[6], None, 0.0, 0),
        (day[5], day[6], day[7], 2.14, 2),
        (day[5], day[8], None, 0.0, 1),
    ]


@pytest.fixture(scope="module")
def ranges(spark):
    days = [("2024-01-01", "2024-12-31"), ("2023-11-20", "2024-02-03"), ("2024-05-04", "2024-05-04"), ("1990-01-01", "1999-01-01"), ("2020-01-01", "2999-01-01")]
    rows = [(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in [*days, days[0]]]
    return spark.createDataFrame(rows, "first_date date, last_date date")


def test_ranges_equal_direct_figures(spark, sf001, ranges):
    enriched = enriched_from_landing(spark, sf001)
    found = {(r.first_date, r.last_date): r for r in summaries.date_range_report(summaries.daily_summaries(enriched), ranges).collect()}
    lines = [(r[0].date(), *r[1:]) for r in enriched.select("transaction_datetime", "total_amount", "store_id", "product_id").collect()]
    assert len(found) == 4
    for (first, last), r in found.items():
        own = [x for x in lines if first <= x[0] <= last]
        assert (r.num_lines, r.num_stores, r.num_products) == (len(own), len({x[2] for x in own}), len({x[3] for x in own}))
        amounts = sorted(x[1] for x in own if x[1] is not None)
        assert r.total_sales == pytest.approx(sum(amounts), abs=0.004)
        slack = max(1, len(amounts) // 100)
        middle = len(amounts) // 2
        assert amounts[max(0, middle - slack)] <= r.median_line_value <= amounts[min(len(amounts) - 1, middle + slack)]


def test_ranges_without_amounts_and_with_large_ids(spark):
    rows = [(dt.datetime(2024, 1, d), None, 10**12 + d, -5) for d in (1, 2, 2)]
    lines = spark.createDataFrame(rows, "transaction_datetime timestamp_ntz, total_amount double, store_id long, product_id long")
    days = summaries.daily_summaries(lines)
    r = summaries.date_range_report(days, summaries.to_date_ranges(days)).first()
    assert tuple(r) == (dt.date(2024, 1, 1), dt.date(2024, 1, 31), 0.0, 3, 2, 1, None)
    assert summaries.daily_summaries(lines.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.002, 0.02])
def test_best_sellers_of_ranges(spark, sf001, ranges, share):
    enriched = enriched_from_landing(spark, sf001)
    days = summaries.daily_best_sellers(enriched, share)
    assert days.agg(F.max(F.size("best"))).first()[0] <= 4 / share
    found = defaultdict(dict)
    for r in summaries.date_range_best_sellers(days, ranges, share).collect():
        found[r.first_date, r.last_date][r.product_id] = r
    lines = [(r[0].date(), r[1], max(r[2] or 0, 0)) for r in enriched.select("transaction_datetime", "product_id", "quantity").collect()]
    assert len(found) == 4
    for (first, last), listed in found.items():
        units = Counter()
        for day, product, n in lines:
            units[product] += n if first <= day <= last else 0
        total = sum(units.values())
        assert {r.range_units for r in listed.values()} == {total}
        assert {p for p, n in units.items() if n >= share * total} <= set(listed)
        for product, r in listed.items():
            assert units[product] >= share / 2 * total
            assert 0 <= units[product] - r.estimated_units <= share / 4 * total
