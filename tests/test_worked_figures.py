"""Added analyses on a few made-up rows with ties, nulls and values at the limits, against
figures worked out by hand."""

import datetime as dt

import pytest

from ledgerlake.operators import analytics, quality

LINE = (
    "year int, month int, store_id long, product_id long, category string, price_incl_vat double, quantity long, "
    "total_amount double, payment_method string, transaction_datetime timestamp_ntz, received_at timestamp_ntz, is_current boolean"
)


@pytest.fixture
def lines(spark):
    def make(*rows, **same):
        names = [part.split()[0] for part in LINE.split(", ")]
        return spark.createDataFrame([tuple({**same, **row}.get(name) for name in names) for row in rows], LINE)

    return make


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_payment_methods_are_folded(lines):
    found = analytics.payment_method_mix(
        lines(
            {"payment_method": " Bar", "total_amount": 1.0},
            {"payment_method": "BAR", "total_amount": 2.0},
            {"payment_method": "girocard", "total_amount": 9.0},
            {"payment_method": "EC", "total_amount": None},
            year=2024,
        )
    )
    assert rows(found) == {(2024, "Bar", 2, 3.0, 25.0), (2024, "Girocard", 2, 9.0, 75.0)}


def test_a_line_is_late_after_the_next_day(lines):
    day = dt.datetime(2024, 3, 1, 23, 59)
    found = analytics.late_lines_impact_daily(
        lines(
            {"total_amount": 6.0, "received_at": dt.datetime(2024, 3, 2, 23, 59)},
            {"total_amount": 2.0, "received_at": dt.datetime(2024, 3, 3, 0, 0)},
            {"total_amount": None, "received_at": dt.datetime(2024, 4, 1)},
            transaction_datetime=day,
        )
    )
    assert rows(found) == {(day.date(), 3, 2, 8.0, 2.0, 25.0)}


def test_equal_stores_share_a_rank(spark, lines):
    stores = [(1, "Nord", 100), (2, "Nord", 200), (3, "Nord", 100), (4, "Nord", 0), (5, None, 10)]
    stores = spark.createDataFrame(stores, "store_id long, region string, store_size_sqm long")
    sales = {1: 50.0, 2: 100.0, 3: 10.0, 4: 10.0, 5: None}
    found = analytics.sales_per_sqm_yearly(lines(*({"store_id": s, "total_amount": x} for s, x in sales.items()), year=2024), stores)
    assert {r.store_id: (r.sales_per_sqm, r.region_rank) for r in found.collect()} == {
        1: (0.5, 1), 2: (0.5, 1), 3: (0.1, 3), 4: (None, None), 5: (0.0, 1),
    }


def test_price_bands_at_their_limits(lines):
    prices = {1.99: "under 2", 2.0: "2 to under 5", 5.0: "5 to under 10", 10.0: "10 and over", None: "unknown"}
    found = analytics.category_price_mix(
        lines(*({"price_incl_vat": p, "total_amount": 1.0, "quantity": None if p == 5.0 else 2} for p in prices), year=2024)
    )
    assert rows(found) == {(2024, None, band, 0 if p == 5.0 else 2, 1.0, 0.2) for p, band in prices.items()}


def test_abc_classes_at_their_limits(lines):
    """80 of 100 are reached before the second product, 95 before the fourth; a return counts as nothing."""
    sales = {1: 80.0, 2: 7.5, 3: 7.5, 4: 5.0, 5: -3.0}
    found = analytics.product_abc_classes(lines(*({"product_id": p, "total_amount": x} for p, x in sales.items()), year=2024))
    assert {r.product_id: (r.sales_rank, r.cumulative_share, r.abc_class) for r in found.collect()} == {
        1: (1, 0.8, "A"), 2: (2, 0.875, "B"), 3: (3, 0.95, "B"), 4: (4, 1.0, "C"), 5: (5, 1.0, "C"),
    }


def test_price_outliers_by_category(spark, lines):
    products = [(1, "Obst", 1.0), (2, "OBST ", 2.0), (3, " obst", 3.0), (4, "Obst", 20.0), (5, None, 1.0), (6, None, 19.0)]
    products = spark.createDataFrame(products, "product_id long, category string, unit_price double")
    found = analytics.price_outlier_audit(products, lines({"product_id": 4, "total_amount": 30.0}, {"product_id": 1, "total_amount": 10.0}), factor=8.0)
    assert rows(found) == {(4, "Obst", 20.0, 2.5, 8.0, 30.0, 0.75)}


def test_restated_sales(lines):
    found = analytics.restated_sales_monthly(
        lines(
            {"total_amount": 5.0, "is_current": False},
            {"total_amount": 5.0, "is_current": False},
            {"total_amount": 5.0, "is_current": True},
            {"total_amount": None, "is_current": False},
            year=2024,
            month=2,
        )
    )
    assert rows(found) == {(2024, 2, 10.0, 5.0, 5.0, 3, 1)}


def test_store_quality(spark, lines):
    day = dt.date(2024, 1, 5)
    clean = spark.createDataFrame(
        [(1, "Nord", True, day), (2, "Nord", False, dt.date(2024, 1, 6)), (3, None, True, None)],
        "store_id long, region string, valid_coordinates boolean, opening_date date",
    )
    landed = spark.createDataFrame([(1,), (1,), (2,), (3,)], "store_id long")
    sold = lines({"store_id": 1}, {"store_id": 2}, {"store_id": 3}, transaction_datetime=dt.datetime(2024, 1, 5, 8))
    assert rows(quality.store_quality_overview(landed, clean, sold)) == {("Nord", 2, 1, 1, 1, 1), (None, 1, 1, 0, 0, 0)}
