"""A hand-sized fixture with every cleaning rule and calendar edge, checked against
values worked out by hand. All names, codes and amounts are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import analytics, gold, report, silver


def _ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    stores = spark.createDataFrame(
        [
            (1, "München", "Bayern", 48.1, 11.6),
            (1, "München", "Bayern", 48.1, 11.6),
            (2, "Berlin", "Berlin", 55.0, 5.0),
            (3, "Füssen", "Bayern", 46.9, 11.0),
            (4, "Kassel", "Hessen", None, 8.7),
        ],
        "store_id bigint, city string, region string, latitude double, longitude double",
    )
    products = spark.createDataFrame(
        [
            (10, "4000001000012", "Drinks", 2.00, 0.07, True),
            (10, "4000001000012", "Drinks", 2.00, 0.07, True),
            (11, "400123", "Bakery", 10.00, 0.19, True),
            (12, "4000002000028", "Bakery", 5.00, 0.19, False),
            (13, "4000003000034", "Dairy", 0.00, 0.19, True),
            (14, "400000000000ü", "Dairy", 1.00, 0.19, True),
        ],
        "product_id bigint, ean string, category string, unit_price double, vat_rate double, is_active boolean",
    )
    lines = [
        (1, 1, 10, "2020-12-31 23:59:59", 3, 0.00),
        (2, 2, 11, "2021-01-01 00:00:00", 2, 0.10),
        (3, 3, 11, "2024-01-01 09:15:00", 1, 0.20),
        (4, 1, 14, "2024-01-07 12:00:00", 10, 0.30),
        (5, 4, 10, "2024-02-29 17:30:00", 5, 0.50),
        (6, 2, 11, "2024-12-30 17:45:00", 4, 0.15),
        (7, 1, 12, "2024-06-01 10:00:00", 1, 0.00),
        (8, 1, 13, "2024-06-01 10:00:00", 1, 0.00),
        (9, 99, 10, "2024-06-01 10:00:00", 1, 0.00),
        (10, 1, 10, "2024-03-31 02:30:00", 1, None),
    ]
    tx = spark.createDataFrame(
        [(i, s, p, _ts(t), q, d, None, _ts(t)) for i, s, p, t, q, d in lines],
        schemas.struct(schemas.TRANSACTIONS_DDL),
    )
    stores_clean = silver.clean_stores(stores)
    products_clean = silver.clean_products(products)
    enriched = silver.enrich_transactions(tx, stores_clean, products_clean)
    return stores_clean, products_clean, enriched


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaned_masters(tables):
    stores, products, _ = tables
    s = _by(stores, "store_id")
    assert {k: r["data_quality_score"] for k, r in s.items()} == {1: 1.0, 2: 1.0, 3: 0.5, 4: 0.5}
    p = _by(products, "product_id")
    assert {k: r["price_incl_vat"] for k, r in p.items()} == {10: 2.14, 11: 11.90, 14: 1.19}
    assert {k: r["valid_ean"] for k, r in p.items()} == {10: True, 11: False, 14: False}


def test_enriched_lines(tables):
    e = _by(tables[2], "transaction_id")
    assert set(e) == {1, 2, 3, 4, 5, 6, 10}
    expected = {1: (6.42, 4, 23), 2: (21.42, 5, 0), 3: (9.52, 1, 9), 4: (8.33, 7, 12), 5: (5.35, 4, 17), 6: (40.46, 1, 17), 10: (None, 7, 2)}
    for k, (total, weekday, hour) in expected.items():
        assert (e[k]["total_amount"], e[k]["weekday"], e[k]["hour"]) == (total, weekday, hour)


def test_yearly_and_region(tables):
    e = tables[2]
    yearly = {r["year"]: tuple(r)[1:] for r in gold.aggregate_lines(e, "sales_yearly").collect()}
    assert yearly[2020] == (6.42, 1, 6.42, 1, 1)
    assert yearly[2021] == (21.42, 1, 21.42, 1, 1)
    assert yearly[2024][:2] == (63.66, 5) and yearly[2024][2] == pytest.approx(15.915) and yearly[2024][3:] == (4, 3)
    region = {r["region"]: tuple(r)[1:] for r in gold.aggregate_lines(e, "sales_by_region").collect()}
    assert region["Berlin"] == (61.88, 2, 30.94, 1)
    assert region["Bayern"][:2] == (24.27, 4) and region["Bayern"][2] == pytest.approx(8.09)
    assert region["Hessen"] == (5.35, 1, 5.35, 1)


def test_weeks_calendar_and_true_iso(tables):
    e = tables[2]
    weekly = {(r["iso_year"], r["iso_week"]): r for r in gold.aggregate_lines(e, "sales_weekly").collect()}
    assert {k: r["total_sales"] for k, r in weekly.items()} == {
        (2020, 53): 6.42,
        (2021, 53): 21.42,
        (2024, 1): 58.31,
        (2024, 9): 5.35,
        (2024, 13): 0.0,
    }
    assert weekly[(2024, 13)]["avg_transaction_value"] is None
    true_iso = {(r["iso_year"], r["iso_week"]): r["total_sales"] for r in analytics.sales_weekly_true_iso(e).collect()}
    assert true_iso == {(2020, 53): 27.84, (2024, 1): 17.85, (2024, 9): 5.35, (2024, 13): 0.0, (2025, 1): 40.46}


def test_categories_and_discount_bands(tables):
    e = tables[2]
    cats = {r["category"]: tuple(r)[1:] for r in gold.aggregate_lines(e, "top_categories").collect()}
    assert cats["Bakery"] == (71.40, 3, 7, 23.80)
    assert cats["Drinks"][:3] == (11.77, 3, 9) and cats["Drinks"][3] == pytest.approx(5.885)
    assert cats["Dairy"] == (8.33, 1, 10, 8.33)
    bands = {r["discount_bucket"]: (r["num_transactions"], r["total_sales"]) for r in gold.aggregate_lines(e, "discount_analysis").collect()}
    assert bands == {
        "No Discount": (1, 6.42),
        "1-10%": (1, 21.42),
        "11-20%": (2, 49.98),
        "21-30%": (1, 8.33),
        "30%+": (2, 5.35),
    }


def test_report_figures(tables):
    e = tables[2]
    region = gold.aggregate_lines(e, "sales_by_region")
    overall = report.overall(region).first()
    assert overall["total_sales"] == 91.50 and overall["total_transactions"] == 7
    assert overall["avg_transaction"] == pytest.approx(91.50 / 7)
    assert (overall["num_regions"], overall["num_stores"]) == (3, 4)
    daily = gold.aggregate_lines(e, "sales_daily")
    assert tuple(report.best_day(daily).first()) == (dt.date(2024, 12, 30), 40.46)
    assert tuple(report.worst_day(daily).first()) == (dt.date(2024, 3, 31), 0.0)
    peaks = [(r["hour"], r["sales"]) for r in report.peak_hours(e).collect()]
    assert peaks == [(17, 45.81), (0, 21.42), (9, 9.52), (12, 8.33), (23, 6.42)]
    labels = {r["hour"]: r["label"] for r in report.peak_hours(e).collect()}
    assert labels[23] == "23:00-24:00" and labels[0] == "00:00-01:00"
    d = report.discounts(e).first()
    assert d["avg_discount"] == pytest.approx(1.25 / 6)
    assert d["total_discount"] == pytest.approx(20.82, abs=0.005)
    assert d["pct_with_discount"] == pytest.approx(500 / 7)


def test_dedup_survivor_independent_of_partitioning(spark):
    rows = [(1, "b", 2.0), (1, "a", 3.0), (1, None, 1.0), (2, "x", 1.0), (2, "x", 0.5)]
    df = spark.createDataFrame(rows, "k bigint, name string, v double")
    one = silver.dedup_by_key(df.repartition(1), "k").collect()
    many = silver.dedup_by_key(df.repartition(5), "k").collect()
    assert sorted(one) == sorted(many)
    assert {r["k"]: (r["name"], r["v"]) for r in one} == {1: (None, 1.0), 2: ("x", 0.5)}


def test_negative_and_null_discounts_and_null_category(spark):
    df = spark.createDataFrame([(-0.05,), (None,), (0.0,), (0.1,), (0.3,), (0.31,)], "discount_percent double")
    from ledgerlake.functions.calendar import discount_bucket

    got = [r[0] for r in df.select(discount_bucket("discount_percent")).collect()]
    assert got == ["1-10%", "30%+", "No Discount", "1-10%", "21-30%", "30%+"]
    e = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10), None, 1.0, 1), (dt.datetime(2024, 1, 1, 11), "A", 2.0, 2)],
        "transaction_datetime timestamp_ntz, category string, total_amount double, store_id bigint",
    ).withColumns({"year": F.lit(2024), "month": F.lit(1), "quantity": F.lit(1).cast("bigint")})
    daily = gold.aggregate_lines(e, "sales_daily").first()
    assert daily["num_categories"] == 2


def test_wall_clock_times_ignore_the_session_time_zone(spark, tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        e = _by(tables[2], "transaction_id")
        # 2024-03-31 02:30 does not exist on Berlin clocks; as a wall-clock value it stays hour 2.
        assert (e[10]["hour"], e[10]["weekday"]) == (2, 7)
        assert (e[1]["year"], e[1]["hour"]) == (2020, 23)
        from ledgerlake.operators import traffic

        cal = traffic.hourly_calendar(spark, dt.date(2024, 3, 31), dt.date(2024, 4, 1))
        assert cal.count() == 25 and cal.select("hour").distinct().count() == 24
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
