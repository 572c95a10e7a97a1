"""Calendar, quotas, sampling and stand-in builders: exact examples, partition
independence and distributions within binomial bounds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import ean13_for_id
from ledgerlake.operators import standin, traffic
from ledgerlake.plans import generation


def _within(count, n, p, slack=0.001):
    sd = math.sqrt(n * p * (1 - p))
    return abs(count / n - p) <= (3 * sd) / n + slack


def test_growth_allocation_example(spark):
    rows = traffic.growth_allocation(spark, 1000, 2020, 2022, 0.15).orderBy("year").collect()
    assert [r["quota"] for r in rows] == [289, 333, 378]
    assert [r["multiplier"] for r in rows] == pytest.approx([1.0, 1.15, 1.3])


def test_ean13_examples(spark):
    df = spark.createDataFrame([(1,), (12345,), (100001,)], "product_id bigint")
    got = [r[0] for r in df.select(ean13_for_id("product_id")).orderBy("product_id").collect()]
    assert got == ["4000001000012", "4002345123457", "4000001000012"]


def test_calendar_ends_at_hour_zero(spark):
    cal = traffic.hourly_calendar(spark, dt.date(2024, 12, 30), dt.date(2025, 1, 1))
    assert cal.count() == 49
    last = cal.orderBy(F.col("hour_start").desc()).first()
    assert last["hour"] == 0 and last["date"] == dt.date(2025, 1, 1) and last["weekday"] == 3


@pytest.fixture(scope="module")
def small_weights(spark):
    cal = traffic.hourly_calendar(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    return traffic.traffic_weights(cal)


def test_weights_sum_to_one_per_year(small_weights):
    sums = small_weights.groupBy("year").agg(F.sum("weight").alias("s")).collect()
    for r in sums:
        assert r["s"] == pytest.approx(1.0, abs=1e-9)


def test_weighted_sample_is_partition_independent_and_follows_weights(spark, small_weights):
    quotas = traffic.growth_allocation(spark, 20000, 2023, 2024)
    a = traffic.weighted_sample(spark, small_weights, quotas, seed=7, partitions=1)
    b = traffic.weighted_sample(spark, small_weights, quotas, seed=7, partitions=5)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    assert len(rows_a) == 20000 and len({r["draw_id"] for r in rows_a}) == 20000
    per_year = {r["year"]: r["quota"] for r in quotas.collect()}
    drawn = a.groupBy("year").count().collect()
    assert {r["year"]: r["count"] for r in drawn} == per_year
    month_weight = {
        (r["year"], r["m"]): r["w"]
        for r in small_weights.groupBy("year", F.month("hour_start").alias("m")).agg(F.sum("weight").alias("w")).collect()
    }
    counts = a.groupBy("year", F.month("drawn_at").alias("m")).count().collect()
    for r in counts:
        assert _within(r["count"], per_year[r["year"]], month_weight[(r["year"], r["m"])])
    zero = small_weights.where(F.col("weight") == 0).count()
    assert zero == 0 or a.join(small_weights.where("weight = 0"), F.date_trunc("hour", "drawn_at") == F.col("hour_start")).count() == 0


def test_build_stores_shape(spark):
    regions = ["A", "B", "C", "D"]
    a = standin.build_stores(spark, 4000, 3, regions, dt.date(2025, 1, 1), partitions=1)
    b = standin.build_stores(spark, 4000, 3, regions, dt.date(2025, 1, 1), partitions=6)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("store_id").distinct().count() == 4000
    for r in a.groupBy("region").count().collect():
        assert _within(r["count"], 4000, 0.25, 0)
    stats = a.agg(
        F.min("store_size_sqm"), F.max("store_size_sqm"), F.min("opening_date"), F.max("opening_date"),
        F.min("latitude"), F.max("latitude"), F.min(F.length("postal_code")), F.max(F.length("postal_code")),
    ).first()
    assert 800 <= stats[0] and stats[1] <= 1499
    assert stats[2] >= dt.date(2015, 1, 4) and stats[3] <= dt.date(2024, 1, 2)
    assert 47 <= stats[4] and stats[5] <= 55
    assert stats[6] == stats[7] == 5


def test_build_products_shape(spark):
    bands = [("Getränke", 0.49, 3.99, 0.07), ("Haushalt", 0.99, 9.99, 0.19)]
    a = standin.build_products(spark, 5000, 11, bands, "Hausmarke", partitions=1)
    b = standin.build_products(spark, 5000, 11, bands, "Hausmarke", partitions=4)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    own = sum(r["brand"] == "Hausmarke" for r in rows)
    active = sum(r["is_active"] for r in rows)
    assert _within(own, 5000, 0.3, 0) and _within(active, 5000, 0.95, 0)
    for r in rows:
        lo, hi, vat = {c: (l, h, v) for c, l, h, v in bands}[r["category"]]
        assert lo <= r["unit_price"] <= hi and r["vat_rate"] == vat
        assert len(r["ean"]) == 13 and r["product_name"]


def test_build_transactions_mixes(spark):
    stores = spark.range(1, 11).select(F.col("id").alias("store_id"))
    products = spark.range(1, 51).select((F.col("id") * 3).alias("product_id"))
    n = 30000
    tx = standin.build_transactions(spark, n, 5, stores, products, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    rows = tx.collect()
    assert len(rows) == n and sorted(r["transaction_id"] for r in rows) == list(range(1, n + 1))
    quotas = {r["year"]: r["quota"] for r in traffic.growth_allocation(spark, n, 2023, 2024).collect()}
    by_year = {}
    for r in rows:
        by_year[r["transaction_datetime"].year] = by_year.get(r["transaction_datetime"].year, 0) + 1
    assert by_year == quotas
    pay = {}
    disc = {}
    qty = set()
    stores_seen = {}
    for r in rows:
        pay[r["payment_method"]] = pay.get(r["payment_method"], 0) + 1
        disc[r["discount_percent"]] = disc.get(r["discount_percent"], 0) + 1
        qty.add(r["quantity"])
        stores_seen[r["store_id"]] = stores_seen.get(r["store_id"], 0) + 1
    for method, p in standin.PAYMENTS:
        assert _within(pay[method], n, p)
    for value, p in standin.DISCOUNTS:
        assert _within(disc[value], n, p)
    assert qty <= set(range(1, 11))
    assert set(stores_seen) == set(range(1, 11))
    for c in stores_seen.values():
        assert _within(c, n, 0.1)
    assert {r["product_id"] for r in rows} <= {3 * i for i in range(1, 51)}


def test_generate_landing_writes_requested_sizes(spark, sf0001, tmp_path):
    out = str(tmp_path / "landing")
    counts = generation.generate_landing_zone(
        spark, out, 12, 60, 3000, 1, dt.date(2024, 1, 1), dt.date(2024, 12, 31),
        ["Nord", "Süd"], [("Getränke", 0.49, 3.99, 0.07)], "Hausmarke", dt.date(2024, 1, 1),
    ).collect()
    assert {r["table_name"]: r["num_rows"] for r in counts} == {"stores": 12, "products": 60, "pos_transactions": 3000}
    tx = spark.read.parquet(f"{out}/pos_transactions.parquet")
    assert tx.where(F.col("received_at") <= F.col("transaction_datetime")).count() == 0


def test_mean_quantity_and_peak_steer_the_draws(spark):
    ids = spark.range(1, 4)
    stores, products = ids.withColumnRenamed("id", "store_id"), ids.withColumnRenamed("id", "product_id")
    days = dt.date(2024, 1, 1), dt.date(2024, 12, 31)

    def drawn(**settings):
        lines = standin.build_transactions(spark, 20_000, 3, stores, products, *days, **settings)
        quiet = F.to_date("transaction_datetime") == dt.date(2024, 10, 3)  # a public holiday
        return lines.agg(F.avg("quantity"), F.count_if(quiet)).first()

    few, many = drawn(mean_quantity=1.5), drawn(mean_quantity=5.0, peak_multiplier=4.0)
    assert few[0] < 2.0 and 4.7 < many[0] < 5.3
    assert many[1] < few[1]
