"""Approximate measures against exact brute force, the landing schema check
and the traffic forecast."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import analytics, quality
from ledgerlake.plans import analyses
from ledgerlake.plans.common import enriched_from_landing
from ledgerlake.schemas import REQUIRED_COLUMNS

from .conftest import duck_for


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


def test_landing_schema_check_reports_every_required_column(spark, sf001):
    rows = analyses.landing_schema_check(spark, sf001).collect()
    assert len(rows) == sum(len(v) for v in REQUIRED_COLUMNS.values())
    assert all(r["present"] and r["type_ok"] for r in rows)
    tx_nulls = {r["column_name"]: r["null_count"] for r in rows if r["table_name"] == "pos_transactions"}
    assert tx_nulls["transaction_id"] == 0
    assert tx_nulls["store_id"] > 0


def test_landing_schema_check_flags_missing_and_mistyped(spark, sf001):
    tables = {
        n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("stores", "products", "pos_transactions")
    }
    tables["stores"] = tables["stores"].drop("city")
    tables["products"] = tables["products"].withColumn("unit_price", F.col("unit_price").cast("string"))
    rows = {(r["table_name"], r["column_name"]): r for r in quality.landing_schema_check(tables).collect()}
    city = rows[("stores", "city")]
    assert not city["present"] and city["found_type"] is None and city["null_count"] is None
    assert not city["type_ok"]
    price = rows[("products", "unit_price")]
    assert price["present"] and price["found_type"] == "STRING" and not price["type_ok"]
    with pytest.raises(quality.LandingSchemaError):
        quality.require_landing_schema(tables)


def test_merge_latest_is_idempotent_and_order_free(spark, sf001):
    from ledgerlake.sources.landing import read_landing

    tx = read_landing(spark, sf001, "pos_transactions")
    early = tx.where("received_at < '2023-01-01'")
    late = tx.where("received_at >= '2023-01-01'")
    empty = tx.limit(0)
    once = quality.merge_latest(quality.merge_latest(empty, early), late)
    twice = quality.merge_latest(once, late)
    whole = quality.latest_per_transaction(tx)
    assert sorted(once.collect()) == sorted(whole.collect()) == sorted(twice.collect())


def test_traffic_forecast_beats_last_year_and_knows_no_later_lines(spark, sf001):
    daily = analytics.lines_per_day(enriched_from_landing(spark, sf001)).cache()
    rows = analytics.weekly_traffic_forecast(daily).collect()
    counts = {(r["region"], r["date"]): r["lines"] for r in daily.collect()}
    last = max(d for _, d in counts)
    origin = last - timedelta(days=91)
    regions = {r for r, d in counts if d <= origin}
    assert len(rows) == 13 * len(regions) and {r["region"] for r in rows} == regions

    def week(region, start):
        return sum(counts.get((region, start + timedelta(days=i)), 0) for i in range(7))

    assert all(r["actual_lines"] == week(r["region"], r["week_start"]) for r in rows)
    error = sum(abs(r["forecast_lines"] - r["actual_lines"]) for r in rows)
    last_year = sum(abs(week(r["region"], r["week_start"] - timedelta(days=364)) - r["actual_lines"]) for r in rows)
    assert error < last_year
    early = analytics.weekly_traffic_forecast(daily.where(F.col("date") <= F.lit(origin + timedelta(days=9))), origin).collect()
    key = {(r["region"], r["week_start"]): r["forecast_lines"] for r in rows}
    assert all(key[r["region"], r["week_start"]] == pytest.approx(r["forecast_lines"]) for r in early)
    assert {r["actual_lines"] is None for r in early if r["week_start"] > origin + timedelta(days=7)} == {True}
    assert analytics.weekly_traffic_forecast(daily.limit(0)).count() == 0
