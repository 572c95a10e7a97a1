"""Analyses and data-quality audits computed from a landing folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import analytics, gold, quality, silver
from ledgerlake.operators.ranges import products_per_store, range_gaps
from ledgerlake.operators.uploads import missing_upload_gaps as find_gaps
from ledgerlake.plans.common import enriched_from_landing, landing
from ledgerlake.session import new_work_dir
from ledgerlake.sources.landing import landing_tables


def sales_weekly_true_iso(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weekly sales by true ISO week-year and week."""
    return analytics.sales_weekly_true_iso(enriched_from_landing(spark, landing_dir))


def top_products_per_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten best-selling products of every month, ranked."""
    return analytics.top_products_per_month(enriched_from_landing(spark, landing_dir))


def region_share_yearly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each region's share of the year's sales."""
    return analytics.region_share_yearly(enriched_from_landing(spark, landing_dir))


def yoy_growth_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Year-on-year sales growth per category."""
    return analytics.yoy_growth_by_category(enriched_from_landing(spark, landing_dir))


def holiday_vs_normal_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Average daily sales on public holidays against other trading days."""
    daily = gold.aggregate_lines(enriched_from_landing(spark, landing_dir), "sales_daily")
    return analytics.holiday_vs_normal_days(daily)


def sales_rollup_year_region_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales by year, region and category with subtotals and a grand total."""
    return analytics.sales_rollup_year_region_category(enriched_from_landing(spark, landing_dir))


def approx_daily_distinct_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct products sold per day."""
    return analytics.approx_daily_distinct_products(enriched_from_landing(spark, landing_dir))


def approx_basket_value_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line value per region."""
    return analytics.approx_basket_value_quantiles(enriched_from_landing(spark, landing_dir))


def landing_schema_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Required landing columns: presence, type and null counts."""
    tables = {
        name: spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")
        for name in ("stores", "products", "pos_transactions")
    }
    return quality.landing_schema_check(tables)


def ean_check_digit_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Product rows whose barcode is not a valid EAN-13."""
    return quality.ean_check_digit_audit(landing(spark, landing_dir, "products"))


def cleaning_loss_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Till lines lost on the way into the enriched table, by reason."""
    stores, products, transactions = landing_tables(spark, landing_dir)
    return quality.cleaning_loss_report(
        transactions, silver.clean_stores(stores), products, silver.clean_products(products)
    )


def missing_upload_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Runs of days on which a store's till lines never arrived."""
    return find_gaps(landing(spark, landing_dir, "pos_transactions"))


def duplicate_lines_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transaction ids landed more than once: re-deliveries against corrections."""
    return quality.duplicate_lines_report(landing(spark, landing_dir, "pos_transactions"))


def late_arrivals_by_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per store: late-arriving lines and the longest delay."""
    return quality.late_arrivals_by_store(landing(spark, landing_dir, "pos_transactions"))


def payment_method_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines, sales and share per year and payment method, spelling variants folded."""
    return analytics.payment_method_mix(enriched_from_landing(spark, landing_dir))


def late_lines_impact_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per sales date, the part of its sales that landed after the next day."""
    return analytics.late_lines_impact_daily(enriched_from_landing(spark, landing_dir))


def store_quality_overview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per region: stores, coordinate validity, repeated ids, openings after first sale."""
    stores, _, transactions = landing_tables(spark, landing_dir)
    return quality.store_quality_overview(stores, silver.clean_stores(stores), transactions)


def sales_per_sqm_yearly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per square metre per store and year, ranked within the region."""
    stores = silver.clean_stores(landing(spark, landing_dir, "stores"))
    return analytics.sales_per_sqm_yearly(enriched_from_landing(spark, landing_dir), stores)


def category_price_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units and sales per category, year and gross-price band."""
    return analytics.category_price_mix(enriched_from_landing(spark, landing_dir))


def product_abc_classes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each year's products in classes A, B and C by their part in sales."""
    return analytics.product_abc_classes(enriched_from_landing(spark, landing_dir))


def price_outlier_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products whose price looks mistyped, and the sales they distort."""
    products = silver.clean_products(landing(spark, landing_dir, "products"))
    return analytics.price_outlier_audit(products, enriched_from_landing(spark, landing_dir))


def restated_sales_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly sales as reported and with each transaction counted once."""
    stores, products, lines = landing_tables(spark, landing_dir)
    latest = quality.latest_per_transaction(
        lines, ["transaction_datetime", "store_id", "product_id", "quantity", "discount_percent"]
    )
    counted = [
        silver.silver_from_landing(stores, products, part)
        .select("year", "month", "total_amount")
        .withColumn("is_current", F.lit(current))
        for part, current in ((lines, False), (latest, True))
    ]
    # A month is reported if it has a line at all; each latest line is one of them.
    return analytics.restated_sales_monthly(counted[0].union(counted[1]))


def weekly_traffic_forecast(spark: SparkSession, landing_dir: str, origin: date | None = None) -> DataFrame:
    """Till lines expected in each region and week of the quarter after ``origin`` (91 days
    before the latest line), beside those that came."""
    path = f"{new_work_dir(spark, 'traffic')}/daily"  # small; the till lines are read once
    analytics.lines_per_day(enriched_from_landing(spark, landing_dir)).write.parquet(path)
    return analytics.weekly_traffic_forecast(spark.read.parquet(path), origin)


def store_range_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For every store, the ten products that sell best in its region but not in the store."""
    path = f"{new_work_dir(spark, 'ranges')}/sold"  # read several times; the till lines only once
    products_per_store(enriched_from_landing(spark, landing_dir)).write.parquet(path)
    return range_gaps(spark.read.parquet(path))
