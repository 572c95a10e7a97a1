"""The single cleaning and enrichment steps, each as its own plan.

The cleaned tables chain these steps; exposing each one lets a data team inspect
what a single rule does to the landing data (which rows a filter drops, what a flag
says) without running the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import calendar as cal
from ledgerlake.operators import drilldown as dd
from ledgerlake.operators import silver
from ledgerlake.operators.joins import join_dimension
from ledgerlake.plans import jobs, reports
from ledgerlake.plans.common import enriched_from_landing, landing


def dedup_by_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The store master with one row per store_id (the first-sorting row kept)."""
    return silver.dedup_by_key(landing(spark, landing_dir, "stores"), "store_id")


def store_coordinate_flag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed store row with its coordinate-box flag; nothing dropped."""
    return silver.flag_coordinates(landing(spark, landing_dir, "stores"))


def store_quality_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed store row with its coordinate flag and quality score."""
    return silver.score_quality(silver.flag_coordinates(landing(spark, landing_dir, "stores")))


def product_active_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed product rows that are active (false and null drop)."""
    return landing(spark, landing_dir, "products").where(F.col("is_active"))


def product_ean_flag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed product row with its 13-byte EAN flag."""
    return silver.flag_ean(landing(spark, landing_dir, "products"))


def product_price_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed product rows with a positive price (zero, negative and null drop)."""
    return landing(spark, landing_dir, "products").where(F.col("unit_price") > 0)


def product_gross_price(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed product row with its gross price in cents."""
    return silver.add_gross_price(landing(spark, landing_dir, "products"))


def line_amounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per enriched line: quantity, gross price, discount and the three amounts."""
    return enriched_from_landing(spark, landing_dir).select(
        "transaction_id",
        "quantity",
        "price_incl_vat",
        "discount_percent",
        "subtotal",
        "discount_amount",
        "total_amount",
    )


def calendar_parts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed till line with year, month, ISO weekday and hour."""
    return silver.add_calendar_parts(landing(spark, landing_dir, "pos_transactions"))


def discount_bucket(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed till line with its discount band."""
    tx = landing(spark, landing_dir, "pos_transactions")
    return tx.withColumn("discount_bucket", cal.discount_bucket("discount_percent"))


def join_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Till lines with a cleaned store, with its region and city."""
    stores = landing(spark, landing_dir, "stores")
    clean = silver.clean_stores(stores).select(*silver.STORE_ATTRIBUTES)
    tx = landing(spark, landing_dir, "pos_transactions")
    joined = join_dimension(tx, clean, "store_id", stores.count())
    return joined.select(*tx.columns, "region", "city")


def join_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Till lines with a cleaned product, with its category and prices."""
    products = landing(spark, landing_dir, "products")
    clean = silver.clean_products(products).select(*silver.PRODUCT_ATTRIBUTES)
    tx = landing(spark, landing_dir, "pos_transactions")
    joined = join_dimension(tx, clean, "product_id", products.count())
    return joined.select(*tx.columns, "category", "unit_price", "price_incl_vat")


def period_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The daily table filtered by the dashboard's period rule for a week selection
    (latest year, its latest week, matched as a true ISO week on the date)."""
    daily = reports.small_table(spark, landing_dir, "sales_daily")
    year, week = reports.latest_period(daily, "week")
    return dd.apply_period(daily, dd.Period("week", year, None, week))


def stage_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row counts and sales summaries of every table a full refresh writes."""
    return jobs.full_refresh(spark, landing_dir)


def csv_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed till lines parsed from the landed CSV export lines."""
    return jobs.csv_ingest_transactions(spark, landing_dir)
