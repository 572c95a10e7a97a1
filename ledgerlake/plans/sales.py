"""Cleaned and aggregated tables computed from a landing folder.

Each function takes a session and the landing folder and returns the table as a
lazy DataFrame; the refresh jobs in ``ledgerlake.plans.refresh`` write the same
tables to the zones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import gold, silver
from ledgerlake.plans.common import enriched_from_landing, landing


def silver_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned store master: one row per store, coordinate flag and quality score."""
    return silver.clean_stores(landing(spark, landing_dir, "stores"))


def silver_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned product master: one active, positively priced row per product."""
    return silver.clean_products(landing(spark, landing_dir, "products"))


def silver_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Enriched till lines (E): store and product attributes, amounts, calendar parts."""
    return enriched_from_landing(spark, landing_dir)


def _gold_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def plan(spark: SparkSession, landing_dir: str) -> DataFrame:
        return gold.aggregate_lines(enriched_from_landing(spark, landing_dir), name)

    plan.__name__ = name
    plan.__qualname__ = name
    plan.__doc__ = f"The aggregate table {name}, computed from the landing tables."
    return plan


sales_yearly = _gold_plan("sales_yearly")
sales_monthly = _gold_plan("sales_monthly")
sales_weekly = _gold_plan("sales_weekly")
sales_daily = _gold_plan("sales_daily")
sales_by_region = _gold_plan("sales_by_region")
top_categories = _gold_plan("top_categories")
hourly_sales = _gold_plan("hourly_sales")
discount_analysis = _gold_plan("discount_analysis")
sales_yearly_by_region = _gold_plan("sales_yearly_by_region")
sales_yearly_by_category = _gold_plan("sales_yearly_by_category")
sales_yearly_top_products = _gold_plan("sales_yearly_top_products")
sales_monthly_by_region = _gold_plan("sales_monthly_by_region")
sales_monthly_by_category = _gold_plan("sales_monthly_by_category")
sales_monthly_top_products = _gold_plan("sales_monthly_top_products")
sales_weekly_by_region = _gold_plan("sales_weekly_by_region")
sales_weekly_by_category = _gold_plan("sales_weekly_by_category")
sales_weekly_top_products = _gold_plan("sales_weekly_top_products")
sales_daily_by_region = _gold_plan("sales_daily_by_region")
sales_daily_by_category = _gold_plan("sales_daily_by_category")
sales_daily_top_products = _gold_plan("sales_daily_top_products")
