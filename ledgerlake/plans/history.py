"""Reports on the past that are answered from small tables, as plans of (session, landing
folder). Each run writes its table below the shared work folder and answers from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import silver, summaries, versions
from ledgerlake.plans.common import enriched_from_landing
from ledgerlake.session import new_work_dir
from ledgerlake.sources import sinks
from ledgerlake.sources.landing import landing_tables, table_path


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return sinks.sink_and_read_back(spark, df, table_path(new_work_dir(spark, "history"), name))


def daily_sales_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of each day's sales, as late lines and corrections arrived."""
    stores, products, lines = landing_tables(spark, landing_dir)
    found = versions.daily_sales_versions(lines, silver.clean_stores(stores), silver.clean_products(products))
    return _written(spark, found, "sales_versions")


def date_range_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Year-to-date figures for every month, from daily summaries."""
    days = _written(spark, summaries.daily_summaries(enriched_from_landing(spark, landing_dir)), "daily_summaries")
    return summaries.date_range_report(days, summaries.to_date_ranges(days))


def date_range_best_sellers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Best-selling products of the year to date for every month, from daily lists."""
    days = _written(spark, summaries.daily_best_sellers(enriched_from_landing(spark, landing_dir)), "daily_best_sellers")
    return summaries.date_range_best_sellers(days, summaries.to_date_ranges(days))
