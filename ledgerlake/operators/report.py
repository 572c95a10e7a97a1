"""Summary report figures, each a small DataFrame over an aggregate table or E.

Totals re-summed from aggregate tables go through cents, so they stay exact. Shares
of a total use a scalar subquery for the total instead of joining every row to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import hour_slot_label
from ledgerlake.functions.money import cents_to_amount, exact_sum, sum_cents

TOP_REGIONS = 5
TOP_CATEGORIES = 5
PEAK_HOURS = 5


def overall(sales_by_region: DataFrame) -> DataFrame:
    """One row: total sales, lines, mean line value, regions and selling stores."""
    totals = sales_by_region.agg(
        sum_cents("total_sales").alias("_cents"),
        F.coalesce(F.sum("num_transactions"), F.lit(0).cast("bigint")).alias("total_transactions"),
        F.count(F.lit(1)).alias("num_regions"),
        F.coalesce(F.sum("num_stores"), F.lit(0).cast("bigint")).alias("num_stores"),
    )
    return totals.select(
        cents_to_amount("_cents").alias("total_sales"),
        "total_transactions",
        F.try_divide(cents_to_amount("_cents"), F.col("total_transactions").cast("double")).alias(
            "avg_transaction"
        ),
        "num_regions",
        "num_stores",
    )


def share_of_total(df: DataFrame, value: str = "total_sales") -> Column:
    """100 * value / (sum of value over all of ``df``); null when that sum is 0."""
    total = df.select(exact_sum(value)).scalar()
    return F.try_divide(F.col(value) * 100, F.when(total != 0, total))


def top_regions(sales_by_region: DataFrame, n: int = TOP_REGIONS) -> DataFrame:
    """The ``n`` regions with the largest sales and their share of all sales."""
    return (
        sales_by_region.select("region", "total_sales", share_of_total(sales_by_region).alias("pct"))
        .orderBy(F.col("total_sales").desc(), F.col("region").asc_nulls_first())
        .limit(n)
    )


def top_categories(top_categories_table: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` best-selling categories of the category table."""
    return (
        top_categories_table.select("category", "total_sales")
        .orderBy(F.col("total_sales").desc(), F.col("category").asc_nulls_first())
        .limit(n)
    )


def best_day(sales_daily: DataFrame) -> DataFrame:
    """The day with the highest total sales (earliest on a tie)."""
    return sales_daily.select("date", "total_sales").orderBy(F.col("total_sales").desc(), "date").limit(1)


def worst_day(sales_daily: DataFrame) -> DataFrame:
    """The day with the lowest total sales among days with rows (earliest on a tie)."""
    return sales_daily.select("date", "total_sales").orderBy(F.col("total_sales").asc(), "date").limit(1)


def avg_daily(sales_daily: DataFrame) -> DataFrame:
    """Mean daily sales over the days that have rows; null for an empty table."""
    return sales_daily.agg(
        F.try_divide(
            cents_to_amount(F.sum(F.rint(F.col("total_sales") * 100).cast("bigint"))),
            F.count(F.lit(1)).cast("double"),
        ).alias("avg_daily")
    )


def peak_hours(enriched: DataFrame, n: int = PEAK_HOURS) -> DataFrame:
    """The ``n`` hours of the day with the largest sales, labelled 'HH:00-HH:00'."""
    by_hour = enriched.groupBy("hour").agg(exact_sum("total_amount").alias("sales"))
    return (
        by_hour.orderBy(F.col("sales").desc(), F.col("hour").asc_nulls_first())
        .limit(n)
        .select("hour", "sales", hour_slot_label("hour").alias("label"))
    )


def discounts(enriched: DataFrame) -> DataFrame:
    """Mean discount rate, total discount given and share of discounted lines."""
    return enriched.agg(
        F.avg("discount_percent").alias("avg_discount"),
        F.sum("discount_amount").alias("total_discount"),
        F.try_divide(
            F.count_if(F.col("discount_percent") > 0).cast("double") * 100,
            F.count(F.lit(1)).cast("double"),
        ).alias("pct_with_discount"),
    )
