"""Daily summaries that add up to figures for any range of dates.

Sums of days can be added, numbers of different stores or products and medians cannot. So each
day keeps what can be merged: its ids as bitmaps, its line values as a quantile sketch, and its
best-selling products as a short list. Ranges are answered from these rows alone, however many
till lines a day had.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import cents_to_amount, sum_cents, to_cents

# Accuracy of the sketches of line values: merged ranks are off by well below 1 %.
SKETCH_SIZE = 1000
COUNTED = {"num_stores": "store_id", "num_products": "product_id"}


def _date() -> Column:
    return F.to_date("transaction_datetime").alias("date")


def daily_summaries(enriched: DataFrame) -> DataFrame:
    """One row per date: ``cents``, ``num_lines``, ``num_amounts``, ``amounts`` (sketch of the
    lines' cents) and ``ids``, bitmaps of the stores and products, each for a block of ids."""
    totals = enriched.groupBy(_date()).agg(
        sum_cents("total_amount").alias("cents"),
        F.count(F.lit(1)).alias("num_lines"),
        F.count("total_amount").alias("num_amounts"),
        F.kll_sketch_agg_bigint(to_cents("total_amount"), SKETCH_SIZE).alias("amounts"),
    )
    each = [F.struct(F.lit(name).alias("counted"), F.col(column).alias("id")) for name, column in COUNTED.items()]
    ids = (
        enriched.select(_date(), F.inline(F.array(*each)))
        .groupBy("date", "counted", F.bitmap_bucket_number("id").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"))
        .groupBy("date")
        .agg(F.collect_list(F.struct("counted", "block", "bits")).alias("ids"))
    )
    return totals.join(ids, "date")


def daily_best_sellers(enriched: DataFrame, share: float = 0.002) -> DataFrame:
    """One row per date: ``units`` of all products, and ``best``, the products with most units.

    The lists are as long as ``4 / share``. A product that is not on one sold less than a
    quarter of ``share`` of that day's units, so the same holds for what the lists of a range
    miss of any product. Missing and negative quantities are 0.
    """
    length = ceil(4 / share)
    units = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    sold = enriched.groupBy(_date(), "product_id").agg(F.sum(units).alias("units"))
    total = sold.groupBy("date").agg(F.sum("units").alias("units"))
    place = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("units"), "product_id"))
    best = (
        sold.withColumn("place", place)
        .where((F.col("place") <= length) & (F.col("units") > 0))
        .groupBy("date")
        .agg(F.collect_list(F.struct("product_id", "units")).alias("best"))
    )
    return total.join(best, "date", "left")


def to_date_ranges(days: DataFrame) -> DataFrame:
    """For every month with a ``date`` in ``days``: from 1 January to the end of the month."""
    return days.select(F.trunc("date", "year").alias("first_date"), F.last_day("date").alias("last_date")).distinct()


def _days_of(ranges: DataFrame, days: DataFrame) -> DataFrame:
    """Each different range with each row of ``days`` in it, joined by date."""
    low, high = days.agg(F.min("date"), F.max("date")).first()
    first, last = F.greatest("first_date", F.lit(low)), F.least("last_date", F.lit(high))
    dates = ranges.select("first_date", "last_date").distinct().where(first <= last)
    return dates.select("first_date", "last_date", F.explode(F.sequence(first, last)).alias("date")).join(days, "date")


def date_range_report(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Sales, lines, different stores and products, and the median line value of each range.

    ``days`` are ``daily_summaries``; ``ranges`` has ``first_date`` and ``last_date``, both
    included. Ranges may overlap; those without a line are missing. All figures are exact but
    the median, which is a line value whose rank is within 1 % of the middle.
    """
    span = ["first_date", "last_date"]
    days = _days_of(ranges, days)
    totals = days.groupBy(*span).agg(
        cents_to_amount(F.sum("cents")).alias("total_sales"),
        F.sum("num_lines").alias("num_lines"),
        F.sum("num_amounts").alias("num_amounts"),
        F.kll_merge_agg_bigint(F.when(F.col("num_amounts") > 0, F.col("amounts")), SKETCH_SIZE).alias("amounts"),
    )
    blocks = days.select(*span, F.inline("ids")).groupBy(*span, "counted", "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    n = F.bitmap_count("bits")
    counts = blocks.groupBy(*span).agg(*(F.sum(F.when(F.col("counted") == name, n)).alias(name) for name in COUNTED))
    median = F.when(F.col("num_amounts") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)))
    return totals.join(counts, span).select(
        *span, "total_sales", "num_lines", *COUNTED, cents_to_amount(median).alias("median_line_value")
    )


def date_range_best_sellers(days: DataFrame, ranges: DataFrame, share: float = 0.002) -> DataFrame:
    """Products that make up about ``share`` of a range's units or more.

    ``days`` are ``daily_best_sellers`` for the same ``share``. Every product with that share is
    listed and none with less than half of it. ``estimated_units`` is at most a quarter of the
    share below the product's units, and never above; ``range_units`` is exact.
    """
    span = ["first_date", "last_date"]
    days = _days_of(ranges, days)
    total = days.groupBy(*span).agg(F.sum("units").alias("range_units"))
    products = days.select(*span, F.inline("best").alias("product_id", "sold"))
    found = products.groupBy(*span, "product_id").agg(F.sum("sold").alias("estimated_units"))
    return (
        found.join(total, span)
        .where(F.col("estimated_units") >= F.col("range_units") * (0.75 * share))
        .select(*span, "product_id", "estimated_units", "range_units")
    )
