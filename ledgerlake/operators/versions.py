"""Daily sales as they were known on any past day.

Till lines arrive late, twice, and corrected. Of all lines of a transaction the one received
last counts, from the day it arrived until the day another one replaces it. Each such interval
changes its sales date twice, when it opens and when it closes; adding up the changes in the
order of days gives every version of a date's figures, and nothing is computed per day of the
past.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import cents_to_amount, to_cents
from ledgerlake.operators import silver

# What decides between lines of a transaction, most important first; nulls rank lowest.
RANK = ["received_at", "transaction_datetime", "store_id", "product_id", "quantity", "discount_percent", "payment_method"]


def known_lines(transactions: DataFrame) -> DataFrame:
    """The counting line of each transaction for every span of days.

    Adds ``known_from``, the day it arrived, and ``replaced_on``, the day from which another
    line counts (null: it still does). Lines are first reduced to the last one of each day, so
    a transaction id repeated without end costs one row per day.
    """
    last = transactions.groupBy("transaction_id", F.to_date("received_at").alias("known_from")).agg(
        F.max(F.struct(*RANK)).alias("line")
    )
    following = Window.partitionBy("transaction_id").orderBy("known_from")
    return last.select("transaction_id", "line.*", "known_from", F.lead("known_from").over(following).alias("replaced_on"))


def daily_sales_versions(transactions: DataFrame, stores_clean: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Every version of every date's sales: ``date, known_from, known_until, total_sales,
    num_lines``; ``known_until`` is null for the latest.

    A line without a cleaned store or product counts nowhere, but still replaces earlier ones.
    Receiving an exact copy of a line again changes nothing.
    """
    lines = silver.enrich_transactions(known_lines(transactions), stores_clean, products_clean)
    cents = F.coalesce(to_cents("total_amount"), F.lit(0).cast("bigint"))
    lines = lines.select(F.to_date("transaction_datetime").alias("date"), cents.alias("cents"), "known_from", "replaced_on")
    opened = F.struct(F.col("known_from").alias("day"), F.col("cents"), F.lit(1).alias("n"))
    closed = F.struct(F.col("replaced_on").alias("day"), (-F.col("cents")).alias("cents"), F.lit(-1).alias("n"))
    changes = (
        lines.select("date", F.inline(F.array(opened, closed)))
        .where("day is not null")
        .groupBy("date", "day")
        .agg(F.sum("cents").alias("cents"), F.sum("n").alias("n"))
        .where("cents != 0 or n != 0")
    )
    by_day = Window.partitionBy("date").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "date",
        F.col("day").alias("known_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("known_until"),
        cents_to_amount(F.sum("cents").over(so_far)).alias("total_sales"),
        F.sum("n").over(so_far).alias("num_lines"),
    )


def sales_as_known(versions: DataFrame, day: date) -> DataFrame:
    """``date, total_sales, num_lines`` as a report at the end of ``day`` would have shown them."""
    current = (F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") >= F.lit(day)))
    return versions.where(current).select("date", "total_sales", "num_lines")
