"""Finding till uploads that never arrived.

A store without a line on some days may just be slow, or closed like all others. What tells is
how much the rest of the chain sold on those days: season, weekday, holidays and growth are the
same for all. If the silent days hold a part ``f`` of what the others sold in the store's time,
each of the store's lines had a chance of ``1 - f`` to miss them, and all ``n`` of them together
one of ``(1 - f) ** n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Expected false alarms for each store over its whole history.
FALSE_ALARMS = 0.001


def missing_upload_gaps(transactions: DataFrame, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Runs of days on which a store's till lines are missing: ``store_id, first_date,
    last_date, other_lines`` (of all other stores on these days) and ``expected_lines``.

    A run lies between two days with lines of the store, and is reported if chance leaves
    ``false_alarms`` such runs per store at most. Lines without a store are left out; repeated
    lines count.
    """
    days = (
        transactions.where("store_id is not null")
        .groupBy("store_id", F.to_date("transaction_datetime").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per date: few enough for one task to add them up in order.
    in_order = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chain = days.groupBy("date").agg(F.sum("n").alias("all")).withColumn("until", F.sum("all").over(in_order))
    store = Window.partitionBy("store_id")
    by_date = store.orderBy("date")
    found = (
        days.join(F.broadcast(chain), "date")
        .withColumns(
            {
                "next": F.lead("date").over(by_date),
                "other_lines": F.lead(F.col("until") - F.col("all")).over(by_date) - F.col("until"),
                "own": F.sum("n").over(store),
                "ends": F.min_by("n", "date").over(store) + F.max_by("n", "date").over(store),
                "others": F.max("until").over(store) - F.min(F.col("until") - F.col("all")).over(store) - F.sum("n").over(store),
            }
        )
        .where(F.datediff("next", "date") > 1)
    )
    rest = F.col("others") - F.col("other_lines")
    # The first and the last day set the store's time, so their lines prove nothing.
    certainty = (F.col("own") - F.col("ends")) * F.ln(F.try_divide(F.col("others").cast("double"), rest))
    # A run can begin after any line, so the chance of one grows with the number of lines.
    found = found.where((F.col("other_lines") > 0) & (certainty > F.ln(F.col("own") / F.lit(false_alarms))))
    return found.select(
        "store_id",
        F.date_add("date", 1).alias("first_date"),
        F.date_sub("next", 1).alias("last_date"),
        "other_lines",
        (F.col("own") * F.col("other_lines") / rest).alias("expected_lines"),
    )
