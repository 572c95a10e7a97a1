"""Gaps in the range of a store: what sells best around it but not in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import cents_to_amount, to_cents


def products_per_store(lines: DataFrame, days: int = 365) -> DataFrame:
    """What each store sold of each product in the last ``days`` days of the enriched
    ``lines``: ``region, store_id, product_id, cents``."""
    latest = lines.agg(F.to_date(F.max("transaction_datetime"))).first()[0]
    if latest is not None:
        lines = lines.where(F.col("transaction_datetime") >= F.date_sub(F.lit(latest), days - 1).cast("timestamp_ntz"))
    return lines.groupBy("region", "store_id", "product_id").agg(F.sum(to_cents("total_amount")).alias("cents"))


def range_gaps(sold: DataFrame, products: int = 10) -> DataFrame:
    """For every store the ``products`` with the highest sales in its region that it did not
    sell itself, from the result of ``products_per_store``.

    A store adds nothing to the sales of a product it lacks, so one ranking per region serves
    all its stores. A store that sold the places 1, 2 and 4 lacks 3, 5, 6 and so on: the n-th
    missing place is n plus the number of sold places that come before it. So no store is
    compared with the whole range of its region.
    """
    ranked = (
        sold.groupBy("region", "product_id")
        .agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"), F.count(F.lit(1)).alias("num_neighbours"))
        .withColumn("place", F.row_number().over(Window.partitionBy("region").orderBy(F.desc("cents"), "product_id")))
    )
    own = sold.alias("s").join(
        ranked.alias("r"), F.col("s.region").eqNullSafe(F.col("r.region")) & (F.col("s.product_id") == F.col("r.product_id"))
    )
    in_store = Window.partitionBy("store_id").orderBy("place")
    # Of each sold place: how many places before it the store lacks.
    lacking = own.select("s.region", "store_id", "place").withColumn("lacking", F.col("place") - F.row_number().over(in_store))
    before = lacking.groupBy("region", "store_id").agg(
        *(F.count_if(F.col("lacking") < n).alias(f"before_{n}") for n in range(1, products + 1))
    )
    gaps = before.select(
        "region",
        "store_id",
        F.posexplode(F.array(*(F.col(f"before_{n}") + n for n in range(1, products + 1)))).alias("n", "place"),
    )
    return (
        gaps.alias("g")
        .join(ranked.alias("r"), F.col("g.region").eqNullSafe(F.col("r.region")) & (F.col("g.place") == F.col("r.place")))
        .select(
            "store_id",
            (F.col("n") + 1).cast("int").alias("gap_rank"),
            "product_id",
            cents_to_amount("cents").alias("neighbour_sales"),
            "num_neighbours",
        )
    )
