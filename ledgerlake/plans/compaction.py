"""Rewriting the enriched till lines into few files that reports can pick from.

Nightly deliveries and streams leave many small files, and each holds all regions. Here the
lines are cut twice: by date into slices of equal size, and each slice by region. A file then
covers a short time and few regions, so a report on one period and region skips most files by
the ranges that their footers state.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.plans import refresh
from ledgerlake.session import new_work_dir
from ledgerlake.sources import sinks
from ledgerlake.sources.landing import REFRESHED

DATE = "to_date(transaction_datetime)"
FILES_DDL = "file_no int, num_rows bigint, first_date date, last_date date, first_region string, last_region string"


def _part(n: str, parts: int, window: WindowSpec) -> Column:
    """Which of ``parts`` of about equal size a row falls into, by the middle of its ``n`` lines."""
    so_far = F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.floor((so_far - F.col(n) / 2) / total * parts).cast("int")


def file_layout(enriched: DataFrame, most_files: int) -> DataFrame:
    """``day, region, file_no`` (from 0) for every day and region of the enriched lines."""
    slices = isqrt(most_files)
    cells = enriched.groupBy(F.expr(DATE).alias("day"), "region").agg(F.count(F.lit(1)).alias("n"))
    # One row for each day: few enough to be put in order by one task.
    days = cells.groupBy("day").agg(F.sum("n").alias("of_day"))
    days = days.select("day", _part("of_day", slices, Window.orderBy("day")).alias("slice"))
    by_region = Window.partitionBy("slice").orderBy("region", "day")
    parts = most_files // slices
    return cells.join(F.broadcast(days), "day").select(
        "day", "region", (F.col("slice") * parts + _part("n", parts, by_region)).alias("file_no")
    )


def compact_enriched(spark: SparkSession, zones: refresh.Zones, most_files: int = 64) -> DataFrame:
    """Rewrite the enriched table into at most ``most_files`` files; one row for each of them.

    The new files take the place of the old ones when all are finished. Lines of later
    deliveries become part of the refresh, so none of these deliveries can be repeated
    afterwards; let a stream finish its batch first.
    """
    path = refresh.location(zones, "silver_transactions")
    lines = refresh.read_enriched(spark, zones)
    layout = sinks.sink_and_read_back(spark, file_layout(lines, most_files), f"{new_work_dir(spark, 'layout')}/layout.parquet")
    layout = broadcast_if_small(layout.withColumnRenamed("region", "_region"))
    same = (F.expr(DATE) == F.col("day")) & F.col("region").eqNullSafe(F.col("_region"))
    placed = lines.join(layout, same).repartitionById(most_files, "file_no")
    placed = placed.sortWithinPartitions("transaction_datetime").select(*lines.columns)
    marker = sinks.read_marker(spark, path)
    written = sinks.write_parquet(placed, path, level=refresh.REFRESH_LEVEL, subfolder=REFRESHED)
    if marker:
        metrics = {k: v for k, v in marker.items() if k not in ("fingerprint", "num_rows")}
        sinks.write_marker(spark, path, marker["fingerprint"], written.num_rows, metrics)
    return files_of(refresh.read_enriched(spark, zones))


def files_of(enriched: DataFrame) -> DataFrame:
    """Lines, dates and regions of every file of the enriched table, numbered by date."""
    # By region first: the smallest text of a group is found by sorting its rows, here few.
    parts = enriched.groupBy(F.input_file_name().alias("file"), "region").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.expr(DATE)).alias("first"), F.max(F.expr(DATE)).alias("last")
    )
    files = parts.groupBy("file").agg(
        F.sum("n").alias("num_rows"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.min("region").alias("first_region"),
        F.max("region").alias("last_region"),
    )
    number = F.row_number().over(Window.orderBy("first_date", "first_region", "file"))
    return files.withColumn("file_no", number).drop("file").select("file_no", *files.columns[1:])


def compact_enriched_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the enriched table from the landing tables, then compact it."""
    zones = refresh.Zones(new_work_dir(spark, "compaction"))
    refresh.full_refresh(spark, landing_dir, zones.root, gold_tables=[])
    return compact_enriched(spark, zones)
