"""Structured Streaming jobs over landing folders that receive new files.

* ``start_incremental_silver``: enriches newly landed till lines and adds them to the
  enriched table, also one that a refresh wrote. Each micro-batch is a delivery of its
  own, named by the checkpoint and the batch, so a replayed batch replaces itself.
* ``start_daily_sales``: keeps daily sales current, however late a line arrives.
  The streaming state holds one row per (date, category), a size set by the
  calendar and the category list rather than by the number of lines, so no
  watermark has to drop late lines. Each trigger rewrites the daily table from
  that state, which makes the output idempotent.
* ``start_feed_ingest``: parses till export lines as their files land, appending
  parsed and quarantined lines. Each micro-batch writes into a folder named by its
  batch id with overwrite, so a replayed batch replaces its own output.

All three read with the file source, which records processed files in the
checkpoint, so a file is never processed twice, also after a restart.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.functions.calendar import wall_clock
from ledgerlake.functions.money import cents_to_amount, mean_from_cents, sum_cents
from ledgerlake.operators import silver
from ledgerlake.sources import sinks, till_feed
from ledgerlake.sources.landing import DELIVERY

DAILY_COLUMNS = [
    "year",
    "month",
    "date",
    "total_sales",
    "num_transactions",
    "avg_transaction_value",
    "num_categories",
]


def _stream(spark: SparkSession, folder: str, ddl: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.struct(ddl))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_incremental_silver(
    spark: SparkSession,
    transactions_dir: str,
    stores_clean: DataFrame,
    products_clean: DataFrame,
    out_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    received_after: datetime | None = None,
) -> StreamingQuery:
    """Append enriched lines for every till-line file landing in ``transactions_dir``.

    To go on after a refresh, ``received_after`` is when its last line arrived
    (``refresh.received_until``); lines that arrived by then are passed over. The cleaned
    masters are static during the run and joined per micro-batch (broadcast when within
    the bound). Read the table with ``read_deliveries``."""
    lines = _stream(spark, transactions_dir, schemas.TRANSACTIONS_DDL, max_files_per_trigger)
    if received_after is not None:
        lines = lines.where(F.col("received_at") > wall_clock(received_after))
    enriched = silver.enrich_transactions(lines, stores_clean, products_clean)
    stream = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{DELIVERY}=stream-{stream}-{batch_id}")

    writer = enriched.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(deliver)
    return _trigger(writer, available_now, interval).start()


def daily_from_state(state: DataFrame) -> DataFrame:
    """The daily sales table from (date, category) partial sums."""
    daily = state.groupBy("date").agg(
        F.sum("cents").alias("_cents"),
        F.sum("n_lines").alias("num_transactions"),
        F.sum("n_amounts").alias("_n_amounts"),
        F.count(F.lit(1)).alias("num_categories"),
    )
    return daily.select(
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        "date",
        cents_to_amount("_cents").alias("total_sales"),
        "num_transactions",
        mean_from_cents("_cents", "_n_amounts").alias("avg_transaction_value"),
        "num_categories",
    )


def start_daily_sales(
    spark: SparkSession,
    transactions_dir: str,
    stores_clean: DataFrame,
    products_clean: DataFrame,
    out_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the daily sales table from the till-line stream."""
    lines = _stream(spark, transactions_dir, schemas.TRANSACTIONS_DDL, max_files_per_trigger)
    enriched = silver.enrich_transactions(lines, stores_clean, products_clean)
    state = enriched.groupBy(F.to_date("transaction_datetime").alias("date"), "category").agg(
        sum_cents("total_amount").alias("cents"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("total_amount").alias("n_amounts"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Not coalesce: one task would add up every part of the state.
        sinks.write_parquet(daily_from_state(batch).repartition(1), out_path)

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def start_feed_ingest(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse till export lines as their files land in ``feed_dir``; parsed lines go
    to ``out_dir/pos_feed_parsed`` and rejected ones to ``out_dir/pos_feed_quarantine``."""
    feed = _stream(spark, feed_dir, schemas.FEED_LINES_DDL, max_files_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        classified = till_feed.classify(batch).persist()
        try:
            till_feed.parsed_lines(classified).write.mode("overwrite").parquet(
                f"{out_dir}/pos_feed_parsed/batch={batch_id}"
            )
            till_feed.quarantined_lines(classified).write.mode("overwrite").parquet(
                f"{out_dir}/pos_feed_quarantine/batch={batch_id}"
            )
        finally:
            classified.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest)
    return _trigger(writer, available_now, interval).start()


def read_feed_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Parsed or quarantined lines written by the feed stream, without the batch id."""
    columns = till_feed.PARSED_COLUMNS if table == "pos_feed_parsed" else till_feed.QUARANTINE_COLUMNS
    return spark.read.parquet(f"{out_dir}/{table}").select(*columns)
