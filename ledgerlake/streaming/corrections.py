"""Live daily sales in which every transaction counts once.

A till line can be sent again, or corrected weeks later, with another date, store or product.
The stream keeps the lines that counted after each batch. When another line takes the place of
one of them, the old one is taken out of the day it counted in and the new one added, so a day's
figures follow from its earlier figures and the batch's changes alone.

Every micro-batch writes its transactions' latest lines and the complete daily table to folders
named by its number, and reads only folders of batches before it. A batch that is repeated after
a restart therefore starts from the same lines and the same table, and replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.functions.money import cents_to_amount, mean_from_cents, to_cents
from ledgerlake.operators import silver
from ledgerlake.operators.versions import RANK
from ledgerlake.sources import sinks, storage
from ledgerlake.streaming.jobs import _stream, _trigger

_TYPES = {f.name: f.dataType.simpleString() for f in schemas.struct(schemas.TRANSACTIONS_DDL)}
LINES_DDL = ", ".join(f"{c} {_TYPES[c]}" for c in ("transaction_id", *RANK))
DAILY_DDL = "date date, cents bigint, n_lines bigint, n_amounts bigint"
# After so many batches their lines are merged, so that a batch never reads more folders than this.
MERGE_EVERY = 32


def _latest(lines: DataFrame) -> DataFrame:
    """The counting line of each transaction; nulls rank lowest."""
    return lines.groupBy("transaction_id").agg(F.max(F.struct(*RANK)).alias("line")).select("transaction_id", "line.*")


def _added_up(days: DataFrame) -> DataFrame:
    return days.groupBy("date").agg(*(F.sum(c).alias(c) for c in ("cents", "n_lines", "n_amounts")))


def _changes_by_day(changes: DataFrame, stores_clean: DataFrame, products_clean: DataFrame) -> DataFrame:
    lines = silver.enrich_transactions(changes, stores_clean, products_clean)
    return lines.groupBy(F.to_date("transaction_datetime").alias("date")).agg(
        F.coalesce(F.sum(to_cents("total_amount") * F.col("sign")), F.lit(0)).alias("cents"),
        F.sum(F.col("sign").cast("bigint")).alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("total_amount").isNotNull(), F.col("sign"))), F.lit(0)).alias("n_amounts"),
    )


def _versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folder of each batch."""
    return {int(path.rpartition("=")[2]): path for path in storage.matching(spark, f"{folder}/batch=*")}


def _earlier_lines(spark: SparkSession, out_path: str, batch_id: int) -> DataFrame | None:
    """Lines of all batches before this one, among them each transaction's counting line."""
    merged = {n: path for n, path in _versions(spark, f"{out_path}/merged").items() if n < batch_id}
    since = max(merged, default=0)
    paths = [path for n, path in _versions(spark, f"{out_path}/lines").items() if since <= n < batch_id]
    paths += [merged[since]] if merged else []
    return spark.read.schema(LINES_DDL).parquet(*paths) if paths else None


def _taken_back(latest: DataFrame, earlier: DataFrame) -> DataFrame:
    """For each transaction of a batch that is known already, the line that does not count: the
    earlier one if it is replaced, else the batch's own."""
    new = latest.select(F.col("transaction_id").alias("_id"), F.struct(*RANK).alias("new"))
    both = earlier.join(new, F.col("transaction_id").eqNullSafe(F.col("_id")))
    pairs = both.groupBy("transaction_id").agg(F.max(F.struct(*RANK)).alias("old"), F.max("new").alias("new"))
    return pairs.select("transaction_id", F.least("old", "new").alias("line")).select("transaction_id", "line.*")


def start_corrected_daily_sales(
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
    """Keep daily sales below ``out_path``, each transaction counted by its latest line.

    The latest line is the one with the largest ``received_at``; of several, the one whose other
    columns are largest, nulls lowest. If it has no cleaned store or product, the transaction
    counts nowhere. Read the result with ``corrected_daily_sales``. Folders of batches before
    the last but one in ``merged/`` are not read again and can be removed.
    """
    lines = _stream(spark, transactions_dir, schemas.TRANSACTIONS_DDL, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier_lines(spark, out_path, batch_id)
        if earlier is not None and batch_id % MERGE_EVERY == 0:
            sinks.write_parquet(_latest(earlier), f"{out_path}/merged/batch={batch_id}", level=None)
            earlier = spark.read.schema(LINES_DDL).parquet(f"{out_path}/merged/batch={batch_id}")
        path = f"{out_path}/lines/batch={batch_id}"
        sinks.write_parquet(_latest(batch), path, level=None)
        latest = spark.read.schema(LINES_DDL).parquet(path)
        changes = latest.withColumn("sign", F.lit(1))
        if earlier is not None:
            changes = changes.unionByName(_taken_back(latest, earlier).withColumn("sign", F.lit(-1)))
        days = _changes_by_day(changes, stores_clean, products_clean)
        before = {n: path for n, path in _versions(spark, out_path).items() if n < batch_id}
        if before:
            days = days.unionByName(spark.read.schema(DAILY_DDL).parquet(before[max(before)]))
        sinks.write_parquet(_added_up(days).repartition(1), f"{out_path}/batch={batch_id}")

    writer = lines.select("transaction_id", *RANK).writeStream.option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.foreachBatch(publish), available_now, interval).start()


def corrected_daily_sales(spark: SparkSession, out_path: str) -> DataFrame:
    """``date, total_sales, num_transactions, avg_transaction_value`` as of the last batch."""
    versions = _versions(spark, out_path)
    days = spark.read.schema(DAILY_DDL).parquet(versions[max(versions)]) if versions else spark.createDataFrame([], DAILY_DDL)
    return days.where("n_lines > 0").select(
        "date",
        cents_to_amount("cents").alias("total_sales"),
        F.col("n_lines").alias("num_transactions"),
        mean_from_cents("cents", "n_amounts").alias("avg_transaction_value"),
    )
