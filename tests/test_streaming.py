"""Streaming jobs: files landing in two waves with a restart in between give the
batch results, with nothing lost or counted twice."""

from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import gold, silver
from ledgerlake.plans import reference_sql, refresh
from ledgerlake.sources import till_feed
from ledgerlake.sources.landing import read_deliveries, read_landing
from ledgerlake.streaming import corrections, jobs

from .conftest import assert_same_rows, duck_for


@pytest.fixture(scope="module")
def masters(spark, sf0001):
    return (
        silver.clean_stores(read_landing(spark, sf0001, "stores")),
        silver.clean_products(read_landing(spark, sf0001, "products")),
    )


def _two_waves(df, folder, split_col, cut):
    first = df.where(F.col(split_col) <= cut)
    second = df.where(F.col(split_col) > cut)
    return [lambda: first.repartition(3).write.mode("append").parquet(folder),
            lambda: second.repartition(3).write.mode("append").parquet(folder)]


def test_incremental_silver_and_daily_sales_survive_a_restart(spark, sf0001, masters, tmp_path):
    stores, products = masters
    tx = read_landing(spark, sf0001, "pos_transactions")
    landing = str(tmp_path / "landing")
    waves = _two_waves(tx, landing, "received_at", "2023-06-30 00:00:00")
    for deliver in waves:
        deliver()
        jobs.start_incremental_silver(
            spark, landing, stores, products, str(tmp_path / "enriched"), str(tmp_path / "ck1")
        ).awaitTermination()
        jobs.start_daily_sales(
            spark, landing, stores, products, str(tmp_path / "daily"), str(tmp_path / "ck2")
        ).awaitTermination()
    # A third start with nothing new must change nothing.
    jobs.start_incremental_silver(
        spark, landing, stores, products, str(tmp_path / "enriched"), str(tmp_path / "ck1")
    ).awaitTermination()
    batch = silver.enrich_transactions(tx, stores, products)
    assert_same_rows(read_deliveries(spark, str(tmp_path / "enriched")).select(*batch.columns).collect(), batch.collect())
    daily = gold.aggregate_lines(batch, "sales_daily")
    got = spark.read.parquet(str(tmp_path / "daily")).select(*jobs.DAILY_COLUMNS)
    assert_same_rows(got.collect(), daily.collect())


def test_feed_ingest_processes_each_file_once(spark, sf0001, tmp_path):
    feed = read_landing(spark, sf0001, "pos_feed_lines")
    landing = str(tmp_path / "feed")
    first_files = feed.select("file_name").distinct().orderBy("file_name").limit(2)
    first = feed.join(first_files, "file_name", "left_semi")
    second = feed.join(first_files, "file_name", "left_anti")
    for part in (first, second):
        part.select(*feed.columns).repartition(2, "file_name").write.mode("append").parquet(landing)
        jobs.start_feed_ingest(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    jobs.start_feed_ingest(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    classified = till_feed.classify(feed)
    parsed = jobs.read_feed_output(spark, str(tmp_path / "out"), "pos_feed_parsed")
    rejected = jobs.read_feed_output(spark, str(tmp_path / "out"), "pos_feed_quarantine")
    assert_same_rows(parsed.collect(), till_feed.parsed_lines(classified).collect())
    assert_same_rows(rejected.collect(), till_feed.quarantined_lines(classified).collect())


def test_a_stream_goes_on_after_a_refresh(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    for name in ("stores", "products"):
        read_landing(spark, sf0001, name).write.parquet(f"{landing}/{name}.parquet")
    lines = read_landing(spark, sf0001, "pos_transactions")
    waves = _two_waves(lines, f"{landing}/pos_transactions.parquet", "received_at", "2024-06-30 00:00:00")
    zones = refresh.Zones(str(tmp_path / "zones"))
    waves[0]()
    refresh.full_refresh(spark, landing, zones.root, gold_tables=["sales_daily"])
    table = refresh.location(zones, "silver_transactions")
    before = read_deliveries(spark, table).count()
    until = refresh.received_until(spark, zones)
    masters = [spark.read.parquet(refresh.location(zones, n)) for n in ("silver_stores", "silver_products")]
    waves[1]()
    for _ in range(2):
        jobs.start_incremental_silver(
            spark, f"{landing}/pos_transactions.parquet", *masters, table, str(tmp_path / "ck"), received_after=until
        ).awaitTermination()
    expected = silver.enrich_transactions(lines, *masters)
    assert 0 < before < expected.count()
    assert_same_rows(refresh.read_enriched(spark, zones).select(*expected.columns).collect(), expected.collect())


@pytest.mark.parametrize("reverse", [False, True])
def test_corrections_replace_what_they_correct(spark, sf0001, masters, tmp_path, reverse):
    """Also when lines arrive in the wrong order, and when a batch is repeated after a crash."""
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "ck"))
    tx = read_landing(spark, sf0001, "pos_transactions")
    moved = tx.where("transaction_id % 9 = 0").select(
        "transaction_id",
        F.when(F.col("transaction_id") % 2 == 0, F.lit(-1)).otherwise(F.col("store_id")).alias("store_id"),
        "product_id",
        F.expr("transaction_datetime + interval 3 days").alias("transaction_datetime"),
        *("quantity", "discount_percent", "payment_method"),
        F.expr("received_at + interval 200 days").alias("received_at"),
    )
    tx = tx.union(moved)
    folder = str(tmp_path / "tables")
    for name in ("stores", "products"):
        read_landing(spark, sf0001, name).coalesce(1).write.parquet(f"{folder}/{name}")
    tx.coalesce(1).write.parquet(f"{folder}/pos_transactions")
    waves = _two_waves(tx, landing, "received_at", "2023-06-30 00:00:00")
    for deliver in waves[::-1] if reverse else waves:
        deliver()
        corrections.start_corrected_daily_sales(spark, landing, *masters, out, checkpoint).awaitTermination()
    found = corrections.corrected_daily_sales(spark, out).collect()
    con = duck_for(folder)
    for name in ("stores", "products", "pos_transactions"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    assert_same_rows(found, con.execute(reference_sql.load("corrected_daily_sales")).fetchall())

    last = max(int(f.name) for f in (tmp_path / "ck" / "commits").iterdir() if f.name.isdigit())
    (tmp_path / "ck" / "commits" / str(last)).unlink()
    (tmp_path / "ck" / "commits" / f".{last}.crc").unlink(missing_ok=True)
    corrections.start_corrected_daily_sales(spark, landing, *masters, out, checkpoint).awaitTermination()
    assert_same_rows(corrections.corrected_daily_sales(spark, out).collect(), found)


def test_corrections_reach_back_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corrections, "MERGE_EVERY", 2)
    stores = spark.createDataFrame([(1, "North", "A")], "store_id bigint, region string, city string")
    products = spark.createDataFrame(
        [(1, "Tea", 1.0, 1.0)], "product_id bigint, category string, unit_price double, price_incl_vat double"
    )
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Transaction 1 arrives in every file, each time with another day and quantity; 2 loses its store.
    batches = [[(1, 1, day, day, day), (10 + day, 1, 1, 1, day)] for day in range(1, 7)]
    batches[0].append((2, 1, 1, 5, 1))
    batches[5].append((2, 9, 1, 5, 6))
    for rows in batches:
        lines = spark.createDataFrame(rows, "id bigint, store_id bigint, day int, quantity bigint, received int").selectExpr(
            "id transaction_id", "store_id", "1L product_id", "make_timestamp_ntz(2025, 1, day, 9, 0, 0) transaction_datetime",
            "quantity", "0D discount_percent", "'cash' payment_method",
            "make_timestamp_ntz(2025, 2, received, 9, 0, 0) received_at",
        )
        lines.select(*schemas.column_names(schemas.TRANSACTIONS_DDL)).coalesce(1).write.mode("append").parquet(landing)
    query = corrections.start_corrected_daily_sales(
        spark, landing, stores, products, out, str(tmp_path / "ck"), max_files_per_trigger=1
    )
    query.awaitTermination()
    assert len(list((tmp_path / "out" / "merged").glob("batch=*"))) == 2
    assert not query.lastProgress["stateOperators"]  # no line goes through Python one by one
    days = {r.date.day: (r.total_sales, r.num_transactions) for r in corrections.corrected_daily_sales(spark, out).collect()}
    assert days == {1: (6.0, 6), 6: (6.0, 1)}


def test_daily_sales_are_added_up_by_many_tasks(spark, sf0001, masters, tmp_path, monkeypatch):
    """Only the finished days come together in one."""
    plans, write = [], jobs.sinks.write_parquet

    def noted(df, *args):
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        plans.append(plan.getvalue())
        return write(df, *args)

    monkeypatch.setattr(jobs.sinks, "write_parquet", noted)
    landing = str(tmp_path / "landing")
    read_landing(spark, sf0001, "pos_transactions").limit(50).write.parquet(landing)
    jobs.start_daily_sales(spark, landing, *masters, str(tmp_path / "daily"), str(tmp_path / "ck")).awaitTermination()
    assert plans and not any("Coalesce" in plan for plan in plans)
    assert len(list((tmp_path / "daily").glob("part-*"))) == 1
