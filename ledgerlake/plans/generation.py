"""Calendar, traffic and load-test data plans derived from a landing folder.

Sizes, date spans, regions and category price bands default to what the landing
tables hold, so the stand-in data looks like the real feed and grows with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import ean13_for_id
from ledgerlake.operators import silver, standin, traffic
from ledgerlake.plans.common import landing
from ledgerlake.session import new_work_dir
from ledgerlake.sources import sinks
from ledgerlake.sources.landing import table_path

DEFAULT_SEED = 42
GENERATED_DDL = "table_name string, num_rows bigint"


def _span(spark: SparkSession, landing_dir: str) -> tuple[dt.date, dt.date]:
    return traffic.date_span(landing(spark, landing_dir, "pos_transactions"))


def hourly_calendar(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly calendar over the span of the till lines."""
    return traffic.hourly_calendar(spark, *_span(spark, landing_dir))


def holiday_flag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every date with till lines, flagged as public holiday or not."""
    return traffic.holiday_flag(landing(spark, landing_dir, "pos_transactions"))


def traffic_weights(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expected share of yearly traffic per hour over the span of the till lines."""
    return traffic.traffic_weights(hourly_calendar(spark, landing_dir))


def growth_allocation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The till-line count split over its years with 15% linear growth."""
    tx = landing(spark, landing_dir, "pos_transactions")
    start, end = traffic.date_span(tx)
    return traffic.growth_allocation(spark, tx.count(), start.year, end.year)


def weighted_sample(spark: SparkSession, landing_dir: str) -> DataFrame:
    """As many timestamps as there are till lines, drawn from the traffic weights."""
    quotas = growth_allocation(spark, landing_dir)
    return traffic.weighted_sample(spark, traffic_weights(spark, landing_dir), quotas, DEFAULT_SEED)


def ean13_codes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The standard barcode of every product id of the product master."""
    ids = landing(spark, landing_dir, "products").select("product_id").distinct()
    return ids.select("product_id", ean13_for_id("product_id").alias("ean13"))


def _store_defaults(spark: SparkSession, landing_dir: str) -> tuple[int, list[str], dt.date]:
    stores = landing(spark, landing_dir, "stores")
    row = stores.agg(F.count_distinct("store_id").alias("n"), F.max("opening_date").alias("ref")).first()
    return int(row["n"]), standin.default_regions(stores), row["ref"]


def _product_defaults(spark: SparkSession, landing_dir: str) -> tuple[int, list, str]:
    products = landing(spark, landing_dir, "products")
    n = int(products.agg(F.count_distinct("product_id")).first()[0])
    bands = standin.default_category_bands(silver.clean_products(products))
    return n, bands, standin.default_own_brand(products)


def build_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """As many stand-in stores as the store master has, over its regions."""
    n, regions, ref = _store_defaults(spark, landing_dir)
    return standin.build_stores(spark, n, DEFAULT_SEED, regions, ref)


def build_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """As many stand-in products as the product master has, priced per category."""
    n, bands, own_brand = _product_defaults(spark, landing_dir)
    sizes = standin.default_pack_sizes(landing(spark, landing_dir, "products"))
    return standin.build_products(spark, n, DEFAULT_SEED, bands, own_brand, sizes)


def build_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """As many stand-in till lines as landed, over the cleaned stores and products."""
    stores = landing(spark, landing_dir, "stores")
    products = landing(spark, landing_dir, "products")
    tx = landing(spark, landing_dir, "pos_transactions")
    start, end = traffic.date_span(tx)
    return standin.build_transactions(
        spark,
        tx.count(),
        DEFAULT_SEED,
        silver.clean_stores(stores).select("store_id"),
        silver.clean_products(products).select("product_id"),
        start,
        end,
    )


def generate_landing_zone(
    spark: SparkSession,
    out_dir: str,
    n_stores: int,
    n_products: int,
    n_lines: int,
    seed: int,
    start: dt.date,
    end: dt.date,
    regions: list[str],
    categories: list[tuple[str, float, float, float]],
    own_brand: str,
    reference_date: dt.date,
    growth: float = traffic.DEFAULT_GROWTH,
    seasonality: bool = True,
    holidays: bool = True,
    peak_multiplier: float = 1.0,
    mean_quantity: float = standin.QUANTITY_MEAN,
    pack_sizes: list[str] | None = None,
    codec: str = sinks.DEFAULT_CODEC,
    level: int | None = sinks.DEFAULT_LEVEL,
) -> DataFrame:
    """Write a complete stand-in landing zone (stores, products, pos_transactions)
    to ``out_dir``, replacing earlier tables; one row per table with its size."""
    written = []
    stores = standin.build_stores(spark, n_stores, seed, regions, reference_date)
    res = sinks.write_parquet(stores, table_path(out_dir, "stores"), codec, level)
    written.append(("stores", res.num_rows))
    products = standin.build_products(spark, n_products, seed, categories, own_brand, pack_sizes)
    res = sinks.write_parquet(products, table_path(out_dir, "products"), codec, level)
    written.append(("products", res.num_rows))
    store_ids = spark.read.parquet(table_path(out_dir, "stores")).select("store_id")
    product_ids = spark.read.parquet(table_path(out_dir, "products")).select("product_id")
    lines = standin.build_transactions(
        spark,
        n_lines,
        seed,
        store_ids,
        product_ids,
        start,
        end,
        growth,
        holidays,
        seasonality,
        peak_multiplier,
        mean_quantity,
    )
    res = sinks.write_parquet(
        standin.with_arrival_times(lines, seed), table_path(out_dir, "pos_transactions"), codec, level
    )
    written.append(("pos_transactions", res.num_rows))
    return spark.createDataFrame(written, GENERATED_DDL)


def generate_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stand-in landing zone the size of the given one, written to a fresh folder."""
    n_stores, regions, ref = _store_defaults(spark, landing_dir)
    n_products, bands, own_brand = _product_defaults(spark, landing_dir)
    tx = landing(spark, landing_dir, "pos_transactions")
    start, end = traffic.date_span(tx)
    return generate_landing_zone(
        spark,
        new_work_dir(spark, "landing"),
        n_stores,
        n_products,
        tx.count(),
        DEFAULT_SEED,
        start,
        end,
        regions,
        bands,
        own_brand,
        ref,
        pack_sizes=standin.default_pack_sizes(landing(spark, landing_dir, "products")),
    )
