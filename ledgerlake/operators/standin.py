"""Stand-in master and till data of any size for load tests.

Rows are generated by ``spark.range`` and hash-seeded draws, so the same seed gives
the same rows on any cluster size and the work spreads over all executors. Lists
that steer the draws (regions, categories) are small masters collected once;
store and product ids are indexed by Spark and joined back, broadcast only when
their count is within the broadcast bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import ean13_for_id
from ledgerlake.functions.random import choose, pick, uniform, uniform_int
from ledgerlake.operators import traffic
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.session import ensure_checkpoint_dir

# Home-market coordinate box: (south, north, west, east).
DEFAULT_BOX = (47.0, 55.0, 5.0, 15.0)
STORE_SIZE_RANGE = (800, 1499)
# Opening dates lie between 10 years and 1 year before the reference date.
OPENING_DAYS_BACK = (365, 3650)
# Neutral words for stand-in names and addresses.
STREET_NAMES = ["Hauptstraße", "Bahnhofstraße", "Marktplatz", "Gartenweg", "Lindenallee", "Schulstraße"]
PLACE_STEMS = ["Nord", "Süd", "Ost", "West", "Berg", "Tal", "Feld", "Wald"]
PLACE_ENDINGS = ["dorf", "hausen", "stadt", "heim", "ingen", "feld"]
# Stand-in products come in this many pack sizes, equally likely.
PACK_SIZES = 6
OWN_BRAND_SHARE = 0.3
ACTIVE_SHARE = 0.95
# Discount fractions of stand-in till lines with their probabilities.
DISCOUNTS = [(0.0, 3 / 7), (0.10, 1 / 7), (0.15, 1 / 7), (0.20, 1 / 7), (0.25, 1 / 7)]
# Payment methods of stand-in till lines with their probabilities.
PAYMENTS = [("Girocard", 0.6), ("Bar", 0.3), ("Kreditkarte", 0.1)]
QUANTITY_MEAN = 3.0
QUANTITY_RANGE = (1, 10)


def default_regions(stores: DataFrame) -> list[str]:
    """Distinct non-null regions of a store master (a short list)."""
    return sorted(r["region"] for r in stores.where(F.col("region").isNotNull()).select("region").distinct().collect())


def build_stores(
    spark: SparkSession,
    n: int,
    seed: int,
    regions: list[str],
    reference_date: dt.date,
    box: tuple[float, float, float, float] = DEFAULT_BOX,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` stand-in stores, ids 1..n, shaped like the store master."""
    ids = spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("store_id"))
    south, north, west, east = box
    place = F.concat(
        pick(PLACE_STEMS, uniform(seed, "place1", "store_id")),
        pick(PLACE_ENDINGS, uniform(seed, "place2", "store_id")),
    )
    days_back = uniform_int(seed, "opened", OPENING_DAYS_BACK[0], OPENING_DAYS_BACK[1], "store_id")
    return ids.select(
        "store_id",
        F.concat(F.lit("Filiale "), place, F.lit(" "), F.col("store_id").cast("string")).alias("store_name"),
        F.concat(
            pick(STREET_NAMES, uniform(seed, "street", "store_id")),
            F.lit(" "),
            uniform_int(seed, "house", 1, 199, "store_id").cast("string"),
        ).alias("street"),
        place.alias("city"),
        F.format_string("%05d", uniform_int(seed, "postal", 1067, 99998, "store_id")).alias("postal_code"),
        pick(regions, uniform(seed, "region", "store_id")).alias("region"),
        (F.lit(south) + uniform(seed, "lat", "store_id") * (north - south)).alias("latitude"),
        (F.lit(west) + uniform(seed, "lon", "store_id") * (east - west)).alias("longitude"),
        uniform_int(seed, "size", STORE_SIZE_RANGE[0], STORE_SIZE_RANGE[1], "store_id").alias("store_size_sqm"),
        F.date_sub(F.lit(reference_date), days_back.cast("int")).alias("opening_date"),
    )


def default_category_bands(products_clean: DataFrame) -> list[tuple[str, float, float, float]]:
    """(category, lowest price, highest price, most common VAT rate) per category of
    the cleaned product master."""
    rows = (
        products_clean.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.min("unit_price").alias("lo"), F.max("unit_price").alias("hi"), F.mode("vat_rate").alias("vat"))
        .orderBy("category")
        .collect()
    )
    return [(r["category"], float(r["lo"]), float(r["hi"]), r["vat"]) for r in rows]


def default_own_brand(products: DataFrame) -> str:
    """The most common brand of a product master: the chain's own brand."""
    row = products.where(F.col("brand").isNotNull()).agg(F.mode("brand").alias("b")).first()
    return row["b"] if row and row["b"] else "Eigenmarke"


def default_pack_sizes(products: DataFrame | None = None) -> list[str]:
    """The most common pack size labels of a product master, made up to six."""
    found = []
    if products is not None:
        sizes = products.where(F.col("unit_size").isNotNull()).groupBy("unit_size").count()
        found = [r["unit_size"] for r in sizes.orderBy(F.desc("count"), "unit_size").limit(PACK_SIZES).collect()]
    return found + [f"Packung {i}" for i in range(len(found) + 1, PACK_SIZES + 1)]


def build_products(
    spark: SparkSession,
    n: int,
    seed: int,
    categories: list[tuple[str, float, float, float]],
    own_brand: str,
    pack_sizes: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` stand-in products, ids 1..n: uniform category, price uniform in the
    category's band (cents), its VAT rate, 30% own brand, 95% active."""
    ids = spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("product_id"))
    idx = (F.floor(uniform(seed, "category", "product_id") * len(categories)) + 1).cast("int")
    cat = F.element_at(F.array(*[F.lit(c[0]) for c in categories]), idx)
    lo = F.element_at(F.array(*[F.lit(float(c[1])) for c in categories]), idx)
    hi = F.element_at(F.array(*[F.lit(float(c[2])) for c in categories]), idx)
    vat = F.element_at(F.array(*[F.lit(c[3]).cast("double") for c in categories]), idx)
    price = F.rint((lo + uniform(seed, "price", "product_id") * (hi - lo)) * 100) / 100
    own = uniform(seed, "brand", "product_id") < OWN_BRAND_SHARE
    word = F.concat(
        pick(PLACE_STEMS, uniform(seed, "name1", "product_id")),
        pick(["apfel", "brot", "milch", "korn", "perle", "quelle"], uniform(seed, "name2", "product_id")),
    )
    return ids.select(
        "product_id",
        ean13_for_id("product_id").alias("ean"),
        F.concat(word, F.lit(" Sorte "), uniform_int(seed, "sort", 1, 99, "product_id")).alias("product_name"),
        cat.alias("category"),
        F.concat(cat, F.lit(" - "), word).alias("subcategory"),
        F.when(own, F.lit(own_brand))
        .otherwise(F.concat(F.lit("Marke "), uniform_int(seed, "maker", 1, 500, "product_id").cast("string")))
        .alias("brand"),
        price.alias("unit_price"),
        pick(pack_sizes or default_pack_sizes(), uniform(seed, "size", "product_id")).alias("unit_size"),
        vat.alias("vat_rate"),
        (uniform(seed, "active", "product_id") < ACTIVE_SHARE).alias("is_active"),
    )


def indexed_ids(ids: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct ids numbered 0..k-1 in id order, and k.

    The ids are range-sorted and checkpointed once, so partition numbers are fixed;
    each id's number is its partition's offset (from a table with one row per
    partition) plus its position inside the partition. No task ever holds the
    whole list, and the numbering is the same on any cluster."""
    ensure_checkpoint_dir(ids.sparkSession)
    tagged = (
        ids.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .orderBy(column)
        .select(column, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition of the id list, so broadcasting the offsets is safe.
    numbered = tagged.join(F.broadcast(offsets), "_pid").select(
        column, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias("idx")
    )
    return numbered, tagged.count()


def build_transactions(
    spark: SparkSession,
    n: int,
    seed: int,
    store_ids: DataFrame,
    product_ids: DataFrame,
    start: dt.date,
    end: dt.date,
    growth: float = traffic.DEFAULT_GROWTH,
    holidays: bool = True,
    seasonality: bool = True,
    peak_multiplier: float = 1.0,
    mean_quantity: float = QUANTITY_MEAN,
) -> DataFrame:
    """``n`` stand-in till lines, transaction_id 1..n, over the given stores,
    products and dates: yearly counts from the growth quotas, times drawn from the
    hourly traffic weights, uniform store and product, Poisson quantities around
    ``mean_quantity`` clipped to 1..10, and the discount and payment mixes.
    ``peak_multiplier`` raises normal opening hours over holidays."""
    calendar = traffic.hourly_calendar(spark, start, end)
    weights = traffic.traffic_weights(calendar, holidays, seasonality, peak_multiplier)
    quotas = traffic.growth_allocation(spark, n, start.year, end.year, growth)
    times = traffic.weighted_sample(spark, weights, quotas, seed).select(
        F.col("draw_id").alias("transaction_id"), F.col("drawn_at").alias("transaction_datetime")
    )
    stores, n_stores = indexed_ids(store_ids, "store_id")
    products, n_products = indexed_ids(product_ids, "product_id")
    lines = times.select(
        "transaction_id",
        "transaction_datetime",
        F.floor(uniform(seed, "store", "transaction_id") * n_stores).cast("bigint").alias("_s"),
        F.floor(uniform(seed, "product", "transaction_id") * n_products).cast("bigint").alias("_p"),
    )
    lines = lines.join(broadcast_if_small(stores.withColumnRenamed("idx", "_s"), n_stores), "_s")
    lines = lines.join(broadcast_if_small(products.withColumnRenamed("idx", "_p"), n_products), "_p")
    quantity = choose(
        uniform(seed, "quantity", "transaction_id"),
        traffic.poisson_clipped_outcomes(mean_quantity, *QUANTITY_RANGE),
    )
    return lines.select(
        "transaction_id",
        "store_id",
        "product_id",
        "transaction_datetime",
        quantity.cast("bigint").alias("quantity"),
        choose(uniform(seed, "discount", "transaction_id"), DISCOUNTS).cast("double").alias("discount_percent"),
        choose(uniform(seed, "payment", "transaction_id"), PAYMENTS).alias("payment_method"),
    )


def with_arrival_times(transactions: DataFrame, seed: int) -> DataFrame:
    """Add ``received_at``: the nightly upload between 01:00 and 03:00 after the day
    the line was rung up."""
    next_night = F.timestamp_add("HOUR", F.lit(25), F.to_date("transaction_datetime").cast("timestamp_ntz"))
    offset = uniform_int(seed, "arrival", 0, 7199, "transaction_id").cast("int")
    return transactions.withColumn("received_at", F.timestamp_add("SECOND", offset, next_night))
