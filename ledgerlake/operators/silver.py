"""Cleaned zone: deduplicated store and product masters and the enriched fact table.

The enriched table (one priced, calendar-tagged row per valid till line) feeds every
aggregate, report and drill-down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import calendar as cal
from ledgerlake.functions.money import round_cents
from ledgerlake.operators.joins import MAX_BROADCAST_ROWS, join_dimension

# Home-market box for store coordinates, bounds inclusive.
LATITUDE_RANGE = (47.0, 55.0)
LONGITUDE_RANGE = (5.0, 15.0)
VALID_SCORE = 1.0
INVALID_SCORE = 0.5
EAN_BYTES = 13


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, each survivor taken whole from one input row.

    The survivor is the row whose other columns sort first, so the choice is the
    same under any partitioning. A partial aggregate runs before the shuffle, so a
    key repeated millions of times costs one row per task.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    picked = df.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def flag_coordinates(
    df: DataFrame,
    lat_range: tuple[float, float] = LATITUDE_RANGE,
    lon_range: tuple[float, float] = LONGITUDE_RANGE,
) -> DataFrame:
    """Add ``valid_coordinates``: inside the box (inclusive); null coordinates give false."""
    inside = F.col("latitude").between(*lat_range) & F.col("longitude").between(*lon_range)
    return df.withColumn("valid_coordinates", F.when(inside, F.lit(True)).otherwise(F.lit(False)))


def score_quality(df: DataFrame) -> DataFrame:
    """Add ``data_quality_score``: 1.0 with valid coordinates, else 0.5."""
    return df.withColumn(
        "data_quality_score",
        F.when(F.col("valid_coordinates"), F.lit(VALID_SCORE)).otherwise(F.lit(INVALID_SCORE)),
    )


def clean_stores(stores: DataFrame) -> DataFrame:
    """Cleaned store master: dedup by store_id, flag coordinates, score quality.
    Nothing is dropped for bad coordinates and text is kept as given."""
    return dedup_by_key(stores, "store_id").transform(flag_coordinates).transform(score_quality)


def flag_ean(df: DataFrame) -> DataFrame:
    """Add ``valid_ean``: the code is exactly 13 bytes of UTF-8; null stays null."""
    return df.withColumn("valid_ean", F.octet_length("ean") == EAN_BYTES)


def add_gross_price(df: DataFrame) -> DataFrame:
    """Add ``price_incl_vat`` = unit_price * (1 + vat_rate), rounded to cents."""
    return df.withColumn(
        "price_incl_vat", round_cents(F.col("unit_price") * (F.lit(1) + F.col("vat_rate")))
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Cleaned product master. Deduplication comes first, so an inactive or unpriced
    survivor removes its product even when another of its rows looks fine."""
    survivors = dedup_by_key(products, "product_id")
    return (
        survivors.where(F.col("is_active"))
        .transform(flag_ean)
        .where(F.col("unit_price") > 0)
        .transform(add_gross_price)
    )


def add_line_amounts(df: DataFrame) -> DataFrame:
    """subtotal, discount_amount and total_amount; only the total is rounded."""
    subtotal = F.col("quantity") * F.col("price_incl_vat")
    discount = F.col("subtotal") * F.col("discount_percent")
    return (
        df.withColumn("subtotal", subtotal)
        .withColumn("discount_amount", discount)
        .withColumn("total_amount", round_cents(F.col("subtotal") - F.col("discount_amount")))
    )


def add_calendar_parts(df: DataFrame, ts: str = "transaction_datetime") -> DataFrame:
    return df.withColumns(
        {
            "year": F.year(ts).cast("int"),
            "month": F.month(ts).cast("int"),
            "weekday": cal.iso_weekday(ts),
            "hour": F.hour(ts).cast("int"),
        }
    )


ENRICHED_COLUMNS = schemas.column_names(schemas.ENRICHED_DDL)
STORE_ATTRIBUTES = ["store_id", "region", "city"]
PRODUCT_ATTRIBUTES = ["product_id", "category", "unit_price", "price_incl_vat"]


def enrich_transactions(
    transactions: DataFrame,
    stores_clean: DataFrame,
    products_clean: DataFrame,
    store_rows: int | None = None,
    product_rows: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The enriched fact table E.

    ``store_rows`` and ``product_rows`` are upper bounds on the cleaned masters'
    row counts when the caller knows them; otherwise they are counted.

    Lines whose store or product has no cleaned row (null keys included) drop;
    repeated lines are all kept. Both dimensions join as broadcast hash joins when
    their row counts are within the bound, so the fact table is never shuffled for
    the joins and a hot store costs nothing extra.
    """
    tx_columns = transactions.columns
    joined = join_dimension(
        transactions, stores_clean.select(*STORE_ATTRIBUTES), "store_id", store_rows, max_broadcast_rows
    )
    joined = join_dimension(
        joined,
        products_clean.select(*PRODUCT_ATTRIBUTES),
        "product_id",
        product_rows,
        max_broadcast_rows,
    )
    enriched = joined.transform(add_line_amounts).transform(add_calendar_parts)
    extras = [c for c in tx_columns if c not in ENRICHED_COLUMNS]
    return enriched.select(*ENRICHED_COLUMNS, *extras)


def silver_from_landing(stores: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """E straight from the raw tables, for ad-hoc queries.

    The raw masters' row counts bound the cleaned ones from above, and counting a
    Parquet table without filters reads only file footers, so the broadcast check
    costs no scan of the data."""
    return enrich_transactions(
        transactions,
        clean_stores(stores),
        clean_products(products),
        store_rows=stores.count(),
        product_rows=products.count(),
    )
