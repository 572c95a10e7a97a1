"""Data-quality audits of the landing tables and of what cleaning removes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.calendar import ean13_check_digit
from ledgerlake.operators.joins import broadcast_if_small

# Types that landing readers turn into the required one without loss.
READ_AS = {"timestamp": "timestamp_ntz"}


class LandingSchemaError(ValueError):
    """A landing table lacks a required column or carries it with the wrong type."""


def landing_schema_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required column of each landing table: present, found type,
    whether the type is right and how many rows hold null.

    Column metadata comes from the schemas; the null counts come from one
    aggregate per table, so each table is scanned once.
    """
    parts = []
    for table, required in schemas.REQUIRED_COLUMNS.items():
        df = tables[table]
        found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        present = [c for c, _ in required if c in found]
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in present]
        )
        rows = []
        for col, expected in required:
            has = col in found
            rows.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(has).alias("present"),
                    F.lit(found[col].upper() if has else None).cast("string").alias("found_type"),
                    F.lit(has and found[col] == expected).alias("type_ok"),
                    (F.col(col) if has else F.lit(None)).cast("bigint").alias("null_count"),
                )
            )
        parts.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def require_landing_schema(tables: dict[str, DataFrame]) -> None:
    """Raise before a refresh when a required landing column is absent or mistyped."""
    problems = []
    for table, required in schemas.REQUIRED_COLUMNS.items():
        found = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields}
        for col, expected in required:
            if col not in found:
                problems.append(f"{table}.{col} is missing")
            elif READ_AS.get(found[col], found[col]) != expected:
                problems.append(f"{table}.{col} is {found[col]}, expected {expected}")
    if problems:
        raise LandingSchemaError("; ".join(problems))


def ean_check_digit_audit(products: DataFrame) -> DataFrame:
    """Product rows whose barcode is not a well-formed EAN-13 with a correct check
    digit, with the first failing reason: missing, length, characters, check_digit."""
    ean = F.col("ean")
    reason = (
        F.when(ean.isNull(), F.lit("missing"))
        .when(F.char_length(ean) != 13, F.lit("length"))
        .when(~ean.rlike("^[0-9]{13}$"), F.lit("characters"))
        .when(
            F.substring(ean, 13, 1).cast("int") != ean13_check_digit(F.substring(ean, 1, 12)),
            F.lit("check_digit"),
        )
    )
    return products.select("product_id", "ean", reason.alias("reason")).where(F.col("reason").isNotNull())


def cleaning_loss_report(
    transactions: DataFrame,
    stores_clean: DataFrame,
    products_raw: DataFrame,
    products_clean: DataFrame,
) -> DataFrame:
    """Till lines by the first reason they are lost on the way into E (or 'kept')."""
    store_ids = broadcast_if_small(stores_clean.select("store_id").distinct().withColumn("_s", F.lit(True)))
    raw_ids = broadcast_if_small(products_raw.select("product_id").distinct().withColumn("_r", F.lit(True)))
    clean_ids = broadcast_if_small(products_clean.select("product_id").distinct().withColumn("_c", F.lit(True)))
    flagged = (
        transactions.select("store_id", "product_id")
        .join(store_ids, "store_id", "left")
        .join(raw_ids, "product_id", "left")
        .join(clean_ids, "product_id", "left")
    )
    reason = (
        F.when(F.col("store_id").isNull(), F.lit("null_store"))
        .when(F.col("_s").isNull(), F.lit("unknown_store"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_r").isNull(), F.lit("unknown_product"))
        .when(F.col("_c").isNull(), F.lit("removed_product"))
        .otherwise(F.lit("kept"))
    )
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("num_lines"))


TX_COLUMNS = schemas.column_names(schemas.TRANSACTIONS_DDL)


def duplicate_lines_report(transactions: DataFrame) -> DataFrame:
    """Transaction ids landed more than once: rows, distinct versions (all eight
    columns), distinct variants (all but received_at) and the arrival span.

    Repeated ids are found from the id column alone (a partially combined count, so
    a hot id costs one row per task), and only their rows are carried on: a left
    semi join that AQE broadcasts when the id set is small and splits when one id is
    hot. Distinct counts on that subset come from nested group-bys, never from
    collecting a group.
    """
    content = [c for c in TX_COLUMNS if c != "received_at"]
    repeated = (
        transactions.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("transaction_id")
    )
    rows = transactions.select(*TX_COLUMNS).join(repeated, "transaction_id", "left_semi")
    versions = rows.groupBy(*TX_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    variants = versions.groupBy(*content).agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_versions"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return variants.groupBy("transaction_id").agg(
        F.sum("_n").alias("num_rows"),
        F.sum("_versions").alias("num_versions"),
        F.count(F.lit(1)).alias("num_variants"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )


def late_arrivals_by_store(transactions: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per store id (null and unknown ids included): lines, late lines, late share
    and the longest delay in calendar days from ringing up to landing."""
    delay = F.datediff(F.to_date("received_at"), F.to_date("transaction_datetime"))
    per_store = transactions.select("store_id", delay.alias("_delay")).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_lines"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )
    return per_store.select(
        "store_id",
        "num_lines",
        "late_lines",
        (F.col("late_lines").cast("double") * 100 / F.col("num_lines")).alias("late_pct"),
        "max_delay_days",
    )


def latest_per_transaction(transactions: DataFrame, ties: list[str] | None = None) -> DataFrame:
    """Current state: one row per non-null transaction_id, the one with the latest
    received_at (exact copies collapse; of equal arrival times the row remains whose
    other columns sort last, those named in ``ties`` first)."""
    ties = ties or []
    others = ties + [c for c in transactions.columns if c not in ("transaction_id", "received_at", *ties)]
    picked = (
        transactions.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct("received_at", *others)).alias("_row"))
    )
    rest = [F.col(f"_row.{c}").alias(c) for c in transactions.columns if c != "transaction_id"]
    return picked.select("transaction_id", *rest).select(*transactions.columns)


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge newly landed lines into a current-state table: for every transaction_id
    the row with the latest received_at wins (a tie keeps the row that sorts last).

    Merging the same lines again gives the same table, so a replayed batch changes
    nothing. Without a table format that rewrites single files, the merged table is
    written as a new full version by the caller.
    """
    return latest_per_transaction(current.unionByName(incoming.select(*current.columns)))


def store_quality_overview(stores: DataFrame, stores_clean: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per region of the cleaned store master: stores, with valid and invalid
    coordinates, whose id was delivered more than once, and that opened after their
    first till line. Raw repeats and first sales are one small aggregate each,
    joined by store_id."""
    repeats = stores.groupBy("store_id").agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    first_sale = (
        transactions.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.min(F.to_date("transaction_datetime")).alias("_first_sale"))
    )
    joined = (
        stores_clean.select("store_id", "region", "valid_coordinates", "opening_date")
        .join(repeats, "store_id", "left")
        .join(first_sale, "store_id", "left")
    )
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("num_stores"),
        F.count_if(F.col("valid_coordinates")).alias("valid_coordinates"),
        F.count_if(~F.col("valid_coordinates")).alias("invalid_coordinates"),
        F.count_if(F.col("_repeated")).alias("repeated_ids"),
        F.count_if(F.col("opening_date") > F.col("_first_sale")).alias("opened_after_first_sale"),
    )
