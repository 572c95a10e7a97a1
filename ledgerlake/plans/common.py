"""Shared building blocks for plans that start from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import silver
from ledgerlake.sources.landing import landing_tables, read_landing


def enriched_from_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The enriched fact table E computed from the landing tables."""
    stores, products, transactions = landing_tables(spark, landing_dir)
    return silver.silver_from_landing(stores, products, transactions)


def landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    return read_landing(spark, landing_dir, name)
