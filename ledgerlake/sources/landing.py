"""Readers for the landing zone and the other zones' Parquet tables.

A table named ``t`` in a zone folder is stored at ``<zone>/<t>.parquet`` (a file or a
folder of part files). Landing tables are read with their declared schema; columns
the declaration does not know pass through after the declared ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake import schemas


def table_path(zone_dir: str, name: str) -> str:
    return f"{zone_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared columns first and any extra
    columns of the files after them."""
    declared = schemas.struct(ddl)
    found = spark.read.parquet(path).schema  # footer only, no data read
    names = set(declared.fieldNames())
    extras = [f for f in found.fields if f.name not in names]
    read_schema = StructType(list(declared.fields) + extras)
    return spark.read.schema(read_schema).parquet(path)


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """A landing table (stores, products, pos_transactions or pos_feed_lines)."""
    return read_declared(spark, table_path(landing_dir, name), schemas.LANDING_DDL[name])


def read_table(spark: SparkSession, zone_dir: str, name: str) -> DataFrame:
    """A table written by one of the library's jobs."""
    return spark.read.parquet(table_path(zone_dir, name))


def landed_as_found(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """A landing table with the columns and types that its files really have."""
    return spark.read.parquet(table_path(landing_dir, name))


# The enriched till lines are a table of deliveries: one from the last refresh, and one for
# each batch of lines that a stream has added since.
DELIVERY = "delivery"
REFRESHED = f"{DELIVERY}=refresh"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table of deliveries, without the delivery's name."""
    return spark.read.parquet(path).drop(DELIVERY)


def landing_tables(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stores, products, pos_transactions) as landed."""
    return (
        read_landing(spark, landing_dir, "stores"),
        read_landing(spark, landing_dir, "products"),
        read_landing(spark, landing_dir, "pos_transactions"),
    )


def spread_if_few_splits(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the cluster has cores (one
    large file, say) so later stages run in parallel. Large tables already come in
    many splits and are returned unchanged, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
