"""Spreadsheet exports and dashboard loaders for the aggregated zone."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import gold
from ledgerlake.sources.landing import table_path

EXPORTED_TABLES = ["sales_by_region", "top_categories", "sales_daily"]
EXPORT_DDL = "table_name string, num_rows bigint"


def _missing(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def read_aggregate(spark: SparkSession, aggregated_dir: str, name: str) -> DataFrame:
    """An aggregate table with its declared columns, however it is partitioned."""
    declared = schemas.struct(gold.gold_schema_ddl(name))
    return spark.read.schema(declared).parquet(table_path(aggregated_dir, name)).select(*declared.fieldNames())


def load_or_empty(spark: SparkSession, aggregated_dir: str, name: str) -> DataFrame:
    """An aggregate table, or zero rows with its declared columns when it has not
    been built. Any other read failure is raised."""
    try:
        return read_aggregate(spark, aggregated_dir, name)
    except AnalysisException as err:
        if not _missing(err):
            raise
    return spark.createDataFrame([], schemas.struct(gold.gold_schema_ddl(name)))


def export_csv(spark: SparkSession, aggregated_dir: str, export_dir: str) -> DataFrame:
    """Write the region, category and daily tables as CSV with a header, each in its
    table's order; skip everything when the region table is missing.

    The three tables are bounded (regions, ten categories, one row per day), so
    each is written as a single sorted file. Returns (table_name, num_rows).
    """
    try:
        read_aggregate(spark, aggregated_dir, "sales_by_region")
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], EXPORT_DDL)
        raise
    rows = []
    for name in EXPORTED_TABLES:
        table = read_aggregate(spark, aggregated_dir, name)
        obs = Observation(f"csv-{name}-{uuid.uuid4().hex}")
        ordered = gold.sort_for_write(table, name).coalesce(1)
        (
            ordered.observe(obs, F.count(F.lit(1)).alias("n"))
            .write.mode("overwrite")
            .option("header", True)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{export_dir.rstrip('/')}/{name}")
        )
        rows.append((name, int(obs.get["n"])))
    return spark.createDataFrame(rows, EXPORT_DDL)


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read an exported CSV back with the table's declared columns."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .schema(schemas.struct(gold.gold_schema_ddl(name)))
        .csv(f"{export_dir.rstrip('/')}/{name}")
    )
