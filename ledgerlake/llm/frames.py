"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir

# Largest side of a join that is copied to every executor, in rows of a few short columns.
MAX_BROADCAST_ROWS = 200_000


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under the operator's own names.

    Everything else in ``df`` is left behind, so extra columns can never clash with
    names that an operator uses inside.
    """
    return df.select(*(F.col(f"`{source}`").alias(name) for name, source in columns.items()))


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: what follows neither repeats the work behind ``df`` nor depends
    on executors that may be lost.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int | None = None, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows, else unchanged, which
    leaves the join to a shuffle whose skewed partitions Spark splits."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= most else df
