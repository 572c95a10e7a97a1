"""Fact-to-dimension joins with a checked broadcast.

A dimension is broadcast only when its row count is known to be under a bound;
otherwise the join is left to a shuffle (sort-merge) join, where AQE splits skewed
keys. The count either comes from the job that wrote the dimension or from one cheap
count of the (small, deduplicated) dimension itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor. The joined
# dimension columns are a few narrow fields, so this bounds the broadcast well below
# a few hundred megabytes.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(
    dim: DataFrame, dim_rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint ``dim`` for broadcast when its row count is at most ``max_rows``."""
    if dim_rows is None:
        dim_rows = dim.count()
    return F.broadcast(dim) if dim_rows <= max_rows else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    dim_rows: int | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner equi-join of a fact table to a dimension on ``key``."""
    return fact.join(broadcast_if_small(dim, dim_rows, max_rows), key, "inner")
