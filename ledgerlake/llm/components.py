"""Connected components of a link table, by alternating star operations.

Each round points the larger neighbours of a node at its smallest neighbour, then does
the same with the smaller ones, so chains shrink quickly and every component ends as one
star around its smallest id. All of it is joins and minimum aggregates: no component is
ever gathered in one task, and a node with very many links only makes a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.frames import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and self-links
    do not matter, null ends are ignored. Returns ``node, component`` for each node of a
    link between two different nodes, the smallest node of a component excepted.
    """
    a, b = F.col(links.columns[0]), F.col(links.columns[1])
    links = stored(
        spark, links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = stored(spark, _small_star(_large_star(links)), "links")
