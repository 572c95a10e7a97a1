"""Exact nearest vectors by inner product, with branch and bound over column blocks.

Vectors are scaled to whole numbers, so scores are exact and ties are real. A task lays
its candidates out column by column and adds up scores a block of dimensions at a time.
What the remaining dimensions can still add is bounded by the product of the remaining
lengths of both vectors; candidates that cannot reach a query's k-th best score any more
are dropped, and the rest are compacted before the next block is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import pick, stored
from ledgerlake.session import new_work_dir

BLOCK = 8  # dimensions added at a time
QUERIES_AT_ONCE = 2048  # queries sent to the tasks in one pass
CANDIDATES_AT_ONCE = 4096


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By number of dimensions: ids and ``floor(scale * x)`` of all complete, finite vectors."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    first = np.concatenate(([0], np.cumsum(lengths)))
    id_valid = ids.is_valid().to_numpy(zero_copy_only=False)
    out = {}
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero((lengths == size) & id_valid)
        matrix = values[first[rows][:, None] + np.arange(size)]
        fine = np.isfinite(matrix).all(axis=1)
        if fine.any():
            own = ids.take(pa.array(rows[fine])).to_numpy(zero_copy_only=False)
            out[int(size)] = own.astype(np.int64), np.floor(scale * matrix[fine]).astype(np.int64)
    return out


def _rest(matrix: np.ndarray) -> np.ndarray:
    """Length of what is left of each row from the start of every block on, and 0 at the end."""
    squares = np.cumsum((matrix.astype(float) ** 2)[:, ::-1], axis=1)[:, ::-1][:, ::BLOCK]
    return np.sqrt(np.concatenate((squares, np.zeros((len(matrix), 1))), axis=1)) * (1 + 1e-9)


class Search:
    """The ``k`` best candidates so far for each of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k, self.rest = ids, vectors, k, _rest(vectors)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        columns, rest = np.ascontiguousarray(vectors.T), np.ascontiguousarray(_rest(vectors).T)
        opening = self.vectors[:, :BLOCK] @ columns[:BLOCK]
        for q, own in enumerate(self.ids):
            self.best[q] = self._refined(q, ids, columns, rest, np.flatnonzero(ids != own), opening[q])

    def _refined(self, q, ids, columns, rest, alive, opening) -> tuple[np.ndarray, np.ndarray]:
        found, scores = self.best[q]
        score = opening[alive]
        for block in range(1, rest.shape[0]):
            slack = self.rest[q, block] * rest[block][alive]
            sure = np.concatenate((scores, score - slack))
            if len(sure) > self.k:
                stays = score + slack >= np.partition(sure, -self.k)[-self.k]
                alive, score = alive[stays], score[stays]
            if block < rest.shape[0] - 1:
                part = slice(block * BLOCK, (block + 1) * BLOCK)
                score = score + self.vectors[q, part] @ columns[part][:, alive]
        found, scores = np.concatenate((found, ids[alive])), np.concatenate((scores, score))
        order = np.lexsort((found, -scores))[: self.k]
        return found[order], scores[order]


def _search(shared, k: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {size: Search(ids, vectors, k) for size, (ids, vectors) in shared.value.items()}
        for batch in batches:
            for size, (ids, vectors) in whole_vectors(batch.column(0), batch.column(1), scale).items():
                for i in range(0, len(ids), CANDIDATES_AT_ONCE) if size in searches else ():
                    searches[size].offer(ids[i : i + CANDIDATES_AT_ONCE], vectors[i : i + CANDIDATES_AT_ONCE])
        for search in searches.values():
            sizes = [len(found) for found, _ in search.best]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(search.ids, sizes)),
                    pa.array(np.concatenate([found for found, _ in search.best])),
                    pa.array(np.concatenate([scores for _, scores in search.best])),
                ],
                names=["query_id", "id", "score"],
            )

    return run


def exact_top_k(
    spark: SparkSession,
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vec",
    scale: int = 1024,
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Components are turned into ``floor(scale * x)`` first; scores must fit a long. Both
    tables have an integer id and an array of numbers. A candidate with the query's id is
    passed over. Returns ``query_id, rank`` (from 1), the candidate's id and ``score``;
    ties go to the smaller id, and fewer than ``k`` rows come back only where there are
    fewer candidates. Rows without an id, and vectors that are null, empty or hold null,
    NaN or infinite components, take no part; vectors of different sizes never meet.
    Repeated candidates each take a rank; of queries with one id the largest vector counts.
    Queries are sent out in blocks. Each block reads the candidates once and writes the best
    that every task has found.
    """
    rows = pick(candidates, id=id_col, vector=vector_col)
    asked = pick(queries, id=id_col, vector=vector_col)
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    asked = asked.where(F.col("id").isNotNull() & (F.size("vector") > 0) & fine).groupBy("id").agg(F.max("vector").alias("vector"))
    asked = stored(spark, asked, "queries")
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    schema, path = "query_id long, id long, score long", new_work_dir(spark, "nearest")
    for n in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).toArrow().combine_chunks()
        parts = whole_vectors(*(block.column(i).combine_chunks() for i in (0, 1)), scale) if len(block) else {}
        shared = spark.sparkContext.broadcast(parts)
        rows.mapInArrow(_search(shared, k, scale), schema).write.parquet(f"{path}/block={n}")
        shared.unpersist()
    found = spark.read.schema(schema).parquet(f"{path}/*")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
