"""Drawing documents so that the draw resembles a target collection.

Runs of one to three words are counted in hashed buckets, for the documents and for the
target. A document's weight adds up how much commoner each of its runs is in the target;
random noise of the right shape turns the best weights into a draw without replacement.
The draw is a threshold on the noisy scores. It is found by counting: each job counts how
many scores lie above a few points, and the range between two of them is searched next.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.frames import pick, stored

BUCKETS = 10_000
POINTS = 15  # thresholds counted by one job
_UNIT = 1000  # scores are whole thousandths
# Lower-cases A-Z and turns all other ASCII characters that end a word into blanks.
_WORD_BYTES = bytes(b if inside else 0x20 for b, inside in zip(words.LOWER, words.ALPHANUMERIC[words.LOWER]))
# monotonically_increasing_id() numbers the rows of a partition in its lower bits.
_PARTITION_BITS = 33


def run_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each of its runs of one to three words."""
    own = (text or "").encode().translate(_WORD_BYTES).split()
    following = [b" " + word for word in own[1:]]
    one = list(map(crc32, own))
    two = list(map(crc32, following, one))
    three = list(map(crc32, following[1:], two))
    return len(own), np.array(one + two + three, np.int64) % BUCKETS


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            total += np.bincount(run_buckets(text.as_py())[1], minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words all ``texts`` (one column) have in each bucket."""
    rows = texts.mapInArrow(_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    out[[r.bucket for r in rows]] = [r.n for r in rows]
    return out


def bucket_gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to that in our documents, in whole
    thousandths; one is added to every count."""
    ratio = (target + 1) * float(ours.sum() + BUCKETS) / ((ours + 1) * float(target.sum() + BUCKETS))
    return np.floor(_UNIT * np.log(ratio)).astype(np.int64)


def _weigh(gains):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                n_words, buckets = run_buckets(text.as_py())
                found.append((n_words, len(buckets), int(gains.value[buckets].sum())))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"]
            )

    return run


def _noise(row_id: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, fixed by the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), row_id.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-_UNIT * F.ln(-F.ln((h + 0.5) / 2.0**32)))


def kth_largest(rows: DataFrame, column: str, k: int) -> int:
    """The ``k``-th largest value of a whole-number column without nulls, of ``k`` rows or more."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        points = sorted({low + -(-(high - low) * i // (POINTS + 1)) for i in range(1, POINTS + 2)})
        counts = rows.agg(*(F.count_if(F.col(column) >= p) for p in points)).first()
        for point, n in zip(points, counts):
            if n < k:
                high = point - 1
                break
            low = point
    return low


def _ranked(spark: SparkSession, drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``rank`` by falling score, then id: every partition of a range is
    numbered by itself, and starts after the rows of those before it."""
    order = F.desc("score"), F.asc("id")
    rows = drawn.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(spark, rows.withColumn("place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("place", _PARTITION_BITS)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())
    before = np.concatenate(([0], np.cumsum([n for _, n in sizes])))
    starts = spark.createDataFrame([(p, int(b)) for (p, _), b in zip(sizes, before)], "part long, before long")
    within = F.col("place").bitwiseAND((1 << _PARTITION_BITS) - 1)
    return rows.join(F.broadcast(starts), part == F.col("part")).select(
        *drawn.columns, (F.col("before") + within + 1).alias("rank")
    )


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    least_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more they resemble ``target``.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_features`` (runs of one to
    three words), ``weight``, ``score`` (weight and noise, in thousandths) and ``rank`` (1 for
    the best score; null if not drawn). Only documents with an id and ``least_words`` words
    can be drawn, and the percentage is of those, rounded down. Equal scores go to the smaller
    id; rows that also share the id are drawn together. A null text has no words, and a row
    without an id has no score. Ids must be integers.
    """
    texts = pick(docs, id=id_col, text=text_col).withColumn("id", F.col("id").cast("long"))
    gains = bucket_gains(bucket_counts(texts.select("text")), bucket_counts(pick(target, text=target_text_col)))
    weighed = texts.mapInArrow(_weigh(spark.sparkContext.broadcast(gains)), "id long, n_words long, n_features long, weight long")
    scores = stored(spark, weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)), "scores")
    able = F.col("id").isNotNull() & (F.col("n_words") >= least_words)
    size = percent * scores.where(able).count() // 100
    drawn = F.lit(False)
    if size:
        last = kth_largest(scores.where(able), "score", size)
        above = scores.where(able & (F.col("score") > last)).count()
        tied = scores.where(able & (F.col("score") == last)).select(F.bitwise_not("id").alias("reversed"))
        last_id = ~kth_largest(tied, "reversed", size - above)
        drawn = able & ((F.col("score") > last) | ((F.col("score") == last) & (F.col("id") <= last_id)))
    rest = scores.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(spark, scores.where(drawn)).union(rest).withColumnRenamed("id", id_col)
