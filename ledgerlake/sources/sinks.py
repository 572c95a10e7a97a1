"""Writers for zone tables.

Every table is written in full to a new folder, which takes the earlier version's place
only when it is finished; a failed write leaves the earlier version as it was. Metrics are gathered with an ``Observation`` on the
write itself (placed after any sort, right before the sink), so counting a table
never costs a second scan. After the write commits, a one-row completion marker
(``_ledger.json``, hidden from Parquet readers by its underscore) records the metrics
and the fingerprint of the inputs; a table without a matching marker is treated as
incomplete by the resumable refresh.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import storage

DEFAULT_CODEC = "zstd"
DEFAULT_LEVEL = 9
MARKER = "_ledger.json"


@dataclass
class WriteResult:
    path: str
    num_rows: int
    metrics: dict


def _writer(df: DataFrame, codec: str, level: int | None, partition_by: list[str] | None):
    w = df.write.option("compression", codec)
    if level is not None:
        if codec == "zstd":
            w = w.option("parquet.compression.codec.zstd.level", str(level))
        elif codec == "gzip":
            w = w.option("parquet.compression.codec.gzip.level", str(level))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_parquet(
    df: DataFrame,
    path: str,
    codec: str = DEFAULT_CODEC,
    level: int | None = DEFAULT_LEVEL,
    partition_by: list[str] | None = None,
    measures: dict[str, Column] | None = None,
    subfolder: str = "",
) -> WriteResult:
    """Replace the table at ``path`` with ``df`` as Parquet; return the row count and any
    extra ``measures`` observed during the same pass. ``subfolder`` is the part of the new
    table that the rows go to (``column=value``)."""
    obs = Observation(f"write-{uuid.uuid4().hex}")
    exprs = [F.count(F.lit(1)).alias("num_rows")]
    exprs += [c.alias(name) for name, c in (measures or {}).items()]
    observed = df.observe(obs, *exprs)
    spark, staged = df.sparkSession, storage.staging_path(path)
    try:
        _writer(observed, codec, level, partition_by).parquet(f"{staged}/{subfolder}".rstrip("/"))
    except BaseException:
        storage.discard(spark, staged)
        raise
    storage.put_in_place(spark, staged, path)
    metrics = dict(obs.get)
    return WriteResult(path, int(metrics.pop("num_rows")), metrics)


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str], codec: str = DEFAULT_CODEC, level: int | None = DEFAULT_LEVEL
) -> list[str]:
    """Replace those partitions of the table at ``path`` that ``df`` has rows of; return them.

    ``df`` must have all rows of each. No other file of the table is touched.
    """
    spark, staged = df.sparkSession, storage.staging_path(path)
    try:
        _writer(df, codec, level, partition_by).parquet(staged)
        return storage.put_partitions_in_place(spark, staged, path, MARKER)
    finally:
        storage.discard(spark, staged)


def write_marker(spark: SparkSession, path: str, fingerprint: str, num_rows: int, metrics: dict) -> None:
    """Record that the table at ``path`` is complete."""
    row = {"fingerprint": fingerprint, "num_rows": int(num_rows)}
    for k, v in metrics.items():
        row[k] = None if v is None else float(v)
    storage.write_text(spark, f"{path}/{MARKER}", json.dumps(row))


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The completion marker of the table at ``path``, or None when it has none."""
    text = storage.read_text(spark, f"{path}/{MARKER}")
    return None if text is None else json.loads(text)


def sink_and_read_back(
    spark: SparkSession, df: DataFrame, path: str, codec: str = DEFAULT_CODEC, level: int | None = DEFAULT_LEVEL
) -> DataFrame:
    """Write ``df`` to ``path`` (replacing what was there) and read it back."""
    write_parquet(df, path, codec, level)
    return spark.read.parquet(path)
