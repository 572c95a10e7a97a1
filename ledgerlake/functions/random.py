"""Reproducible per-row random draws.

A draw is a hash of (seed, tag, row key), so the same seed gives the same value for
the same row under any partitioning, cluster size or retry; ``rand(seed)`` depends
on the partition layout and would not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) for each row, from 53 bits of xxhash64."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, tag: str, low: int, high: int, *keys: Column | str) -> Column:
    """A uniform integer in [low, high] (both included)."""
    return (F.lit(low) + F.floor(uniform(seed, tag, *keys) * (high - low + 1))).cast("bigint")


def pick(values: list, u: Column) -> Column:
    """The element of ``values`` selected by a uniform draw ``u``, equally likely."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def choose(u: Column, outcomes: list[tuple[object, float]]) -> Column:
    """Inverse-CDF choice: ``outcomes`` are (value, probability); the last one takes
    whatever probability is left."""
    expr = None
    cumulative = 0.0
    for value, p in outcomes[:-1]:
        cumulative += p
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(outcomes[-1][0])
    return last if expr is None else expr.otherwise(last)
