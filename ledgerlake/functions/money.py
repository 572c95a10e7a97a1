"""Cent-exact money arithmetic.

Row arithmetic stays in doubles, in the order the business rules state it, and is
rounded to cents half to even by scaling (``rint(x * 100) / 100``). Sums never add
doubles: each amount is turned into whole cents first, summed as a 64-bit integer and
divided once at the end, so totals are identical under any partitioning or order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c: Column | str) -> Column:
    """Round a double amount to cents, ties to even."""
    return F.rint(_col(c) * 100) / 100


def to_cents(c: Column | str) -> Column:
    """Whole cents of an amount as BIGINT (null stays null; NaN fails the job)."""
    return F.rint(_col(c) * 100).cast("bigint")


def sum_cents(c: Column | str) -> Column:
    """Aggregate: sum of the amounts in cents, 0 when every amount is null."""
    return F.coalesce(F.sum(to_cents(c)), F.lit(0).cast("bigint"))


def cents_to_amount(c: Column | str) -> Column:
    """Cents back to a double amount."""
    return _col(c).cast("double") / 100


def exact_sum(c: Column | str) -> Column:
    """Aggregate: cent-exact sum of a cent-rounded amount column, 0.0 if all null."""
    return cents_to_amount(sum_cents(c))


def mean_from_cents(cents: Column | str, count: Column | str) -> Column:
    """Mean amount from a cent total and a count; null when the count is 0."""
    return F.try_divide(cents_to_amount(cents), _col(count).cast("double"))
