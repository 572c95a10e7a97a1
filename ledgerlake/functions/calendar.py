"""Calendar parts, ISO weeks, public holidays and labels as Column expressions.

All timestamps are wall-clock TIMESTAMP_NTZ values, so none of these depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(moment: dt.datetime) -> Column:
    """A time without zone, as it reads."""
    return F.lit(moment.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def iso_weekday(c: Column | str) -> Column:
    """Weekday 1 = Monday to 7 = Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number 1..53."""
    return F.weekofyear(_col(c)).cast("int")


def iso_week_year(c: Column | str) -> Column:
    """ISO-8601 week-based year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def year_month(c: Column | str) -> Column:
    """Year and month as 'yyyy-MM' text."""
    return F.date_format(_col(c), "yyyy-MM")


# Discount bands, first match wins: exactly 0, then upper bounds; anything else,
# null included, is the top band.
DISCOUNT_BANDS = [
    (0.0, "No Discount", "eq"),
    (0.10, "1-10%", "le"),
    (0.20, "11-20%", "le"),
    (0.30, "21-30%", "le"),
]
DISCOUNT_TOP_BAND = "30%+"


def discount_bucket(c: Column | str = "discount_percent") -> Column:
    """Discount band of a discount fraction; negative falls in '1-10%', null in '30%+'."""
    c = _col(c)
    expr = None
    for bound, label, op in DISCOUNT_BANDS:
        cond = (c == F.lit(bound)) if op == "eq" else (c <= F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DISCOUNT_TOP_BAND))


# Public holidays: fixed (month, day) dates of every year.
FIXED_HOLIDAYS = [(1, 1), (5, 1), (10, 3), (12, 25), (12, 26)]
# Easter Sundays of the years that carry movable holidays (2020 to 2025 only).
EASTER_SUNDAYS = ["2020-04-12", "2021-04-04", "2022-04-17", "2023-04-09", "2024-03-31", "2025-04-20"]
# Movable holidays as offsets in days from Easter Sunday: Good Friday, Easter
# Sunday, Easter Monday.
EASTER_OFFSETS = [-2, 0, 1]


def movable_holidays() -> list[dt.date]:
    out = []
    for sunday in EASTER_SUNDAYS:
        base = dt.date.fromisoformat(sunday)
        out.extend(base + dt.timedelta(days=k) for k in EASTER_OFFSETS)
    return sorted(out)


def is_holiday(c: Column | str) -> Column:
    """True on a public holiday of the chain's home market; never null for a date."""
    d = F.to_date(_col(c))
    fixed = F.lit(False)
    for month, day in FIXED_HOLIDAYS:
        fixed = fixed | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    movable = d.isin([F.lit(x) for x in movable_holidays()])
    return F.when(d.isNull(), F.lit(None).cast("boolean")).otherwise(fixed | movable)


def hour_slot_label(c: Column | str) -> Column:
    """'HH:00-HH:00' for an hour of the day; hour 23 ends at '24:00'."""
    h = _col(c)
    return F.format_string("%02d:00-%02d:00", h, h + 1)


def ean13_check_digit(first12: Column) -> Column:
    """Check digit of twelve ASCII digits, weights 1, 3, 1, 3, ... from the left."""
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.lit(12)),
        F.lit(0),
        lambda acc, i: acc
        + F.substring(first12, i, 1).cast("int") * F.when(i % 2 == 1, F.lit(1)).otherwise(F.lit(3)),
    )
    return ((F.lit(10) - weighted % 10) % 10).cast("int")


def ean13_for_id(c: Column | str) -> Column:
    """Standard barcode of a product id: '400', id mod 10^4 (4 digits), id mod 10^5
    (5 digits), check digit. Codes repeat every 100000 ids."""
    pid = _col(c)
    first12 = F.format_string(
        "400%04d%05d", F.pmod(pid, F.lit(10_000)), F.pmod(pid, F.lit(100_000))
    )
    return F.concat(first12, ean13_check_digit(first12).cast("string"))
