"""Hourly calendar, public holidays, expected till traffic and yearly quotas.

These describe when lines are rung up: a calendar of hours, a holiday flag, the
share of a year's traffic expected in each hour (opening-hour curves, season and
holidays), the split of a line total over years with linear growth, and weighted
sampling of timestamps from those shares.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import calendar as cal
from ledgerlake.functions.random import uniform

# Hourly traffic weights as (first hour, last hour, weight), Monday to Friday.
WEEKDAY_HOUR_WEIGHTS = [
    (0, 6, 0.05),
    (7, 8, 0.5),
    (9, 10, 0.6),
    (11, 13, 0.8),
    (14, 16, 0.9),
    (17, 18, 1.0),
    (19, 20, 0.6),
    (21, 23, 0.1),
]
# Hourly traffic weights on Saturday and Sunday.
WEEKEND_HOUR_WEIGHTS = [
    (0, 7, 0.05),
    (8, 9, 0.3),
    (10, 11, 0.7),
    (12, 15, 1.0),
    (16, 17, 0.8),
    (18, 19, 0.5),
    (20, 23, 0.1),
]
# Seasonal multiplier, January to December.
SEASON_MULTIPLIERS = [0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.15, 1.10, 1.05, 1.10, 1.20, 1.40]
# Raw weight of any hour of a public holiday.
HOLIDAY_WEIGHT = 0.1
DEFAULT_GROWTH = 0.15
# Year totals of raw weights are summed as integers in this unit.
WEIGHT_SCALE = 1e9
# Buckets per year used to join uniform draws to the hourly CDF by equality.
SAMPLE_BUCKETS = 4096


def _per_hour(ranges: list[tuple[int, int, float]]) -> list[float]:
    out = [0.0] * 24
    for first, last, w in ranges:
        for h in range(first, last + 1):
            out[h] = w
    return out


def _ntz(value: dt.date | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.lit(f"{value.isoformat()} 00:00:00").cast("timestamp_ntz")


def date_span(transactions: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last calendar date of ``transaction_datetime`` (one small aggregate)."""
    row = transactions.agg(
        F.min(F.to_date("transaction_datetime")).alias("lo"), F.max(F.to_date("transaction_datetime")).alias("hi")
    ).first()
    return row["lo"], row["hi"]


def hourly_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per wall-clock hour from ``start`` 00:00 through ``end`` 00:00."""
    n_hours = (end - start).days * 24 + 1
    hours = spark.range(0, max(n_hours, 0)).select(
        F.timestamp_add("HOUR", F.col("id"), _ntz(start)).alias("hour_start")
    )
    return hours.select(
        "hour_start",
        F.to_date("hour_start").alias("date"),
        F.year("hour_start").cast("int").alias("year"),
        F.month("hour_start").cast("int").alias("month"),
        F.hour("hour_start").cast("int").alias("hour"),
        cal.iso_weekday("hour_start").alias("weekday"),
        (cal.iso_weekday("hour_start") >= 6).alias("is_weekend"),
    )


def holiday_flag(transactions: DataFrame) -> DataFrame:
    """Every calendar date with till lines, flagged as public holiday or not."""
    dates = transactions.select(F.to_date("transaction_datetime").alias("date")).distinct()
    return dates.select("date", cal.is_holiday("date").alias("is_holiday"))


def traffic_weights(
    calendar: DataFrame, holidays: bool = True, seasonality: bool = True, peak_multiplier: float = 1.0
) -> DataFrame:
    """Expected share of a year's traffic in each hour of the calendar.

    The raw weight of an hour is 0.1 on a holiday (when holidays are on), else the
    opening-hour weight of its weekday type times the peak multiplier times the
    month's season (1 when seasonality is off); weights are then divided by their
    year's sum. Year sums come from an aggregate with one row per year.
    """
    weekday = F.array(*[F.lit(w) for w in _per_hour(WEEKDAY_HOUR_WEIGHTS)])
    weekend = F.array(*[F.lit(w) for w in _per_hour(WEEKEND_HOUR_WEIGHTS)])
    season = F.array(*[F.lit(m) for m in SEASON_MULTIPLIERS])
    idx = (F.col("hour") + 1).cast("int")
    hour_w = F.when(F.col("is_weekend"), F.element_at(weekend, idx)).otherwise(F.element_at(weekday, idx))
    month_w = F.element_at(season, F.col("month").cast("int")) if seasonality else F.lit(1.0)
    holiday = cal.is_holiday("date")
    normal = hour_w * F.lit(float(peak_multiplier)) * month_w
    raw = F.when(holiday, F.lit(HOLIDAY_WEIGHT)).otherwise(normal) if holidays else normal
    hours = calendar.select("hour_start", "year", holiday.alias("is_holiday"), raw.alias("raw_weight"))
    # The year total is summed in units of 1e-9, so it is the same whatever the
    # partitioning and order of the hours; the sampling CDF depends on it.
    totals = hours.groupBy("year").agg(
        (F.sum(F.rint(F.col("raw_weight") * WEIGHT_SCALE).cast("bigint")).cast("double") / WEIGHT_SCALE).alias(
            "_year_total"
        )
    )
    # One row per calendar year, so the broadcast is tiny.
    return hours.join(F.broadcast(totals), "year").select(
        "hour_start", "year", "is_holiday", "raw_weight", (F.col("raw_weight") / F.col("_year_total")).alias("weight")
    )


def growth_allocation(
    spark: SparkSession, n: int, first_year: int, last_year: int, growth: float = DEFAULT_GROWTH
) -> DataFrame:
    """Split ``n`` lines over the years with multipliers 1 + i * growth: each year
    gets floor(n * multiplier / sum), the last year also the remainder."""
    k = last_year - first_year + 1
    total = sum(1 + i * growth for i in range(k))
    years = spark.range(first_year, last_year + 1, numPartitions=1).select(F.col("id").cast("int").alias("year"))
    base = years.select(
        "year",
        (F.lit(1.0) + (F.col("year") - first_year).cast("double") * F.lit(growth)).alias("multiplier"),
    ).withColumn("_quota", F.floor(F.lit(n) * (F.col("multiplier") / F.lit(total))).cast("bigint"))
    remainder = base.select(F.lit(n) - F.sum("_quota")).scalar()
    quota = F.when(F.col("year") == last_year, F.col("_quota") + remainder).otherwise(F.col("_quota"))
    return base.select("year", "multiplier", quota.cast("bigint").alias("quota"))


def _year_of_draw(quotas: list[tuple[int, int]]) -> Column:
    """Year of draw_id 1..n when years take consecutive id ranges of their quota."""
    expr = None
    upper = 0
    for year, quota in quotas:
        upper += quota
        cond = F.col("draw_id") <= F.lit(upper)
        expr = F.when(cond, F.lit(year)) if expr is None else expr.when(cond, F.lit(year))
    return (expr if expr is not None else F.lit(None)).cast("int")


def hourly_cdf(weights: DataFrame, buckets: int = SAMPLE_BUCKETS) -> DataFrame:
    """Per year, each hour's slice [lo, hi) of the unit interval, exploded over the
    fixed-width buckets it touches so draws find their hour by an equi-join.

    The window per year holds one row per hour of that year (at most 8784)."""
    ordered = Window.partitionBy("year").orderBy("hour_start")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    last = Window.partitionBy("year")
    cdf = weights.select(
        "year",
        "hour_start",
        F.sum("weight").over(running).alias("_hi"),
        F.max("hour_start").over(last).alias("_last_hour"),
    )
    # lo is the previous hour's hi, so the slices tile [0, 1) without gaps.
    cdf = cdf.select(
        "year",
        "hour_start",
        F.coalesce(F.lag("_hi").over(ordered), F.lit(0.0)).alias("lo"),
        F.when(F.col("hour_start") == F.col("_last_hour"), F.lit(1.0)).otherwise(F.col("_hi")).alias("hi"),
    ).where(F.col("hi") > F.col("lo"))
    first_bucket = F.floor(F.col("lo") * buckets).cast("int")
    last_bucket = F.least(F.floor(F.col("hi") * buckets).cast("int"), F.lit(buckets - 1))
    return cdf.select(
        "year", "hour_start", "lo", "hi", F.explode(F.sequence(first_bucket, last_bucket)).alias("bucket")
    )


def weighted_sample(
    spark: SparkSession,
    weights: DataFrame,
    quotas: DataFrame,
    seed: int,
    buckets: int = SAMPLE_BUCKETS,
    partitions: int | None = None,
) -> DataFrame:
    """Draw each year's quota of timestamps from the hourly weights, with replacement.

    draw_id runs 1..n over the years in order. Each draw picks an hour of its year
    with probability equal to the hour's weight (zero-weight hours never), then a
    uniform minute and second. The CDF table has one row per hour and bucket of the
    calendar span, a size fixed by the span, so it is broadcast.
    """
    quota_rows = [(r["year"], int(r["quota"])) for r in quotas.orderBy("year").collect()]
    n = sum(q for _, q in quota_rows)
    draws = spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("draw_id"))
    u = uniform(seed, "hour", "draw_id")
    draws = draws.select("draw_id", _year_of_draw(quota_rows).alias("year"), u.alias("_u"))
    draws = draws.withColumn("bucket", F.least(F.floor(F.col("_u") * buckets).cast("int"), F.lit(buckets - 1)))
    cdf = F.broadcast(hourly_cdf(weights, buckets))
    hit = draws.join(
        cdf,
        (draws["year"] == cdf["year"])
        & (draws["bucket"] == cdf["bucket"])
        & (draws["_u"] >= cdf["lo"])
        & (draws["_u"] < cdf["hi"]),
        "inner",
    )
    minute = F.floor(uniform(seed, "minute", "draw_id") * 60).cast("int")
    second = F.floor(uniform(seed, "second", "draw_id") * 60).cast("int")
    drawn_at = F.timestamp_add("SECOND", minute * 60 + second, F.col("hour_start"))
    return hit.select("draw_id", draws["year"], drawn_at.alias("drawn_at"))


def poisson_clipped_outcomes(mean: float, low: int, high: int) -> list[tuple[int, float]]:
    """(value, probability) of a Poisson(mean) count clipped to [low, high]."""
    probs = [math.exp(-mean) * mean**k / math.factorial(k) for k in range(high + 1)]
    out = [(low, sum(probs[: low + 1]))]
    out += [(k, probs[k]) for k in range(low + 1, high)]
    out.append((high, 1.0 - sum(p for _, p in out)))
    return out
