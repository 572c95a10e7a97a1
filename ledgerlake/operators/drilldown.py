"""Dashboard queries over the aggregate tables: KPI tiles, selectors and drill-downs.

A period is (filter_type, year, month, week). Its values may be plain numbers or
Columns (for example a scalar subquery picking the latest year), so a default
selection stays inside one Spark plan instead of a round trip through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import cents_to_amount, exact_sum, sum_cents

TOP_CATEGORIES = 10

Value = int | Column | None


@dataclass(frozen=True)
class Period:
    filter_type: str | None = None
    year: Value = None
    month: Value = None
    week: Value = None


def _lit(v: Value) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def iso_week_bounds(year: Value, week: Value) -> tuple[Column, Column]:
    """Monday and Sunday of ISO week ``week`` of ISO week-year ``year``; null if the year
    has no such week (most years end with week 52)."""
    jan4 = F.make_date(_lit(year), F.lit(1), F.lit(4))
    monday = F.date_add(jan4, (_lit(week) - 1) * 7 - F.weekday(jan4))
    # A week belongs to the year of its Thursday.
    monday = F.when(F.year(F.date_add(monday, 3)) == _lit(year), monday)
    return monday, F.date_add(monday, 6)


def in_iso_week(date_col: Column | str, year: Value, week: Value) -> Column:
    """The date lies in the true ISO week (a range test, so it prunes Parquet row groups)."""
    monday, sunday = iso_week_bounds(year, week)
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return d.between(monday, sunday)


def period_predicate(columns: list[str], period: Period) -> Column | None:
    """Predicate for a period on a table with ``columns``; None filters nothing.

    Rules, first match wins: 'year' filters ``year`` (else ``iso_year``); 'month'
    needs year and month columns; 'week' filters ``iso_year``/``iso_week`` if the
    table has them, else the true ISO week of ``date``. Any other selection, or a
    table without the needed columns, is not filtered.
    """
    ft, y, m, w = period.filter_type, period.year, period.month, period.week
    cols = set(columns)
    if ft == "year" and y is not None:
        if "year" in cols:
            return F.col("year") == _lit(y)
        if "iso_year" in cols:
            return F.col("iso_year") == _lit(y)
    if ft == "month" and y is not None and m is not None and {"year", "month"} <= cols:
        return (F.col("year") == _lit(y)) & (F.col("month") == _lit(m))
    if ft == "week" and y is not None and w is not None:
        if {"iso_year", "iso_week"} <= cols:
            return (F.col("iso_year") == _lit(y)) & (F.col("iso_week") == _lit(w))
        if "date" in cols:
            return in_iso_week("date", y, w)
    return None


def apply_period(df: DataFrame, period: Period) -> DataFrame:
    pred = period_predicate(df.columns, period)
    return df if pred is None else df.where(pred)


def kpis(table: DataFrame, period: Period) -> DataFrame:
    """KPI tiles over ``table`` after the period filter: sales, lines, mean line
    value (0.0 when there are no lines) and number of years; zeros when empty."""
    kept = apply_period(table, period)
    agg = kept.agg(
        sum_cents("total_sales").alias("_cents"),
        F.coalesce(F.sum("num_transactions"), F.lit(0).cast("bigint")).alias("total_transactions"),
        F.count_distinct("year").alias("num_years"),
    )
    return agg.select(
        cents_to_amount("_cents").alias("total_sales"),
        "total_transactions",
        F.coalesce(
            F.try_divide(cents_to_amount("_cents"), F.col("total_transactions").cast("double")),
            F.lit(0.0),
        ).alias("avg_value"),
        "num_years",
    )


def kpi_summary(sales_yearly: DataFrame, period: Period) -> DataFrame:
    """KPIs as the dashboard shows them: from the yearly table, so only a year
    selection filters and a month or week selection shows all-time totals."""
    return kpis(sales_yearly, period)


def kpi_summary_true_period(sales_daily: DataFrame, period: Period) -> DataFrame:
    """KPIs from the daily table, so a month or ISO week selection is honoured."""
    return kpis(sales_daily, period)


def _latest_flag(df: DataFrame, col: str) -> Column:
    return F.col(col) == df.select(F.max(col)).scalar()


def available_years(sales_yearly: DataFrame) -> DataFrame:
    years = sales_yearly.select("year").distinct()
    return years.select("year", _latest_flag(years, "year").alias("is_latest"))


def available_months(sales_monthly: DataFrame, year: Value) -> DataFrame:
    months = sales_monthly.where(F.col("year") == _lit(year)).select("month").distinct()
    name = F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM")
    return months.select("month", name.alias("month_name"), _latest_flag(months, "month").alias("is_latest"))


def available_weeks(sales_weekly: DataFrame, year: Value) -> DataFrame:
    weeks = sales_weekly.where(F.col("iso_year") == _lit(year)).select("iso_week").distinct()
    return weeks.select(
        "iso_week",
        F.format_string("Week %d", F.col("iso_week")).alias("label"),
        _latest_flag(weeks, "iso_week").alias("is_latest"),
    )


def overview_years(sales_yearly: DataFrame, year: Value = None) -> DataFrame:
    df = sales_yearly if year is None else sales_yearly.where(F.col("year") == _lit(year))
    return df.select("year", "total_sales")


def overview_regions(sales_by_region: DataFrame) -> DataFrame:
    return sales_by_region.select("region", "total_sales")


def overview_categories(top_categories: DataFrame) -> DataFrame:
    return top_categories.select("category", "total_sales")


def year_series(sales_monthly: DataFrame, year: Value) -> DataFrame:
    """Monthly sales of one year; a null year gives no rows."""
    return sales_monthly.where(F.col("year") == _lit(year)).select("year_month", "total_sales")


def _by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(exact_sum("total_sales").alias("total_sales"))


def _top(df: DataFrame, key: str, n: int) -> DataFrame:
    return _by(df, key).orderBy(F.col("total_sales").desc(), F.col(key).asc_nulls_first()).limit(n)


def _year_rows(df: DataFrame, year: Value) -> DataFrame:
    return df if year is None else df.where(F.col("year") == _lit(year))


def year_regions(sales_yearly_by_region: DataFrame, year: Value = None) -> DataFrame:
    return _by(_year_rows(sales_yearly_by_region, year), "region")


def year_categories(sales_yearly_by_category: DataFrame, year: Value = None, n: int = TOP_CATEGORIES) -> DataFrame:
    return _top(_year_rows(sales_yearly_by_category, year), "category", n)


def month_rows(df: DataFrame, year: Value = None, month: Value = None) -> DataFrame:
    """Rows of a calendar month; of a calendar year without a month; all without a year."""
    if year is None:
        return df
    if month is None:
        return df.where(F.col("year") == _lit(year))
    return df.where((F.col("year") == _lit(year)) & (F.col("month") == _lit(month)))


def week_rows(df: DataFrame, year: Value = None, week: Value = None) -> DataFrame:
    """Rows of a true ISO week; of a calendar year without a week; all without a year."""
    if year is None:
        return df
    if week is None:
        return df.where(F.col("year") == _lit(year))
    return df.where(in_iso_week("date", year, week))


def month_series(sales_daily: DataFrame, year: Value = None, month: Value = None) -> DataFrame:
    return month_rows(sales_daily, year, month).select("date", "total_sales")


def month_regions(sales_daily_by_region: DataFrame, year: Value = None, month: Value = None) -> DataFrame:
    return _by(month_rows(sales_daily_by_region, year, month), "region")


def month_categories(
    sales_daily_by_category: DataFrame, year: Value = None, month: Value = None, n: int = TOP_CATEGORIES
) -> DataFrame:
    return _top(month_rows(sales_daily_by_category, year, month), "category", n)


def week_series(sales_daily: DataFrame, year: Value = None, week: Value = None) -> DataFrame:
    return week_rows(sales_daily, year, week).select("date", "total_sales")


def week_regions(sales_daily_by_region: DataFrame, year: Value = None, week: Value = None) -> DataFrame:
    return _by(week_rows(sales_daily_by_region, year, week), "region")


def week_categories(
    sales_daily_by_category: DataFrame, year: Value = None, week: Value = None, n: int = TOP_CATEGORIES
) -> DataFrame:
    return _top(week_rows(sales_daily_by_category, year, week), "category", n)
