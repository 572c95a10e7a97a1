"""Summary report and dashboard queries computed from a landing folder.

Each plan builds the aggregate table it needs from the landing tables and applies
the report or drill-down on top. Drill-downs use the dashboard's default selection:
the latest year, and within it the latest month or week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import drilldown as dd
from ledgerlake.operators import gold, report
from ledgerlake.plans.common import enriched_from_landing
from ledgerlake.session import new_work_dir
from ledgerlake.sources.landing import table_path


def _gold(enriched: DataFrame, name: str) -> DataFrame:
    return gold.aggregate_lines(enriched, name)


# ---------------------------------------------------------------- summary report


def report_overall(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Headline figures: total sales, lines, mean line value, regions, stores."""
    e = enriched_from_landing(spark, landing_dir)
    return report.overall(_gold(e, "sales_by_region"))


def report_top_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five regions with the highest sales and their share of all sales."""
    e = enriched_from_landing(spark, landing_dir)
    return report.top_regions(_gold(e, "sales_by_region"))


def report_top_categories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five best-selling categories."""
    e = enriched_from_landing(spark, landing_dir)
    return report.top_categories(_gold(e, "top_categories"))


def report_best_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The day with the highest sales."""
    e = enriched_from_landing(spark, landing_dir)
    return report.best_day(_gold(e, "sales_daily"))


def report_worst_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The day with the lowest sales among days with lines."""
    e = enriched_from_landing(spark, landing_dir)
    return report.worst_day(_gold(e, "sales_daily"))


def report_avg_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean daily sales over days with lines."""
    e = enriched_from_landing(spark, landing_dir)
    return report.avg_daily(_gold(e, "sales_daily"))


def report_peak_hours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five busiest hours of the day by sales, with a time-slot label."""
    e = enriched_from_landing(spark, landing_dir)
    return report.peak_hours(e)


def report_discounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean discount, total discount and share of discounted lines."""
    e = enriched_from_landing(spark, landing_dir)
    return report.discounts(e)


# ---------------------------------------------------------------- dashboard


def small_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """An aggregate table, written once: choosing the period and answering the query then
    both read the small table, and the till lines are read a single time."""
    path = table_path(new_work_dir(spark, "dashboard"), name)
    _gold(enriched_from_landing(spark, landing_dir), name).write.parquet(path)
    return spark.read.parquet(path)


def latest_period(table: DataFrame, part: str) -> tuple[int, int]:
    """The latest year of a table and its latest month or ISO week; zeros if it is empty."""
    if "date" in table.columns:
        year, value = F.year("date"), F.month("date") if part == "month" else F.weekofyear("date")
    else:
        year, value = F.col("year"), F.col("month") if part == "month" else F.lit(0)
    row = table.agg(F.max(F.struct(year.alias("year"), value.alias("part"))).alias("latest")).first()
    return (row["latest"]["year"], row["latest"]["part"]) if row["latest"] else (0, 0)


def _latest_year(table: DataFrame, column: str = "year") -> int:
    return table.agg(F.max(column)).first()[0] or 0


def kpi_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """KPI tiles for the latest year, read from the yearly table."""
    yearly = small_table(spark, landing_dir, "sales_yearly")
    return dd.kpi_summary(yearly, dd.Period("year", _latest_year(yearly)))


def kpi_summary_true_period(spark: SparkSession, landing_dir: str) -> DataFrame:
    """KPI tiles for the latest ISO week of the latest year, read from the daily table."""
    daily = small_table(spark, landing_dir, "sales_daily")
    year, week = latest_period(daily, "week")
    return dd.kpi_summary_true_period(daily, dd.Period("week", year, None, week))


def available_years(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Years for the year selector, the latest flagged."""
    e = enriched_from_landing(spark, landing_dir)
    return dd.available_years(_gold(e, "sales_yearly"))


def available_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Months of the latest year for the month selector."""
    monthly = small_table(spark, landing_dir, "sales_monthly")
    return dd.available_months(monthly, _latest_year(monthly))


def available_weeks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weeks of the latest year for the week selector."""
    weekly = small_table(spark, landing_dir, "sales_weekly")
    return dd.available_weeks(weekly, _latest_year(weekly, "iso_year"))


def overview_years(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per year for the overview chart (all years)."""
    e = enriched_from_landing(spark, landing_dir)
    return dd.overview_years(_gold(e, "sales_yearly"))


def overview_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All-time sales per region."""
    e = enriched_from_landing(spark, landing_dir)
    return dd.overview_regions(_gold(e, "sales_by_region"))


def overview_categories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All-time sales of the top categories."""
    e = enriched_from_landing(spark, landing_dir)
    return dd.overview_categories(_gold(e, "top_categories"))


def year_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly sales of the latest year."""
    table = small_table(spark, landing_dir, "sales_monthly")
    return dd.year_series(table, _latest_year(table))


def year_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per region within the latest year."""
    table = small_table(spark, landing_dir, "sales_yearly_by_region")
    return dd.year_regions(table, _latest_year(table))


def year_categories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten best-selling categories within the latest year."""
    table = small_table(spark, landing_dir, "sales_yearly_by_category")
    return dd.year_categories(table, _latest_year(table))


def month_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily sales within the latest month."""
    table = small_table(spark, landing_dir, "sales_daily")
    return dd.month_series(table, *latest_period(table, "month"))


def month_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per region within the latest month."""
    table = small_table(spark, landing_dir, "sales_daily_by_region")
    return dd.month_regions(table, *latest_period(table, "month"))


def month_categories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten best-selling categories within the latest month."""
    table = small_table(spark, landing_dir, "sales_daily_by_category")
    return dd.month_categories(table, *latest_period(table, "month"))


def week_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily sales within the latest ISO week of the latest year."""
    table = small_table(spark, landing_dir, "sales_daily")
    return dd.week_series(table, *latest_period(table, "week"))


def week_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per region within the latest ISO week of the latest year."""
    table = small_table(spark, landing_dir, "sales_daily_by_region")
    return dd.week_regions(table, *latest_period(table, "week"))


def week_categories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten best-selling categories within the latest ISO week of the latest year."""
    table = small_table(spark, landing_dir, "sales_daily_by_category")
    return dd.week_categories(table, *latest_period(table, "week"))
