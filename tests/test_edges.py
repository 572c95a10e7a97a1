"""Edge cases of the dashboard and aggregate rules on small made-up tables."""

import datetime as dt

from ledgerlake import schemas
from ledgerlake.functions import calendar as cal
from ledgerlake.operators import drilldown as dd
from ledgerlake.operators import gold, report


def _yearly(spark, rows):
    return spark.createDataFrame(rows, gold.gold_schema_ddl("sales_yearly"))


def test_kpis_are_zero_on_empty_input(spark):
    empty = _yearly(spark, [])
    row = dd.kpi_summary(empty, dd.Period("year", 2024)).first()
    assert tuple(row) == (0.0, 0, 0.0, 0)
    daily = spark.createDataFrame([], gold.gold_schema_ddl("sales_daily"))
    assert tuple(dd.kpi_summary_true_period(daily, dd.Period("week", 2024, None, 1)).first()) == (0.0, 0, 0.0, 0)


def test_month_selection_on_yearly_table_shows_all_time(spark):
    yearly = _yearly(spark, [(2023, 10.0, 2, 5.0, 1, 1), (2024, 30.0, 3, 10.0, 2, 2)])
    row = dd.kpi_summary(yearly, dd.Period("month", 2024, 5)).first()
    assert tuple(row) == (40.0, 5, 8.0, 2)
    row = dd.kpi_summary(yearly, dd.Period("year", 2024)).first()
    assert tuple(row) == (30.0, 3, 10.0, 1)


def test_true_period_kpis_follow_iso_weeks(spark):
    days = [(2024, 12, dt.date(2024, 12, 30), 5.0, 1, 5.0, 1), (2025, 1, dt.date(2025, 1, 5), 7.0, 2, 3.5, 1),
            (2025, 1, dt.date(2025, 1, 6), 100.0, 1, 100.0, 1)]
    daily = spark.createDataFrame(days, gold.gold_schema_ddl("sales_daily"))
    row = dd.kpi_summary_true_period(daily, dd.Period("week", 2025, None, 1)).first()
    assert tuple(row) == (12.0, 3, 4.0, 2)
    assert sorted(r["date"] for r in dd.week_series(daily, 2025, 1).collect()) == [dt.date(2024, 12, 30), dt.date(2025, 1, 5)]


def test_tenth_place_tie_is_broken_by_name(spark):
    # Eleven made-up categories; the last two share the tenth-largest total.
    rows = [(f"C{i:02d}", float(100 - i), 1, 1, float(100 - i)) for i in range(9)]
    rows += [("Zeta", 50.0, 1, 1, 50.0), ("Alpha", 50.0, 1, 1, 50.0)]
    table = spark.createDataFrame(rows, gold.gold_schema_ddl("top_categories"))
    top = dd.overview_categories(table)
    assert top.count() == 11
    kept = {r["category"] for r in report.top_categories(table, n=10).collect()}
    assert "Alpha" in kept and "Zeta" not in kept


def test_empty_facts_give_empty_typed_aggregates(spark):
    empty = spark.createDataFrame([], schemas.struct(schemas.ENRICHED_DDL))
    for name in gold.GOLD_SPECS:
        out = gold.aggregate_lines(empty, name)
        assert out.count() == 0
        assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out.schema.fields) == gold.gold_schema_ddl(name)
    region = gold.aggregate_lines(empty, "sales_by_region")
    assert tuple(report.overall(region).first()) == (0.0, 0, None, 0, 0)
    assert report.avg_daily(gold.aggregate_lines(empty, "sales_daily")).first()[0] is None


def test_landing_timestamps_keep_their_wall_clock(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from ledgerlake.sources.landing import read_landing

    when = [dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 12, 31, 23, 59, 59)]
    # Made-up till lines written with UTC-adjusted timestamps and an extra column.
    table = pa.table(
        {
            "transaction_id": pa.array([1, 2], pa.int64()),
            "store_id": pa.array([1, None], pa.int64()),
            "product_id": pa.array([5, 6], pa.int64()),
            "transaction_datetime": pa.array(when, pa.timestamp("us", tz="UTC")),
            "quantity": pa.array([1, 2], pa.int64()),
            "discount_percent": pa.array([0.0, None], pa.float64()),
            "payment_method": pa.array(["Bar", None]),
            "received_at": pa.array(when, pa.timestamp("us", tz="UTC")),
            "till_no": pa.array([7, 8], pa.int32()),
        }
    )
    folder = tmp_path / "landing"
    folder.mkdir()
    pq.write_table(table, str(folder / "pos_transactions.parquet"))
    df = read_landing(spark, str(folder), "pos_transactions")
    assert df.columns[-1] == "till_no" and df.schema["transaction_datetime"].dataType.simpleString() == "timestamp_ntz"
    assert sorted(r["transaction_datetime"] for r in df.collect()) == when


def test_a_week_that_a_year_lacks_holds_no_days(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2019-12-01', DATE'2026-01-31')) AS date")
    found = {
        (year, week): [r["date"].isocalendar()[:2] for r in days.where(dd.in_iso_week("date", year, week)).collect()]
        for year, week in ((2021, 53), (2020, 53), (2025, 1))
    }
    assert found == {(2021, 53): [], (2020, 53): [(2020, 53)] * 7, (2025, 1): [(2025, 1)] * 7}


def test_cut_off_times_do_not_depend_on_the_time_zone(spark):
    moment = dt.datetime(2025, 12, 1, 0, 30, 0, 250000)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(cal.wall_clock(moment)).first()[0] == moment
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
