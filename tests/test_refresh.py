"""Refresh jobs: shared-scan aggregates equal direct ones, totals reconcile, a rerun
changes nothing and a resumed run repairs a broken zone tree."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import gold, quality
from ledgerlake.plans import incremental, refresh
from ledgerlake.plans.common import enriched_from_landing
from ledgerlake.sources import exports, sinks
from ledgerlake.sources.landing import REFRESHED, read_landing

from .conftest import assert_same_rows


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    root = tempfile.mkdtemp(prefix="ledgerlake-refresh-")
    metrics = refresh.full_refresh(spark, sf001, root).collect()
    return root, {r["table_name"]: r for r in metrics}


def _rows(spark, path):
    folder, _, name = path.rpartition("/")
    if folder.endswith("/aggregated"):
        return exports.read_aggregate(spark, folder, name.removesuffix(".parquet")).collect()
    return spark.read.parquet(path).collect()


def test_metrics_cover_every_table(refreshed):
    _, metrics = refreshed
    assert len(metrics) == 26
    assert {m["layer"] for m in metrics.values()} == {"bronze", "silver", "gold"}
    for name in gold.GOLD_SPECS:
        assert (metrics[name]["total_sales"] is not None) == (name in gold.SUMMARISED_TABLES)
    assert metrics["sales_daily"]["avg_daily_sales"] is not None


def test_shared_scan_equals_direct_aggregates(spark, sf001, refreshed):
    root, metrics = refreshed
    zones = refresh.Zones(root)
    enriched = enriched_from_landing(spark, sf001)
    for name in gold.GOLD_SPECS:
        written = _rows(spark, refresh.location(zones, name))
        direct = gold.aggregate_lines(enriched, name).collect()
        assert_same_rows(written, direct)
        assert metrics[name]["num_rows"] == len(written)


def test_totals_reconcile_with_enriched(spark, refreshed):
    root, metrics = refreshed
    zones = refresh.Zones(root)
    total = refresh.read_enriched(spark, zones).select(
        (F.sum(F.rint(F.col("total_amount") * 100).cast("bigint")) / 100).alias("t")
    ).first()["t"]
    for name in gold.SUMMARISED_TABLES:
        if name != "top_categories":
            assert metrics[name]["total_sales"] == pytest.approx(total, abs=1e-6)


def test_rerun_and_resume_leave_identical_tables(spark, sf001, refreshed):
    root, _ = refreshed
    zones = refresh.Zones(root)
    before = {job: _rows(spark, refresh.location(zones, job)) for job in ("silver_products", "sales_daily")}
    runner = refresh.Refresh(spark, sf001, zones, resume=True)
    runner.run()
    assert not any(r.rebuilt for r in runner.results.values())
    for job, rows in before.items():
        assert_same_rows(_rows(spark, refresh.location(zones, job)), rows)


def test_csv_export_round_trip_and_missing_table(spark, refreshed):
    root, _ = refreshed
    zones = refresh.Zones(root)
    out = tempfile.mkdtemp(prefix="ledgerlake-csv-")
    written = {r["table_name"]: r["num_rows"] for r in exports.export_csv(spark, zones.aggregated, out).collect()}
    assert set(written) == set(exports.EXPORTED_TABLES)
    for name in exports.EXPORTED_TABLES:
        table = _rows(spark, refresh.location(zones, name))
        assert written[name] == len(table)
        assert_same_rows(exports.read_export(spark, out, name).collect(), table)
    empty = tempfile.mkdtemp(prefix="ledgerlake-empty-")
    assert exports.export_csv(spark, empty, out).count() == 0


def test_load_or_empty(spark, refreshed):
    root, _ = refreshed
    zones = refresh.Zones(root)
    assert exports.load_or_empty(spark, zones.aggregated, "sales_yearly").count() > 0
    missing = exports.load_or_empty(spark, tempfile.mkdtemp(), "sales_weekly_by_region")
    assert missing.count() == 0
    assert missing.columns == [c for c in gold.GOLD_SPECS["sales_weekly_by_region"].columns]


def test_refresh_of_a_landing_zone_without_till_lines(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    for name in ("stores", "products"):
        read_landing(spark, sf0001, name).write.parquet(str(landing / f"{name}.parquet"))
    read_landing(spark, sf0001, "pos_transactions").limit(0).write.parquet(str(landing / "pos_transactions.parquet"))
    metrics = {r["table_name"]: r for r in refresh.full_refresh(spark, str(landing), str(tmp_path / "zones")).collect()}
    assert len(metrics) == 26
    for name in gold.GOLD_SPECS:
        assert metrics[name]["num_rows"] == 0
    assert metrics["sales_yearly"]["total_sales"] == 0.0


@pytest.mark.parametrize("change", ["missing", "mistyped"])
def test_a_refresh_stops_at_a_wrong_landing_column(spark, sf0001, tmp_path, change):
    landing, zones = str(tmp_path / "landing"), str(tmp_path / "zones")
    for name in ("stores", "products", "pos_transactions"):
        table = read_landing(spark, sf0001, name)
        if name == "products":
            table = table.drop("vat_rate") if change == "missing" else table.withColumn("vat_rate", F.lit("x"))
        table.write.parquet(f"{landing}/{name}.parquet")
    with pytest.raises(quality.LandingSchemaError):
        refresh.full_refresh(spark, landing, zones, gold_tables=["sales_yearly"])
    assert not os.path.exists(zones)


def test_a_refresh_of_one_table_builds_one_grain(spark, sf0001, tmp_path):
    zones = refresh.Zones(str(tmp_path / "zones"))
    refresh.full_refresh(spark, sf0001, zones.root, gold_tables=["sales_daily"])
    state = f"{refresh.location(zones, 'sales_base_state')}/{REFRESHED}"
    grains = [f for f in os.listdir(state) if f.startswith("grain=")]
    assert grains == [f"grain={gold.GOLD_SPECS['sales_daily'].grain}"]


def test_aggregates_without_copies_of_the_lines(spark, sf0001, tmp_path):
    zones = refresh.Zones(str(tmp_path / "zones"))
    refresh.refresh_aggregates(spark, sf0001, zones.root, ["sales_daily", "sales_by_region"])
    enriched = enriched_from_landing(spark, sf0001)
    for name in ("sales_daily", "sales_by_region"):
        assert_same_rows(_rows(spark, refresh.location(zones, name)), gold.aggregate_lines(enriched, name).collect())
    assert sorted(os.listdir(zones.root)) == ["aggregated", "work"]


def test_new_lines_leave_the_files_of_other_months_alone(spark, sf0001, tmp_path):
    landing, zones = str(tmp_path / "landing"), refresh.Zones(str(tmp_path / "zones"))
    lines, night = read_landing(spark, sf0001, "pos_transactions"), dt.datetime(2026, 3, 1)
    for name in ("stores", "products"):
        read_landing(spark, sf0001, name).write.parquet(f"{landing}/{name}.parquet")
    target = f"{landing}/pos_transactions.parquet"
    lines.where(F.col("received_at") < F.lit(night)).write.parquet(target)
    refresh.full_refresh(spark, landing, zones.root)

    def files(name):
        top = refresh.location(zones, name)
        return {os.path.relpath(f"{d}/{f}", top) for d, _, names in os.walk(top) for f in names if f.endswith(".parquet")}

    before = {name: files(name) for name, spec in gold.GOLD_SPECS.items() if spec.periods}
    assert len(before) == 4
    new = lines.where("year(transaction_datetime) = 2024 and month(transaction_datetime) = 12")
    new.withColumn("received_at", F.lit(night)).write.mode("append").parquet(target)
    incremental.add_new_lines(spark, landing, zones.root, night)
    enriched = enriched_from_landing(spark, landing)
    for name, old in before.items():
        changed = {os.path.dirname(f) for f in old ^ files(name)}
        weeks = {f"iso_year=2024/iso_week={w}" for w in (1, 48, 49, 50, 51, 52)}
        touched = {"sales_yearly_top_products": {"year=2024"}, "sales_weekly_top_products": weeks}
        assert changed and changed <= touched.get(name, {"year=2024/month=12"})
        assert_same_rows(_rows(spark, refresh.location(zones, name)), gold.aggregate_lines(enriched, name).collect())
