"""Compacted files hold the same lines, in even parts that a month or region rarely meets."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import compaction, incremental, refresh
from ledgerlake.plans.common import enriched_from_landing
from ledgerlake.sources.landing import read_landing

from .conftest import assert_same_rows


@pytest.mark.parametrize("most_files", [64, 30])
def test_few_even_files(spark, sf001, tmp_path, most_files):
    zones = refresh.Zones(str(tmp_path / "zones"))
    refresh.full_refresh(spark, sf001, zones.root, gold_tables=[])
    before = refresh.read_enriched(spark, zones).collect()
    files = compaction.compact_enriched(spark, zones, most_files).collect()
    assert_same_rows(refresh.read_enriched(spark, zones).collect(), before)
    assert [f.file_no for f in files] == list(range(1, len(files) + 1)) and len(files) <= most_files
    assert max(f.num_rows for f in files) <= 3 * len(before) / len(files)
    months = {(r.year, r.month) for r in before}
    touched = sum((f.first_date.year, f.first_date.month) <= m <= (f.last_date.year, f.last_date.month) for m in months for f in files)
    assert touched <= 0.25 * len(files) * len(months)
    regions = {r.region for r in before} - {None}
    touched = sum(f.first_region is not None and f.first_region <= r <= f.last_region for r in regions for f in files)
    assert touched <= 0.25 * len(files) * len(regions)


def test_deliveries_after_and_before_a_compaction(spark, sf0001, tmp_path):
    landing, zones, night = str(tmp_path / "landing"), refresh.Zones(str(tmp_path / "zones")), dt.datetime(2025, 6, 1)
    for name in ("stores", "products"):
        read_landing(spark, sf0001, name).write.parquet(f"{landing}/{name}.parquet")
    lines, target = read_landing(spark, sf0001, "pos_transactions"), f"{landing}/pos_transactions.parquet"
    lines.where(F.col("received_at") < F.lit(night)).write.parquet(target)
    refresh.full_refresh(spark, landing, zones.root, gold_tables=["sales_yearly"])
    compaction.compact_enriched(spark, zones)
    lines.where(F.col("received_at") >= F.lit(night)).write.mode("append").parquet(target)
    incremental.add_new_lines(spark, landing, zones.root, night)
    compaction.compact_enriched(spark, zones)
    assert_same_rows(refresh.read_enriched(spark, zones).collect(), enriched_from_landing(spark, landing).collect())
    with pytest.raises(ValueError):  # it would be added twice
        incremental.add_new_lines(spark, landing, zones.root, night)


def test_ranges_of_files_are_found_without_sorting_their_lines(spark, tmp_path, capsys):
    path = str(tmp_path / "lines")
    for rows in ([(1, "South"), (3, None), (2, "East")], [(5, None), (4, None)]):
        lines = spark.createDataFrame(rows, "day int, region string")
        lines = lines.selectExpr("make_timestamp_ntz(2025, 1, day, 9, 0, 0) transaction_datetime", "region")
        lines.coalesce(1).write.mode("append").parquet(path)
    files = compaction.files_of(spark.read.parquet(path))
    day = lambda n: dt.date(2025, 1, n)
    assert [tuple(f) for f in files.collect()] == [(1, 3, day(1), day(3), "East", "South"), (2, 2, day(4), day(5), None, None)]
    files = compaction.files_of(spark.read.parquet(path))
    capsys.readouterr()
    files.explain()
    assert re.findall(r"(\w+)Aggregate\(", capsys.readouterr().out)[-1] == "Hash"  # the one that reads the lines
