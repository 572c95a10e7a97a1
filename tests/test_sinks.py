"""Parquet sink, CSV export quoting and the dashboard loader's error handling."""

import glob
import os

import pytest

from ledgerlake.operators import gold
from ledgerlake.sources import exports, sinks
from ledgerlake.sources.landing import read_landing, table_path

from .conftest import assert_same_rows


def _bytes(path):
    return sum(os.path.getsize(f) for f in glob.glob(f"{path}/*.parquet"))


def test_codec_and_level_change_bytes_not_values(spark, sf001, tmp_path):
    tx = read_landing(spark, sf001, "pos_transactions")
    rows = tx.collect()
    sizes = {}
    for codec, level in (("zstd", 1), ("zstd", 19), ("gzip", None), ("snappy", None)):
        path = str(tmp_path / f"{codec}-{level}")
        back = sinks.sink_and_read_back(spark, tx, path, codec, level)
        assert back.schema == tx.schema
        assert_same_rows(back.collect(), rows)
        sizes[(codec, level)] = _bytes(path)
    assert sizes[("zstd", 19)] < sizes[("zstd", 1)]


def test_overwrite_replaces_an_earlier_table(spark, sf001, tmp_path):
    tx = read_landing(spark, sf001, "pos_transactions")
    path = str(tmp_path / "t")
    sinks.write_parquet(tx, path)
    result = sinks.write_parquet(tx.limit(10), path)
    assert result.num_rows == 10 and spark.read.parquet(path).count() == 10


def test_csv_quotes_commas_and_quotes(spark, tmp_path):
    agg = str(tmp_path / "aggregated")
    # Made-up region and category names with separators and quotes.
    region = spark.createDataFrame(
        [('Nord, "Küste"', 10.5, 2, 5.25, 1), (None, 1.0, 1, None, 1)], gold.gold_schema_ddl("sales_by_region")
    )
    cats = spark.createDataFrame([("Obst & Gemüse", 3.0, 1, 2, 3.0)], gold.gold_schema_ddl("top_categories"))
    daily = spark.createDataFrame([], gold.gold_schema_ddl("sales_daily"))
    for name, df in (("sales_by_region", region), ("top_categories", cats), ("sales_daily", daily)):
        df.write.parquet(table_path(agg, name))
    out = str(tmp_path / "csv")
    counts = {r["table_name"]: r["num_rows"] for r in exports.export_csv(spark, agg, out).collect()}
    assert counts == {"sales_by_region": 2, "top_categories": 1, "sales_daily": 0}
    assert_same_rows(exports.read_export(spark, out, "sales_by_region").collect(), region.collect())
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{out}/sales_by_region/*.csv"))
    assert text.splitlines()[0] == "region,total_sales,num_transactions,avg_transaction_value,num_stores"
    assert '"Nord, ""Küste"""' in text


def test_loader_raises_on_unreadable_table(spark, tmp_path):
    agg = str(tmp_path / "aggregated")
    bad = table_path(agg, "sales_daily")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "wb") as f:
        f.write(b"this is not parquet")  # made-up broken file for the test
    with pytest.raises(Exception):
        exports.load_or_empty(spark, agg, "sales_daily").collect()


def test_a_failed_rewrite_leaves_the_table_as_it_was(spark, tmp_path):
    path = table_path(str(tmp_path), "sales_daily")
    sinks.write_parquet(spark.range(5), path)
    with pytest.raises(Exception):
        sinks.write_parquet(spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"), path)
    assert spark.read.parquet(path).count() == 5
    assert sinks.write_parquet(spark.range(7), path).num_rows == 7
    assert spark.read.parquet(path).count() == 7


def test_csv_keeps_blanks_at_the_ends(spark, tmp_path):
    agg, out = str(tmp_path / "aggregated"), str(tmp_path / "csv")
    rows = {"sales_by_region": [(" Hügelland ", 1.0, 1, 1.0, 1)], "top_categories": [], "sales_daily": []}
    for name, values in rows.items():
        spark.createDataFrame(values, gold.gold_schema_ddl(name)).write.parquet(table_path(agg, name))
    exports.export_csv(spark, agg, out)
    assert exports.read_export(spark, out, "sales_by_region").first()["region"] == " Hügelland "
