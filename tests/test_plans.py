"""Physical plans have the shape the design relies on."""

import contextlib
import io

from ledgerlake.operators import gold
from ledgerlake.plans import analyses, generation, reports, sales
from ledgerlake.plans.common import enriched_from_landing


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_enrichment_broadcasts_both_masters_and_prunes_columns(spark, sf001):
    plan = _plan(sales.sales_by_region(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    scans = [line for line in plan.splitlines() if "pos_transactions.parquet" in line]
    assert scans and all("payment_method" not in s and "received_at" not in s for s in scans)


def test_week_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.week_series(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(date," in scans[0] and "LessThanOrEqual(date," in scans[0]


def test_no_python_udfs_in_query_plans(spark, sf001):
    for df in (
        sales.silver_transactions(spark, sf001),
        analyses.duplicate_lines_report(spark, sf001),
        analyses.approx_basket_value_quantiles(spark, sf001),
        gold.base_state(enriched_from_landing(spark, sf001)),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_products_use_window_group_limit(spark, sf001):
    assert "WindowGroupLimit" in _plan(analyses.top_products_per_month(spark, sf001))


def test_weighted_sample_joins_by_equality_not_nested_loop(spark, sf0001):
    plan = _plan(generation.weighted_sample(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_shared_scan_is_one_expand_aggregate(spark, sf001):
    plan = _plan(gold.base_state(enriched_from_landing(spark, sf001)))
    assert plan.count("Expand [") == 1 and "partial_sum" in plan
