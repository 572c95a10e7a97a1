"""Gaps in store ranges on hand-worked lines; the plan is compared with its reference SQL elsewhere."""

import datetime as dt

from ledgerlake.operators.ranges import products_per_store, range_gaps


def gaps(spark, rows, products=2):
    lines = spark.createDataFrame(
        [(r, s, p, a, dt.datetime(2024, 12, 31) - dt.timedelta(days=d)) for r, s, p, a, d in rows],
        "region string, store_id long, product_id long, total_amount double, transaction_datetime timestamp_ntz",
    )
    return sorted(tuple(r) for r in range_gaps(products_per_store(lines), products).collect())


def test_best_sellers_a_store_lacks(spark):
    """Made-up lines: store 1 lacks 11, 13 and 14; a tie goes to the smaller product."""
    rows = [
        ("N", 1, 10, 5.0, 0), ("N", 1, 12, 1.0, 0), ("N", 2, 10, 9.0, 0), ("N", 2, 14, 3.0, 1),
        ("N", 3, 11, 1.5, 364), ("N", 2, 11, 1.5, 0), ("N", 3, 13, None, 0),
        ("N", 3, 15, 99.0, 365),  # one day too old
        (None, 4, 20, 2.0, 0), (None, 5, 21, None, 0), ("S", 6, 10, 7.0, 0),
    ]
    assert gaps(spark, rows) == [
        (1, 1, 11, 3.0, 2), (1, 2, 14, 3.0, 1),
        (2, 1, 12, 1.0, 1), (2, 2, 13, 0.0, 1),
        (3, 1, 10, 14.0, 2), (3, 2, 14, 3.0, 1),
        (4, 1, 21, 0.0, 1), (5, 1, 20, 2.0, 1),
    ]


def test_no_lines_have_no_gaps(spark):
    assert gaps(spark, []) == []
