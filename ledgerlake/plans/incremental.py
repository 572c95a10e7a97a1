"""Adding newly landed till lines to refreshed zones, without a rebuild.

The new lines become a delivery of their own in the raw and the enriched table. Of each
aggregate table only the groups that hold a new line are computed again, from the base
state: sums of all earlier lines, and of the new ones. Product tables, which can be as large
as the till lines, are partitioned by period, and only periods with new lines are written;
the other tables are small and written whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import wall_clock
from ledgerlake.functions.money import cents_to_amount, sum_cents
from ledgerlake.operators import gold, silver
from ledgerlake.plans import refresh
from ledgerlake.sources import exports, sinks, storage
from ledgerlake.sources.landing import DELIVERY, read_landing

SUMMARY_DDL = "table_name string, num_rows bigint, changed_rows bigint, total_sales double"


def _deliver(spark: SparkSession, lines: DataFrame, table: str, delivery: str) -> DataFrame:
    """Add ``lines`` to a table of deliveries, in place of an earlier try."""
    path = f"{table}/{delivery}"
    sinks.write_parquet(lines, path, level=refresh.REFRESH_LEVEL)
    return spark.read.schema(lines.schema).parquet(path)


def add_new_lines(spark: SparkSession, landing_dir: str, zone_root: str, since: datetime) -> DataFrame:
    """Fold the till lines received from ``since`` on into the tables of a full refresh.

    The zones must hold exactly the lines received before ``since``, from the refresh and
    from earlier calls; if they hold later ones, nothing is written and ValueError raised.
    A repeated call with the same ``since`` replaces what the first one added. The cleaned
    masters stay as they are. Returns for each aggregate table there is ``num_rows``,
    ``changed_rows`` (rows with a new line in their group) and ``total_sales``.
    """
    refresh.require_landing(spark, landing_dir)
    zones = refresh.Zones(zone_root)
    raw, enriched = (refresh.location(zones, job) for job in ("bronze_transactions", "silver_transactions"))
    delivery = f"{DELIVERY}=since-{since:%Y%m%dT%H%M%S.%f}"
    start = wall_clock(since)
    for table in (raw, enriched):  # a compaction makes a delivery part of the refresh
        others = spark.read.parquet(table).where(F.col(DELIVERY) != delivery.partition("=")[2])
        if not others.where(F.col("received_at") >= start).isEmpty():
            raise ValueError(f"the zones already hold till lines received at or after {since}")

    new = read_landing(spark, landing_dir, "pos_transactions").where(F.col("received_at") >= start)
    new = _deliver(spark, new, raw, delivery)
    masters = [spark.read.parquet(refresh.location(zones, job)) for job in ("silver_stores", "silver_products")]
    new = _deliver(spark, silver.enrich_transactions(new, *masters), enriched, delivery)

    # The new lines' sums join those of the refresh and of earlier deliveries.
    state = f"{refresh.location(zones, 'sales_base_state')}/{delivery}"
    sinks.write_parquet(gold.by_date(gold.base_state(new)), state, level=refresh.REFRESH_LEVEL, partition_by=["grain"])

    def update(spec: gold.GoldSpec) -> tuple:
        base = refresh.read_base_grain(spark, zones, spec.grain)
        added = spark.read.schema(f"{gold.BASE_DDL}, grain string").parquet(state).where(F.col("grain") == spec.grain)
        groups = gold.table_groups(added, spec)
        change = _replace_periods if spec.periods else _replace_table
        changed = change(spark, zones, spec, base, groups)
        value = "sales" if "sales" in spec.measures else "total_sales"
        table = exports.read_aggregate(spark, zones.aggregated, spec.name)
        num_rows, total = table.agg(F.count(F.lit(1)), cents_to_amount(sum_cents(value))).first()
        return spec.name, num_rows, changed, total

    built = [spec for spec in gold.GOLD_SPECS.values() if storage.exists(spark, refresh.location(zones, spec.name))]
    with ThreadPoolExecutor(max_workers=refresh.MAX_CONCURRENT_WRITES) as pool:
        rows = list(pool.map(update, built))
    return spark.createDataFrame(rows, SUMMARY_DDL)


def _replace_periods(
    spark: SparkSession, zones: refresh.Zones, spec: gold.GoldSpec, base: DataFrame, groups: DataFrame
) -> int:
    """Write the periods of a product table that ``groups`` are in; return the changed rows.

    Only the years of these periods are read from the base state.
    """
    periods = groups.select(*spec.periods).distinct().collect()
    if not periods:
        return 0
    touched = spark.createDataFrame(periods, ", ".join(f"{k} int" for k in spec.periods))
    rows = gold.in_groups(base.where(F.col("year").isin(sorted({p[0] for p in periods}))), F.broadcast(touched))
    table = gold.arrange_for_write(gold.aggregate_base(gold.merge_base(rows), spec), spec)
    sinks.replace_partitions(table, refresh.location(zones, spec.name), spec.periods, level=refresh.REFRESH_LEVEL)
    return groups.count()


def _replace_table(
    spark: SparkSession, zones: refresh.Zones, spec: gold.GoldSpec, base: DataFrame, groups: DataFrame
) -> int:
    """Write a bounded table anew with the ``groups`` computed again; return the changed rows."""
    table = exports.read_aggregate(spark, zones.aggregated, spec.name)

    def same():
        return [table[k].eqNullSafe(groups[k]) for k in spec.keys]

    if spec.limit is None:
        changed = gold.aggregate_base(gold.merge_base(gold.in_groups(base, groups)), spec)
        table = table.join(groups, same(), "left_anti").unionByName(changed)
    else:  # a group that was not among the first may be now
        table = gold.aggregate_base(gold.merge_base(base), spec)
    sinks.write_parquet(gold.arrange_for_write(table, spec), refresh.location(zones, spec.name), level=refresh.REFRESH_LEVEL)
    table = exports.read_aggregate(spark, zones.aggregated, spec.name)
    return table.join(groups, same(), "left_semi").count()
