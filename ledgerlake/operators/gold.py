"""Aggregated zone: the twenty sales tables, as declarative specs.

Each table is a set of group keys (derived from the enriched line), a list of
measures and a write order. Two equivalent ways compute them:

* ``aggregate_lines`` groups the enriched lines directly: one table, one scan.
* ``base_state`` scans the enriched lines once and keeps additive state (cents,
  line count, amount count, units) at four base grains in one grouping-sets
  aggregate; ``aggregate_base`` then rolls each table up from its grain. A full
  refresh uses this path, so the large fact table is read once instead of twenty
  times. Averages are recomputed from cents and counts, and distinct counts come
  from grains that still carry the counted column, never by adding counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import calendar as cal
from ledgerlake.functions.money import cents_to_amount, mean_from_cents, sum_cents

TS = "transaction_datetime"

# Base grains of the shared scan. ``year`` rides along in the date grains because it
# follows from the date.
BASE_GRAINS = {
    "day_region_category": ("date", "year", "region", "category"),
    "year_store_category": ("year", "region", "store_id", "category"),
    "day_product": ("date", "year", "product_id"),
    "weekday_hour_band": ("weekday", "hour", "discount_bucket"),
}
BASE_COLUMNS = (
    "date",
    "year",
    "region",
    "category",
    "store_id",
    "product_id",
    "weekday",
    "hour",
    "discount_bucket",
)
# One grain of the base state: its columns (null where the grain lacks them) and sums.
BASE_DDL = (
    "date date, year int, region string, category string, store_id bigint, product_id bigint, weekday int, "
    "hour int, discount_bucket string, cents bigint, n_lines bigint, n_amounts bigint, units bigint"
)


@dataclass(frozen=True)
class GoldSpec:
    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    order: tuple[tuple[str, bool], ...]  # (column, descending)
    grain: str
    limit: int | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.measures]

    @property
    def bounded(self) -> bool:
        """True when the table's size is bounded by the calendar and the store and
        product-category masters, not by the number of till lines or products."""
        return "product_id" not in self.keys

    @property
    def periods(self) -> list[str]:
        """The keys that a product-grain table is partitioned by, so that new lines of one
        period leave the files of all others as they are. Bounded tables have none."""
        return [] if self.bounded else [k for k in self.keys if k in ("year", "month", "iso_year", "iso_week")]


def _spec(name, keys, measures, order, grain, limit=None):
    parsed = tuple((c[1:], True) if c.startswith("-") else (c, False) for c in order)
    return GoldSpec(name, tuple(keys), tuple(measures), parsed, grain, limit)


T, N, A, U = "total_sales", "num_transactions", "avg_transaction_value", "total_units_sold"
DS, DC = "num_stores", "num_categories"
YMM = ("year", "month", "year_month")
YMD = ("year", "month", "date")
WEEK = ("iso_year", "iso_week")
DRC, YSC, DP, WHB = "day_region_category", "year_store_category", "day_product", "weekday_hour_band"

GOLD_SPECS: dict[str, GoldSpec] = {
    s.name: s
    for s in [
        _spec("sales_yearly", ["year"], [T, N, A, DS, DC], ["year"], YSC),
        _spec("sales_monthly", YMM, [T, N, A], ["year", "month"], DRC),
        _spec("sales_weekly", WEEK, [T, N, A], ["iso_year", "iso_week"], DRC),
        _spec("sales_daily", YMD, [T, N, A, DC], ["date"], DRC),
        _spec("sales_by_region", ["region"], [T, N, A, DS], ["-" + T], YSC),
        _spec("top_categories", ["category"], [T, N, U, A], ["-" + T], DRC, limit=10),
        _spec("hourly_sales", ["weekday", "hour"], ["sales"], ["weekday", "hour"], WHB),
        _spec("discount_analysis", ["discount_bucket"], [N, T, A], [], WHB),
        _spec("sales_yearly_by_region", ["year", "region"], [T, N, A], ["year", "region"], DRC),
        _spec("sales_yearly_by_category", ["year", "category"], [T, N, U], ["year", "-" + T], DRC),
        _spec("sales_yearly_top_products", ["year", "product_id"], [T, U, N], ["year", "-" + T], DP),
        _spec("sales_monthly_by_region", [*YMM, "region"], [T, N], ["year", "month", "region"], DRC),
        _spec("sales_monthly_by_category", [*YMM, "category"], [T, U], ["year", "month", "-" + T], DRC),
        _spec("sales_monthly_top_products", [*YMM, "product_id"], [T, U], ["year", "month", "-" + T], DP),
        _spec("sales_weekly_by_region", [*WEEK, "region"], [T, N], [*WEEK, "region"], DRC),
        _spec("sales_weekly_by_category", [*WEEK, "category"], [T, U], [*WEEK, "-" + T], DRC),
        _spec("sales_weekly_top_products", [*WEEK, "product_id"], [T, U], [*WEEK, "-" + T], DP),
        _spec("sales_daily_by_region", [*YMD, "region"], [T, N], ["date", "region"], DRC),
        _spec("sales_daily_by_category", [*YMD, "category"], [T, U], ["date", "-" + T], DRC),
        _spec("sales_daily_top_products", [*YMD, "product_id"], [T, U], ["date", "-" + T], DP),
    ]
}

# The eight tables whose write reports a total_sales summary.
SUMMARISED_TABLES = list(GOLD_SPECS)[:8]


def gold_schema_ddl(name: str) -> str:
    """Declared output columns of an aggregate table."""
    types = {
        "year": "int",
        "month": "int",
        "year_month": "string",
        "date": "date",
        "iso_year": "int",
        "iso_week": "int",
        "region": "string",
        "category": "string",
        "product_id": "bigint",
        "weekday": "int",
        "hour": "int",
        "discount_bucket": "string",
        T: "double",
        "sales": "double",
        N: "bigint",
        A: "double",
        U: "bigint",
        DS: "bigint",
        DC: "bigint",
    }
    return ", ".join(f"{c} {types[c]}" for c in GOLD_SPECS[name].columns)


# ---------------------------------------------------------------- key expressions


def _line_key(name: str) -> Column:
    """A group key computed from an enriched line."""
    exprs = {
        "year": F.col("year"),
        "month": F.col("month"),
        "year_month": cal.year_month(TS),
        "date": F.to_date(TS),
        # Calendar year with the ISO week number, so weeks split at New Year.
        "iso_year": F.year(TS).cast("int"),
        "iso_week": cal.iso_week(TS),
        "discount_bucket": cal.discount_bucket("discount_percent"),
    }
    return exprs.get(name, F.col(name))


def _base_key(name: str) -> Column:
    """A group key computed from a base-state row."""
    exprs = {
        "month": F.month("date").cast("int"),
        "year_month": cal.year_month("date"),
        "iso_year": F.col("year"),
        "iso_week": cal.iso_week("date"),
    }
    return exprs.get(name, F.col(name))


# ---------------------------------------------------------------- measures


def _line_measure(name: str) -> Column:
    exprs = {
        T: cents_to_amount(sum_cents("total_amount")),
        "sales": cents_to_amount(sum_cents("total_amount")),
        N: F.count(F.lit(1)),
        A: mean_from_cents(sum_cents("total_amount"), F.count("total_amount")),
        U: F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")),
        DS: F.count_distinct("store_id"),
        # A null category counts as one value.
        DC: F.count_distinct(F.struct("category")),
    }
    return exprs[name].alias(name)


def _base_measure(name: str) -> Column:
    exprs = {
        T: cents_to_amount(F.sum("cents")),
        "sales": cents_to_amount(F.sum("cents")),
        N: F.sum("n_lines"),
        A: mean_from_cents(F.sum("cents"), F.sum("n_amounts")),
        U: F.coalesce(F.sum("units"), F.lit(0).cast("bigint")),
        DS: F.count_distinct("store_id"),
        DC: F.count_distinct(F.struct("category")),
    }
    return exprs[name].alias(name)


def _finish(df: DataFrame, spec: GoldSpec) -> DataFrame:
    df = df.select(*spec.columns)
    if spec.limit is not None:
        df = sort_for_write(df, spec).limit(spec.limit)
    return df


def aggregate_lines(enriched: DataFrame, spec: GoldSpec | str) -> DataFrame:
    """One aggregate table straight from the enriched lines."""
    spec = GOLD_SPECS[spec] if isinstance(spec, str) else spec
    values = [c for c in ("total_amount", "quantity", "store_id", "category") if c not in spec.keys]
    keyed = enriched.select(*[_line_key(k).alias(k) for k in spec.keys], *values)
    out = keyed.groupBy(*spec.keys).agg(*[_line_measure(m) for m in spec.measures])
    return _finish(out, spec)


def base_state(enriched: DataFrame, grains: list[str] | None = None) -> DataFrame:
    """Additive sales state at the named base grains (all four without names), from one
    scan of E.

    Output columns: grain, the base columns (null where the grain does not carry
    them), cents, n_lines, n_amounts, units.
    """
    prepared = enriched.select(
        F.to_date(TS).alias("date"),
        "year",
        "region",
        "category",
        "store_id",
        "product_id",
        "weekday",
        "hour",
        cal.discount_bucket("discount_percent").alias("discount_bucket"),
        "total_amount",
        "quantity",
    )
    wanted = {label: cols for label, cols in BASE_GRAINS.items() if grains is None or label in grains}
    sets = [list(cols) for cols in wanted.values()]
    grouped = prepared.groupingSets(sets, *BASE_COLUMNS).agg(
        sum_cents("total_amount").alias("cents"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("total_amount").alias("n_amounts"),
        F.sum("quantity").alias("units"),
        F.grouping_id(*BASE_COLUMNS).alias("_gid"),
    )
    grain = None
    for label, cols in wanted.items():
        gid = _grouping_id(cols)
        cond = F.col("_gid") == F.lit(gid)
        grain = F.when(cond, F.lit(label)) if grain is None else grain.when(cond, F.lit(label))
    return grouped.select(grain.alias("grain"), *BASE_COLUMNS, "cents", "n_lines", "n_amounts", "units")


def merge_base(*parts: DataFrame) -> DataFrame:
    """Base state of one grain from the states of separate sets of lines."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*BASE_COLUMNS).agg(*[F.sum(c).alias(c) for c in ("cents", "n_lines", "n_amounts", "units")])


def table_groups(base: DataFrame, spec: GoldSpec | str) -> DataFrame:
    """The groups of an aggregate table that rows of its base grain belong to."""
    spec = GOLD_SPECS[spec] if isinstance(spec, str) else spec
    return base.select(*[_base_key(k).alias(k) for k in spec.keys]).distinct()


def in_groups(base: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of a base grain that belong to one of ``groups``, which has some keys of an
    aggregate table (null equals null)."""
    named = groups.select(*[F.col(k).alias(f"_{k}") for k in groups.columns])
    same = [_base_key(k).eqNullSafe(F.col(f"_{k}")) for k in groups.columns]
    return base.join(named, same, "left_semi")


def by_date(base: DataFrame) -> DataFrame:
    """Base state ready for writing: months stay together and each file is in the order of
    dates, so that a reader of some dates skips the rest."""
    months = base.withColumn("_month", F.trunc("date", "month")).hint("rebalance", "grain", "_month").drop("_month")
    return months.sortWithinPartitions("grain", "date")


def _grouping_id(cols: tuple[str, ...]) -> int:
    """grouping_id() value of a grouping set: one bit per base column, most
    significant first, set when the column is aggregated away."""
    gid = 0
    for c in BASE_COLUMNS:
        gid = (gid << 1) | (0 if c in cols else 1)
    return gid


def _same_grouping(spec: GoldSpec) -> bool:
    """True when the table's keys group exactly like its base grain (the extra keys
    only follow from the date), so every base row is already one output row."""
    grain = set(BASE_GRAINS[spec.grain]) - {"year"}
    keys = set(spec.keys) - {"year", "month"}
    return keys == grain and "year" in spec.keys and not ({DS, DC} & set(spec.measures))


def _row_measure(name: str) -> Column:
    """A measure of a base row that is already a whole output group."""
    exprs = {
        T: cents_to_amount("cents"),
        "sales": cents_to_amount("cents"),
        N: F.col("n_lines"),
        A: mean_from_cents("cents", "n_amounts"),
        U: F.coalesce(F.col("units"), F.lit(0).cast("bigint")),
    }
    return exprs[name].alias(name)


def aggregate_base(base: DataFrame, spec: GoldSpec | str) -> DataFrame:
    """One aggregate table rolled up from the shared base state.

    When the table groups exactly like its base grain (day by product), the base
    rows are projected without a second aggregation or shuffle."""
    spec = GOLD_SPECS[spec] if isinstance(spec, str) else spec
    # A base read from one grain's partition folder has no grain column left.
    rows = base.where(F.col("grain") == spec.grain) if "grain" in base.columns else base
    if _same_grouping(spec):
        out = rows.select(*[_base_key(k).alias(k) for k in spec.keys], *[_row_measure(m) for m in spec.measures])
        return _finish(out, spec)
    values = [
        c
        for c in ("cents", "n_lines", "n_amounts", "units", "store_id", "category")
        if c not in spec.keys
    ]
    keyed = rows.select(*[_base_key(k).alias(k) for k in spec.keys], *values)
    out = keyed.groupBy(*spec.keys).agg(*[_base_measure(m) for m in spec.measures])
    return _finish(out, spec)


def write_order(spec: GoldSpec | str) -> list[Column]:
    """The table's write order, with its keys as final tie-breakers."""
    spec = GOLD_SPECS[spec] if isinstance(spec, str) else spec
    order = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in spec.order]
    used = {c for c, _ in spec.order}
    order += [F.col(k).asc_nulls_first() for k in spec.keys if k not in used]
    return order


def sort_for_write(df: DataFrame, spec: GoldSpec | str) -> DataFrame:
    """The table in its write order (a global, range-partitioned sort)."""
    return df.orderBy(*write_order(spec))


def arrange_for_write(df: DataFrame, spec: GoldSpec | str) -> DataFrame:
    """The table ready for writing in its order.

    A bounded table (a few rows per day, region or category) becomes one sorted
    file; only its finished rows go to a single task. A product-grain table, which grows
    with the assortment and can be as large as the fact table, is partitioned by its
    periods, and large periods are split over several files, each sorted by itself.
    """
    spec = GOLD_SPECS[spec] if isinstance(spec, str) else spec
    if spec.bounded:
        return df.repartition(1).sortWithinPartitions(*write_order(spec))
    if not _same_grouping(spec):  # else the rows are still in the order of the base state
        df = df.hint("rebalance", *spec.periods)
    return df.sortWithinPartitions(*spec.periods, *write_order(spec))


def reconcile_totals(enriched: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per aggregate table: its cent-exact total sales against the enriched table's,
    and whether they agree to the cent. Each table contributes one aggregate row;
    the enriched total is one scalar subquery."""
    silver_cents = enriched.select(sum_cents("total_amount")).scalar()
    parts = []
    for name, table in tables.items():
        value = "sales" if "sales" in GOLD_SPECS[name].measures else "total_sales"
        parts.append(table.agg(sum_cents(value).alias("_cents")).select(F.lit(name).alias("table_name"), "_cents"))
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    return unioned.select(
        "table_name",
        cents_to_amount("_cents").alias("table_total"),
        cents_to_amount(silver_cents).alias("silver_total"),
        (F.col("_cents") == silver_cents).alias("matches"),
    )
