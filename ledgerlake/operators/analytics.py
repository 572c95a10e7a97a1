"""Further sales analyses over the enriched lines and the aggregate tables.

True ISO weeks, monthly top products, regional shares, category growth, holidays
against normal days, a year/region/category rollup and two approximate measures for
dashboards over very large tables.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import calendar as cal
from ledgerlake.functions.money import cents_to_amount, exact_sum, mean_from_cents, sum_cents

TS = "transaction_datetime"


def sales_weekly_true_iso(enriched: DataFrame) -> DataFrame:
    """Weekly sales keyed by the ISO-8601 week-year and week, so no week is split."""
    keyed = enriched.select(
        cal.iso_week_year(TS).alias("iso_year"), cal.iso_week(TS).alias("iso_week"), "total_amount"
    )
    return keyed.groupBy("iso_year", "iso_week").agg(
        cents_to_amount(sum_cents("total_amount")).alias("total_sales"),
        F.count(F.lit(1)).alias("num_transactions"),
        mean_from_cents(sum_cents("total_amount"), F.count("total_amount")).alias("avg_transaction_value"),
    )


def top_products_per_month(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products of every month, ranked 1..n.

    The rank filter lets Spark keep only the top rows of each month in every task
    before the shuffle (a window group limit), so a month's full product list never
    has to sit in one task.
    """
    per_product = enriched.groupBy("year", "month", "product_id").agg(
        exact_sum("total_amount").alias("total_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("total_units_sold"),
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("total_sales").desc(), F.col("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "product_id", "total_sales", "total_units_sold"
    )


def region_share_yearly(enriched: DataFrame) -> DataFrame:
    """Each region's percentage of its year's sales."""
    per_region = enriched.groupBy("year", "region").agg(sum_cents("total_amount").alias("_cents"))
    per_year = per_region.groupBy("year").agg(F.sum("_cents").alias("_year_cents"))
    # per_year holds one row per calendar year, so broadcasting it is safe.
    joined = per_region.join(F.broadcast(per_year), "year")
    return joined.select(
        "year",
        "region",
        cents_to_amount("_cents").alias("total_sales"),
        F.try_divide(
            F.col("_cents").cast("double") * 100, F.when(F.col("_year_cents") != 0, F.col("_year_cents"))
        ).alias("share_pct"),
    )


def yoy_growth_by_category(enriched: DataFrame) -> DataFrame:
    """Sales per category and year with the previous calendar year's sales and growth."""
    per_year = enriched.groupBy("category", "year").agg(sum_cents("total_amount").alias("_cents"))
    w = Window.partitionBy("category").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_cents = F.lag("_cents").over(w)
    with_prev = per_year.select(
        "category",
        "year",
        "_cents",
        F.when(prev_year == F.col("year") - 1, prev_cents).alias("_prev_cents"),
    )
    return with_prev.select(
        "category",
        "year",
        cents_to_amount("_cents").alias("total_sales"),
        cents_to_amount("_prev_cents").alias("prev_total_sales"),
        F.try_divide(
            (F.col("_cents") - F.col("_prev_cents")).cast("double") * 100,
            F.when(F.col("_prev_cents") != 0, F.col("_prev_cents").cast("double")),
        ).alias("growth_pct"),
    )


def holiday_vs_normal_days(sales_daily: DataFrame) -> DataFrame:
    """Average daily sales on public holidays against other days with sales."""
    tagged = sales_daily.select(cal.is_holiday("date").alias("is_holiday"), "total_sales")
    agg = tagged.groupBy("is_holiday").agg(
        F.count(F.lit(1)).alias("num_days"), sum_cents("total_sales").alias("_cents")
    )
    return agg.select(
        "is_holiday",
        "num_days",
        cents_to_amount("_cents").alias("total_sales"),
        F.try_divide(cents_to_amount("_cents"), F.col("num_days").cast("double")).alias("avg_daily_sales"),
    )


# grouping_id(year, region, category) of each rollup level.
ROLLUP_LEVELS = {0: 0, 1: 1, 3: 2, 7: 3}


def sales_rollup_year_region_category(enriched: DataFrame) -> DataFrame:
    """Sales and lines by year, region and category with subtotals and a grand
    total; ``level`` tells a subtotal row from a genuine null region or category."""
    rolled = enriched.rollup("year", "region", "category").agg(
        sum_cents("total_amount").alias("_cents"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.grouping_id("year", "region", "category").alias("_gid"),
    )
    level = None
    for gid, lvl in ROLLUP_LEVELS.items():
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(lvl)) if level is None else level.when(cond, F.lit(lvl))
    return rolled.select(
        "year",
        "region",
        "category",
        level.cast("int").alias("level"),
        cents_to_amount("_cents").alias("total_sales"),
        "num_transactions",
    )


# Size of the distinct-count sketch as log2 of its register count: 2^14 registers
# give a relative standard error of about 0.8%, so a 5% bound is six of them.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch: 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_products(enriched: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per date: an approximate distinct product count (HLL sketch) and exact lines.

    The sketch keeps exact coupon lists while a day has few products and switches
    to a fixed-size HLL array for large days, so state per day stays bounded.
    """
    return enriched.groupBy(F.to_date(TS).alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).alias("approx_products"),
        F.count(F.lit(1)).alias("num_lines"),
    )


def approx_basket_value_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per region: approximate median and 90th percentile of the line value."""
    valued = enriched.where(F.col("total_amount").isNotNull())
    return valued.groupBy("region").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.percentile_approx("total_amount", 0.5, accuracy).alias("p50"),
        F.percentile_approx("total_amount", 0.9, accuracy).alias("p90"),
    )


# Payment method spellings seen at the tills, folded to one name per method
# (lower-cased and trimmed before lookup; "ec" is the former name of the girocard).
PAYMENT_METHODS = {
    "girocard": "Girocard",
    "ec": "Girocard",
    "bar": "Bar",
    "kreditkarte": "Kreditkarte",
    "mobil": "Mobil",
}


def canonical_payment_method(c: Column | str = "payment_method") -> Column:
    """The payment method with spelling variants folded; unknown spellings are kept
    trimmed as written and null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    key = F.lower(F.trim(col))
    mapping = F.create_map(*[F.lit(x) for kv in PAYMENT_METHODS.items() for x in kv])
    return F.coalesce(mapping[key], F.trim(col))


def payment_method_mix(enriched: DataFrame) -> DataFrame:
    """Per year and folded payment method: lines, sales and share of the year's sales."""
    per_method = enriched.groupBy("year", canonical_payment_method().alias("payment_method")).agg(
        F.count(F.lit(1)).alias("num_transactions"), sum_cents("total_amount").alias("_cents")
    )
    per_year = per_method.groupBy("year").agg(F.sum("_cents").alias("_year_cents"))
    # One row per calendar year, so the broadcast is tiny.
    joined = per_method.join(F.broadcast(per_year), "year")
    return joined.select(
        "year",
        "payment_method",
        "num_transactions",
        cents_to_amount("_cents").alias("total_sales"),
        F.try_divide(
            F.col("_cents").cast("double") * 100, F.when(F.col("_year_cents") != 0, F.col("_year_cents"))
        ).alias("share_pct"),
    )


def late_lines_impact_daily(enriched: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per sales date: total sales and the part of them that landed more than
    ``late_after_days`` calendar days after the sale, i.e. after the first refresh
    that could have counted them."""
    delay = F.datediff(F.to_date("received_at"), F.to_date(TS))
    late_amount = F.when(delay > late_after_days, F.col("total_amount"))
    per_day = enriched.groupBy(F.to_date(TS).alias("date")).agg(
        sum_cents("total_amount").alias("_cents"),
        sum_cents(late_amount).alias("_late_cents"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.count_if(delay > late_after_days).alias("late_lines"),
    )
    return per_day.select(
        "date",
        "num_transactions",
        "late_lines",
        cents_to_amount("_cents").alias("total_sales"),
        cents_to_amount("_late_cents").alias("late_sales"),
        F.try_divide(
            F.col("_late_cents").cast("double") * 100, F.when(F.col("_cents") != 0, F.col("_cents").cast("double"))
        ).alias("late_share_pct"),
    )


def sales_per_sqm_yearly(enriched: DataFrame, stores_clean: DataFrame) -> DataFrame:
    """Sales per square metre of each store and year, and the store's rank in its region.

    Stores are ranked within a region's few stores, never across all lines.
    """
    sales = enriched.groupBy("year", "store_id").agg(exact_sum("total_amount").alias("total_sales"))
    size = F.when(F.col("store_size_sqm") > 0, F.col("store_size_sqm"))
    rows = sales.join(stores_clean.select("store_id", "region", "store_size_sqm"), "store_id").withColumn(
        "sales_per_sqm", F.col("total_sales") / size
    )
    best_first = Window.partitionBy("year", "region").orderBy(F.desc_nulls_last("sales_per_sqm"))
    return rows.select(
        "year",
        "store_id",
        "region",
        "store_size_sqm",
        "total_sales",
        "sales_per_sqm",
        F.when(F.col("sales_per_sqm").isNotNull(), F.rank().over(best_first)).alias("region_rank"),
    )


def category_price_mix(enriched: DataFrame, limits: tuple[int, int, int] = (2, 5, 10)) -> DataFrame:
    """Units and sales per year, category and band of the gross unit price, with each
    band's share of the category's sales in the year."""
    low, middle, high = limits
    price = F.col("price_incl_vat")
    band = (
        F.when(price < low, f"under {low}")
        .when(price < middle, f"{low} to under {middle}")
        .when(price < high, f"{middle} to under {high}")
        .when(price >= high, f"{high} and over")
        .otherwise("unknown")
    )
    rows = (
        enriched.groupBy("year", "category", band.alias("price_band"))
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("total_units_sold"),
            sum_cents("total_amount").alias("_cents"),
        )
        .withColumn("_all", F.sum("_cents").over(Window.partitionBy("year", "category")))
    )
    return rows.select(
        "year",
        "category",
        "price_band",
        "total_units_sold",
        cents_to_amount("_cents").alias("total_sales"),
        F.try_divide(F.col("_cents").cast("double"), F.col("_all").cast("double")).alias("sales_share"),
    )


def product_abc_classes(enriched: DataFrame) -> DataFrame:
    """Class A, B or C of each product and year by the share of sales that better sellers
    reach before it: A below 80%, B below 95%, else C.

    Windows run over one row per product and year, which the assortment bounds.
    """
    products = enriched.groupBy("year", "product_id").agg(sum_cents("total_amount").alias("_cents"))
    order = Window.partitionBy("year").orderBy(F.desc("_cents"), "product_id")
    gain = F.greatest("_cents", F.lit(0).cast("bigint"))
    rows = products.select(
        "*",
        F.row_number().over(order).alias("sales_rank"),
        F.sum(gain).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_reached"),
        F.sum(gain).over(Window.partitionBy("year")).alias("_all"),
    )
    before = F.col("_reached") - gain
    return rows.select(
        "year",
        "product_id",
        cents_to_amount("_cents").alias("total_sales"),
        "sales_rank",
        F.try_divide(F.col("_reached").cast("double"), F.col("_all").cast("double")).alias("cumulative_share"),
        F.when(before * 100 < F.col("_all") * 80, "A").when(before * 100 < F.col("_all") * 95, "B").otherwise("C").alias("abc_class"),
    )


def price_outlier_audit(products_clean: DataFrame, enriched: DataFrame, factor: float = 10.0) -> DataFrame:
    """Products priced at ``factor`` times their category's median or more, with the sales
    they distort. Spellings of a category that differ in case or outer blanks count as one."""
    group = F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+\z", ""))
    products = products_clean.select("product_id", "category", "unit_price", group.alias("_group"))
    medians = products.groupBy("_group").agg(F.median("unit_price").alias("median_price"))
    high = products.join(medians, products._group.eqNullSafe(medians._group)).where(
        F.col("unit_price") >= factor * F.col("median_price")
    )
    sales = enriched.groupBy("product_id").agg(sum_cents("total_amount").alias("_cents"))
    total = sales.select(F.sum("_cents")).scalar()
    cents = F.coalesce("_cents", F.lit(0).cast("bigint"))
    return high.join(sales, "product_id", "left").select(
        "product_id",
        "category",
        "unit_price",
        "median_price",
        (F.col("unit_price") / F.col("median_price")).alias("price_ratio"),
        cents_to_amount(cents).alias("total_sales"),
        F.try_divide(cents.cast("double"), total.cast("double")).alias("sales_share"),
    )


def restated_sales_monthly(enriched: DataFrame) -> DataFrame:
    """Monthly sales as reported, and with every transaction counted once by its latest
    delivery. ``enriched`` holds all lines with ``is_current`` false, and the latest line of
    each transaction once more with ``is_current`` true."""
    current = F.col("is_current")
    return (
        enriched.groupBy("year", "month")
        .agg(
            sum_cents(F.when(~current, F.col("total_amount"))).alias("_reported"),
            sum_cents(F.when(current, F.col("total_amount"))).alias("_restated"),
            F.count_if(~current).alias("reported_lines"),
            F.count_if(current).alias("restated_lines"),
        )
        .select(
            "year",
            "month",
            cents_to_amount("_reported").alias("reported_sales"),
            cents_to_amount("_restated").alias("restated_sales"),
            cents_to_amount(F.col("_reported") - F.col("_restated")).alias("overstatement"),
            "reported_lines",
            "restated_lines",
        )
    )


def lines_per_day(enriched: DataFrame) -> DataFrame:
    """``region, date, lines``: how many till lines each region has on each day."""
    return enriched.groupBy("region", F.to_date(TS).alias("date")).agg(F.count(F.lit(1)).alias("lines"))


def weekly_traffic_forecast(daily: DataFrame, origin: date | None = None, weeks: int = 13) -> DataFrame:
    """Lines expected per region in each of the ``weeks`` after ``origin``.

    A region's few lines a week are mostly chance, so the season is taken from the chain:
    its lines in the same week of the last two years, each scaled by the change of the last
    ``weeks`` before the origin since then. A region gets its share of the last 52 weeks.
    ``daily`` comes from ``lines_per_day``; days after the origin only give ``actual_lines``,
    which is null for weeks that aren't over. Without lines there are no rows; the default
    origin is 91 days before the latest line.
    """
    last = daily.agg(F.max("date")).first()[0]
    origin = origin or (last or date(2000, 1, 1)) - timedelta(days=91)
    week = F.floor((F.datediff("date", F.lit(origin)) - 1) / 7).cast("int")  # 0 is the first after the origin
    weekly = daily.groupBy("region", week.alias("week")).agg(F.sum("lines").alias("lines"))
    past = weekly.where("week < 0")
    chain = dict(past.groupBy("week").agg(F.sum("lines")).collect())  # one number per week

    def total(first: int, after: int) -> int:
        return sum(chain.get(w, 0) for w in range(first, after))

    recent = total(-weeks, 0)
    expected = []
    for w in range(weeks):
        years = [(chain.get(w - ago, 0), total(-weeks - ago, -ago)) for ago in (52, 104)]
        scaled = [lines * recent / then for lines, then in years if then]
        expected.append(sum(scaled) / len(scaled) if scaled else recent / weeks)
    rows = F.array(
        *[
            F.struct(
                F.lit(w).alias("week"), F.lit(origin + timedelta(days=7 * w + 1)).alias("start"), F.lit(float(n)).alias("lines")
            )
            for w, n in enumerate(expected)
        ]
    )
    share = F.coalesce(F.sum(F.when(F.col("week") >= -52, F.col("lines"))), F.lit(0)) / max(total(-52, 0), 1)
    regions = past.groupBy("region").agg(share.alias("share")).select("region", "share", F.explode(rows).alias("expected"))
    came = weekly.where("week >= 0").select(F.col("region").alias("_region"), "week", "lines")
    over = F.date_add("expected.start", 6) <= F.lit(last)
    return regions.join(
        came, F.col("region").eqNullSafe(F.col("_region")) & (F.col("expected.week") == F.col("week")), "left"
    ).select(
        "region",
        F.col("expected.start").alias("week_start"),
        (F.col("share") * F.col("expected.lines")).alias("forecast_lines"),
        F.when(over, F.coalesce("lines", F.lit(0))).alias("actual_lines"),
    )
