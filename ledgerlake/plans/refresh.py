"""Full and resumable refresh of the raw, cleaned and aggregated zones.

One run reads the landing tables once into the raw zone, builds the cleaned store
and product masters, enriches every till line once, computes the shared base state
of all aggregates in one scan of the enriched table, and rolls the twenty aggregate
tables up from it. Each table is written in full (overwrite) with its metrics taken
from the write itself, then marked complete with a fingerprint of its inputs.

A resumed run keeps a table only when its completion marker matches the fingerprint
it would be built from now and nothing upstream was rebuilt in this run; anything
missing, half written or stale is rebuilt together with everything downstream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.money import cents_to_amount, mean_from_cents, sum_cents
from ledgerlake.operators import gold, quality, silver
from ledgerlake.plans.common import enriched_from_landing
from ledgerlake.sources import sinks, storage
from ledgerlake.sources.landing import (
    DELIVERY,
    REFRESHED,
    landed_as_found,
    read_deliveries,
    read_landing,
    spread_if_few_splits,
    table_path,
)

# Bump when a job's logic changes, so resumed runs rebuild its tables.
JOB_VERSION = "5"
METRICS_DDL = "layer string, table_name string, num_rows bigint, total_sales double, avg_daily_sales double"
LANDING_NAMES = ("stores", "products", "pos_transactions")
# Independent tables of one stage are written by concurrent Spark jobs, so small
# tables do not leave the cluster idle while each waits for its own job.
MAX_CONCURRENT_WRITES = 8
# The refresh leaves the codec's own default level unless a level is given.
REFRESH_LEVEL = None


@dataclass(frozen=True)
class Zones:
    """Folder layout below one root: raw, cleaned, aggregated and a work area."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root.rstrip('/')}/raw"

    @property
    def cleaned(self) -> str:
        return f"{self.root.rstrip('/')}/cleaned"

    @property
    def aggregated(self) -> str:
        return f"{self.root.rstrip('/')}/aggregated"

    @property
    def work(self) -> str:
        return f"{self.root.rstrip('/')}/work"


# Where each job writes: (zone attribute, table file name).
TABLE_LOCATIONS = {
    "bronze_stores": ("raw", "stores"),
    "bronze_products": ("raw", "products"),
    "bronze_transactions": ("raw", "transactions"),
    "silver_stores": ("cleaned", "stores_cleaned"),
    "silver_products": ("cleaned", "products_cleaned"),
    "silver_transactions": ("cleaned", "transactions_enriched"),
    "sales_base_state": ("work", "sales_base_state"),
    **{name: ("aggregated", name) for name in gold.GOLD_SPECS},
}


def location(zones: Zones, job: str) -> str:
    zone, name = TABLE_LOCATIONS[job]
    return table_path(getattr(zones, zone), name)


@dataclass
class StepResult:
    job: str
    layer: str
    num_rows: int
    fingerprint: str
    rebuilt: bool
    metrics: dict = field(default_factory=dict)


def _digest(*parts: str) -> str:
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:32]


def landing_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of a landing table from its file listing (names, sizes, times).

    Only file metadata is read, and the listing is folded in Spark, so a landing
    table of millions of files costs one small job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.coalesce(
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")), F.lit(0)
        ).alias("h"),
    ).first()
    return _digest(path, str(row["n"]), str(row["bytes"]), str(row["h"]))


class Refresh:
    """One refresh run over a landing folder and a zone root."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        zones: Zones,
        codec: str = sinks.DEFAULT_CODEC,
        level: int | None = REFRESH_LEVEL,
        resume: bool = False,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.zones = zones
        self.codec = codec
        self.level = level
        self.resume = resume
        self.results: dict[str, StepResult] = {}

    # ------------------------------------------------------------ one step

    def _step(
        self,
        job: str,
        layer: str,
        upstream: list[str],
        build: Callable[[], DataFrame],
        measures: Callable[[], dict] | None = None,
        partition_by: list[str] | None = None,
        extra_fingerprint: str = "",
        subfolder: str = "",
    ) -> StepResult:
        path = location(self.zones, job)
        ups = [self.results[u] for u in upstream]
        fingerprint = _digest(job, JOB_VERSION, extra_fingerprint, *[u.fingerprint for u in ups])
        if self.resume and not any(u.rebuilt for u in ups):
            marker = sinks.read_marker(self.spark, path)
            if marker and marker.get("fingerprint") == fingerprint:
                metrics = {k: v for k, v in marker.items() if k not in ("fingerprint", "num_rows")}
                res = StepResult(job, layer, int(marker["num_rows"]), fingerprint, False, metrics)
                self.results[job] = res
                return res
        written = sinks.write_parquet(
            build(), path, self.codec, self.level, partition_by, measures() if measures else None, subfolder
        )
        sinks.write_marker(self.spark, path, fingerprint, written.num_rows, written.metrics)
        res = StepResult(job, layer, written.num_rows, fingerprint, True, written.metrics)
        self.results[job] = res
        return res

    def _read(self, job: str) -> DataFrame:
        return self.spark.read.parquet(location(self.zones, job))

    def _concurrently(self, steps: list[Callable[[], StepResult]]) -> None:
        if len(steps) <= 1:
            for step in steps:
                step()
            return
        with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(steps))) as pool:
            for future in [pool.submit(step) for step in steps]:
                future.result()

    # ------------------------------------------------------------ stages

    def bronze(self) -> None:
        landing = {n: read_landing(self.spark, self.landing_dir, n) for n in LANDING_NAMES}
        require_landing(self.spark, self.landing_dir)
        landing["pos_transactions"] = spread_if_few_splits(landing["pos_transactions"])
        steps = []
        for name, job in zip(LANDING_NAMES, ("bronze_stores", "bronze_products", "bronze_transactions")):

            def step(name=name, job=job) -> StepResult:
                fp = landing_fingerprint(self.spark, table_path(self.landing_dir, name))
                part = REFRESHED if name == "pos_transactions" else ""
                return self._step(job, "bronze", [], lambda: landing[name], extra_fingerprint=fp, subfolder=part)

            steps.append(step)
        self._concurrently(steps)

    def silver(self) -> None:
        self._concurrently(
            [
                lambda: self._step(
                    "silver_stores",
                    "silver",
                    ["bronze_stores"],
                    lambda: silver.clean_stores(self._read("bronze_stores")),
                ),
                lambda: self._step(
                    "silver_products",
                    "silver",
                    ["bronze_products"],
                    lambda: silver.clean_products(self._read("bronze_products")),
                ),
            ]
        )

        def enriched() -> DataFrame:
            return silver.enrich_transactions(
                read_deliveries(self.spark, location(self.zones, "bronze_transactions")),
                self._read("silver_stores"),
                self._read("silver_products"),
                store_rows=self.results["silver_stores"].num_rows,
                product_rows=self.results["silver_products"].num_rows,
            )

        self._step(
            "silver_transactions",
            "silver",
            ["bronze_transactions", "silver_stores", "silver_products"],
            enriched,
            subfolder=REFRESHED,
        )

    def gold(self, tables: list[str], lines: DataFrame | None = None) -> None:
        """Build the named aggregate tables from the enriched table, or from ``lines``
        where no enriched table is kept."""
        if not tables:
            return
        grains = sorted({gold.GOLD_SPECS[name].grain for name in tables})
        self._step(
            "sales_base_state",
            "work",
            ["silver_transactions"] if lines is None else [],
            lambda: gold.by_date(gold.base_state(read_enriched(self.spark, self.zones) if lines is None else lines, grains)),
            partition_by=["grain"],
            extra_fingerprint=",".join(grains),
            subfolder=REFRESHED,
        )
        steps = []
        for name in tables:
            spec = gold.GOLD_SPECS[name]

            def build(spec=spec) -> DataFrame:
                base = read_base_grain(self.spark, self.zones, spec.grain)
                return gold.arrange_for_write(gold.aggregate_base(base, spec), spec)

            def measures(spec=spec) -> dict:
                if spec.name not in gold.SUMMARISED_TABLES:
                    return {}
                value = "sales" if "sales" in spec.measures else "total_sales"
                out = {"total_sales": cents_to_amount(sum_cents(value))}
                if spec.name == "sales_daily":
                    out["avg_daily_sales"] = mean_from_cents(sum_cents(value), F.count(F.lit(1)))
                return out

            steps.append(
                lambda name=name, build=build, measures=measures: self._step(
                    name, "gold", ["sales_base_state"], build, measures, gold.GOLD_SPECS[name].periods
                )
            )
        self._concurrently(steps)

    # ------------------------------------------------------------ run

    def run(self, gold_tables: list[str] | None = None) -> DataFrame:
        tables = list(gold.GOLD_SPECS) if gold_tables is None else list(gold_tables)
        unknown = [t for t in tables if t not in gold.GOLD_SPECS]
        if unknown:
            raise ValueError(f"unknown aggregate tables: {unknown}")
        self.bronze()
        self.silver()
        self.gold(tables)
        return self.metrics()

    def metrics(self) -> DataFrame:
        order = [j for j in TABLE_LOCATIONS if j in self.results]
        rows = [
            (
                r.layer,
                r.job,
                r.num_rows,
                r.metrics.get("total_sales"),
                r.metrics.get("avg_daily_sales"),
            )
            for r in (self.results[j] for j in order)
            if r.layer != "work"
        ]
        return self.spark.createDataFrame(rows, METRICS_DDL)


def full_refresh(
    spark: SparkSession,
    landing_dir: str,
    zone_root: str,
    gold_tables: list[str] | None = None,
    codec: str = sinks.DEFAULT_CODEC,
    level: int | None = REFRESH_LEVEL,
) -> DataFrame:
    """Rebuild every zone table from the landing folder; one metrics row per table."""
    return Refresh(spark, landing_dir, Zones(zone_root), codec, level, resume=False).run(gold_tables)


def resume_refresh(
    spark: SparkSession,
    landing_dir: str,
    zone_root: str,
    gold_tables: list[str] | None = None,
    codec: str = sinks.DEFAULT_CODEC,
    level: int | None = REFRESH_LEVEL,
) -> DataFrame:
    """Finish a refresh that stopped part way: keep complete, current tables and
    rebuild the rest and everything downstream of them."""
    return Refresh(spark, landing_dir, Zones(zone_root), codec, level, resume=True).run(gold_tables)


def refresh_aggregates(spark: SparkSession, landing_dir: str, zone_root: str, gold_tables: list[str]) -> DataFrame:
    """Build only the named aggregate tables, straight from the landing tables: no till
    line is copied to the raw or cleaned zone. One metrics row per table."""
    require_landing(spark, landing_dir)
    run = Refresh(spark, landing_dir, Zones(zone_root))
    run.gold(gold_tables, enriched_from_landing(spark, landing_dir))
    return run.metrics()


def require_landing(spark: SparkSession, landing_dir: str) -> None:
    """Raise if a landing table's files lack a needed column or have it with another type."""
    quality.require_landing_schema({n: landed_as_found(spark, landing_dir, n) for n in LANDING_NAMES})


def read_base_grain(spark: SparkSession, zones: Zones, grain: str) -> DataFrame:
    """One grain of the base state, of the refresh and of all later deliveries. It is read
    from its own folders, so a table lists only its files; a grain with no rows gives an
    empty table."""
    folders = storage.matching(spark, f"{location(zones, 'sales_base_state')}/{DELIVERY}=*/grain={grain}")
    return spark.read.schema(gold.BASE_DDL).parquet(*folders) if folders else spark.createDataFrame([], gold.BASE_DDL)


def received_until(spark: SparkSession, zones: Zones) -> datetime | None:
    """When the last till line of the refresh arrived; a stream goes on from there."""
    return spark.read.parquet(location(zones, "bronze_transactions")).agg(F.max("received_at")).first()[0]


def read_enriched(spark: SparkSession, zones: Zones) -> DataFrame:
    """The enriched table of a refreshed zone tree, in its declared column order."""
    df = read_deliveries(spark, location(zones, "silver_transactions"))
    names = schemas.column_names(schemas.ENRICHED_DDL)
    return df.select(*names, *[c for c in df.columns if c not in names])
