"""Command line: ``python -m ledgerlake <command> ...`` (or via spark-submit).

Commands:
  refresh LANDING ZONES [--tables T ...]   rebuild all zones, print per-table metrics
  update LANDING ZONES --since TIME        add the till lines received from then on
  resume LANDING ZONES [--tables T ...]    finish a stopped refresh
  query NAME LANDING [--out PATH]          run one named query; show it or write it
  list                                     list the named queries
  generate OUT --stores N --products N --lines N --start D --end D [--seed S]
           [--growth G] [--peak M] [--quantity Q] [--no-seasons] [--no-holidays]
                                           write a stand-in landing zone
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators import standin, traffic
from ledgerlake.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerlake")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "resume"):
        c = sub.add_parser(name)
        c.add_argument("landing")
        c.add_argument("zones")
        c.add_argument("--tables", nargs="*", default=None)
    u = sub.add_parser("update")
    u.add_argument("landing")
    u.add_argument("zones")
    u.add_argument("--since", type=dt.datetime.fromisoformat, required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("landing")
    q.add_argument("--out", default=None)
    sub.add_parser("list")
    g = sub.add_parser("generate")
    g.add_argument("out")
    g.add_argument("--stores", type=int, required=True)
    g.add_argument("--products", type=int, required=True)
    g.add_argument("--lines", type=int, required=True)
    g.add_argument("--start", type=dt.date.fromisoformat, required=True)
    g.add_argument("--end", type=dt.date.fromisoformat, required=True)
    g.add_argument("--seed", type=int, default=42)
    g.add_argument("--growth", type=float, default=traffic.DEFAULT_GROWTH, help="yearly growth of the number of lines")
    g.add_argument("--peak", type=float, default=1.0, help="weight of opening hours against holidays")
    g.add_argument("--quantity", type=float, default=standin.QUANTITY_MEAN, help="mean quantity of a line")
    g.add_argument("--no-seasons", action="store_true", help="the same traffic in all months")
    g.add_argument("--no-holidays", action="store_true", help="holidays are as busy as other days")
    g.add_argument("--reference-landing", default=None, help="take regions, categories and brand from this landing folder")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from ledgerlake.plans import catalog, generation, incremental, refresh

    if args.command == "list":
        for name in sorted(catalog.PLANS):
            print(name)
        return
    spark = build_session()
    if args.command in ("refresh", "resume"):
        run = refresh.full_refresh if args.command == "refresh" else refresh.resume_refresh
        run(spark, args.landing, args.zones, gold_tables=args.tables).show(100, truncate=False)
    elif args.command == "update":
        incremental.add_new_lines(spark, args.landing, args.zones, args.since).show(100, truncate=False)
    elif args.command == "query":
        df = catalog.PLANS[args.name](spark, args.landing)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "generate":
        from ledgerlake.operators import silver
        from ledgerlake.sources.landing import read_landing

        if args.reference_landing:
            stores = read_landing(spark, args.reference_landing, "stores")
            products = read_landing(spark, args.reference_landing, "products")
            regions = standin.default_regions(stores)
            bands = standin.default_category_bands(silver.clean_products(products))
            brand = standin.default_own_brand(products)
            sizes = standin.default_pack_sizes(products)
        else:
            regions = [f"Region {i}" for i in range(1, 17)]
            bands = [("Sortiment", 0.49, 9.99, 0.19)]
            brand = "Eigenmarke"
            sizes = standin.default_pack_sizes()
        generation.generate_landing_zone(
            spark,
            args.out,
            args.stores,
            args.products,
            args.lines,
            args.seed,
            args.start,
            args.end,
            regions,
            bands,
            brand,
            args.end,
            growth=args.growth,
            seasonality=not args.no_seasons,
            holidays=not args.no_holidays,
            peak_multiplier=args.peak,
            mean_quantity=args.quantity,
            pack_sizes=sizes,
        ).orderBy(F.col("table_name")).show(truncate=False)


if __name__ == "__main__":
    main()
