"""Command line: run one job over a folder of raw tables.

    python -m shoplens list
    python -m shoplens run top_orders /data/shop --show 20
    python -m shoplens run revenue_by_month /data/shop --out /data/reports/revenue_by_month

    python -m shoplens generate /data/shop --orders 1000000 --customers 50000 --seed 7

``--out`` writes the result as Parquet; without it, rows are shown.
``generate`` writes a made-up shop of the given size (five related tables)
for trying the jobs out or load-testing them.
"""

from __future__ import annotations

import argparse
import datetime as dt

from shoplens.catalog import GROUPS, JOBS
from shoplens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --out")
    run.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    make = sub.add_parser("generate", help="write a made-up shop of a given size")
    make.add_argument("out_dir")
    make.add_argument("--customers", type=int, default=75)
    make.add_argument("--products", type=int, default=80)
    make.add_argument("--orders", type=int, default=120)
    make.add_argument("--seed", type=int, default=0)
    make.add_argument("--as-of", type=dt.date.fromisoformat, default=None,
                      help="orders fall 1 to 365 days before this date (default: today)")
    make.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    make.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for group, jobs in GROUPS.items():
            print(f"{group}:")
            for job in jobs:
                summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
                print(f"  {job.__name__:40s} {summary}")
        return
    spark = build_session(args.master)
    if args.command == "generate":
        from shoplens.sources.generator import write_generated_shop

        paths = write_generated_shop(spark, args.out_dir, fmt=args.format,
                                     customers=args.customers, products=args.products,
                                     orders=args.orders, seed=args.seed, as_of=args.as_of)
        for name, path in paths.items():
            print(f"{name}: {path}")
        return
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
