"""Command line: run one report over a folder of tables and write or show the result.

    python -m shoplens list
    python -m shoplens run reorder_point --tables /data/shop-tables --out /data/reports/reorder_point
    python -m shoplens run shop_kpis --tables /data/shop-tables --show 20
    python -m shoplens run basket_pairs --tables /data/shop-tables --param min_support=0.01
    python -m shoplens run filtered_sales --tables /data/shop-tables --param shop_id=7 --param channel=E-Commerce

On a cluster, submit the same module with spark-submit; the session's
settings (master, spark.checkpoint.dir, ...) come from the submit command.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoplens.catalog import REPORTS


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"--param expects NAME=VALUE, got {pair!r}")
        params[name] = _value(value)
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per table")
    run.add_argument("--out", help="write the result here (Parquet, overwritten)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="report parameter (repeatable); numbers are read as numbers")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = SparkSession.builder.appName(f"shoplens-{args.report}").getOrCreate()
    result = REPORTS[args.report](spark, args.tables, **parse_params(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
