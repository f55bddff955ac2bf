"""Run one query or job over a folder of raw tables.

    PYTHONPATH=. spark-submit shoplens/__main__.py batch_run /data/shop/raw
    python -m shoplens report_top_customers /data/shop/raw --show 10
    python -m shoplens sales_by_category /data/shop/raw --out /data/shop/out/sales --format csv

The session comes from spark-submit or the environment; jobs that write keep
their outputs under the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shoplens.plans import queries
from shoplens.sources.files import write_csv, write_parquet


def available() -> dict:
    """Functions of (spark, folder) in shoplens.plans.queries, by name; others need more input."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
        if [p.name for p in params[:2]] == ["spark", "folder"] and not extra_required:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    names = available()
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in sorted(names):
            print(f"{name:26} {(names[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    parser.add_argument("query", choices=sorted(names), help="query or job to run (--list describes them)")
    parser.add_argument("folder", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shoplens-{args.query}").getOrCreate()
    result = names[args.query](spark, args.folder)
    if args.out:
        (write_csv if args.format == "csv" else write_parquet)(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
