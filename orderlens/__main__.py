"""Command line: run any orderlens job over a table folder.

    python -m orderlens list
    python -m orderlens run etl_daily_refresh --tables /data/extract --out /data/warehouse
    python -m orderlens run regional_performance --tables /data/warehouse --save /data/reports/regional
    python -m orderlens run load_csv_extract --tables /data/delivered/orders.csv --out /data/extract
    python -m orderlens run top_customers_churn --tables /data/warehouse --set as_of=2019-01-01 --show 10
    python -m orderlens run rfm_summary --tables /data/extract --show 20

Submit it with spark-submit on a cluster (the master comes from spark-submit).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens.plans import customers, delay, explore, forecast, kpi, publishing, rfm, warehouse
from orderlens.streaming import jobs as streaming

MODULES = (explore, kpi, warehouse, rfm, forecast, delay, customers, publishing, streaming)


def available_jobs() -> dict:
    """Public functions of the job modules whose first two parameters are (spark, base)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="table folder with <table>.parquet datasets")
    run.add_argument("--out", help="output folder for jobs that write tables")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a further parameter of the job, such as as_of=2019-01-01")
    run.add_argument("--save", help="write the job's result table (Parquet) here")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from orderlens.session import build_session
    from orderlens.sources.sinks import publish_table

    spark = build_session(f"orderlens-{args.job}")
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    for name, value in (pair.split("=", 1) for pair in args.set):
        if name not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} has no parameter {name!r}")
        kwargs[name] = int(value) if value.isdigit() else value
    result = fn(spark, args.tables, **kwargs)
    if args.save:
        publish_table(result, args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
