"""Command line: list the jobs, or run one over a tables folder.

    python -m rowmirror list
    python -m rowmirror run apply_changes /data/cdc --rows 20
    python -m rowmirror run change_mix /data/cdc --out /data/reports/change_mix

A job is any public function of the plan modules that takes a SparkSession
and a tables folder and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from rowmirror.plans import date_jobs, keyed_jobs, log_jobs, mirrors, source_jobs
from rowmirror.session import configure
from rowmirror.streaming import jobs as stream_jobs

MODULES = [log_jobs, mirrors, source_jobs, date_jobs, keyed_jobs, stream_jobs]


def jobs() -> dict:
    """Job name -> function, found by signature in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if params[:2] == ["spark", "tables"] and returns in (DataFrame, "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowmirror")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a tables folder")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <name>.parquet tables")
    run.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)
    found = jobs()
    if args.command == "list":
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:24s} {doc}")
        return 0
    if args.job not in found:
        print(f"unknown job {args.job}; see 'rowmirror list'", file=sys.stderr)
        return 2
    spark = configure(SparkSession.builder.appName(f"rowmirror-{args.job}")).getOrCreate()
    result = found[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0
