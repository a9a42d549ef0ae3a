"""Command line: run one job over a folder of tables and write its result.

    spark-submit --py-files bidscope.zip bidscope/__main__.py region_kpi_report <tables> <output>
    python -m bidscope region_kpi_report <tables> <output>
    python -m bidscope --list

The result is written as Parquet to ``<output>`` (which must not exist yet);
without an output folder the first rows are printed.  ``--set`` passes the
job's own options on, such as where a store lies or which database gets a copy:

    python -m bidscope user_profiles_job <tables> --set store_dir=<new folder>
    python -m bidscope kpi_by_app <tables> --set jdbc_url=<url>
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from bidscope.plans import geo, ingest, profiles, reports, streams, tagging

_MODULES = [reports, ingest, tagging, profiles, geo, streams]


def jobs() -> dict:
    """Every job by name: functions of (spark, tables_dir) in the plan modules."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bidscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=TEXT", help="an option of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    options = dict(option.split("=", 1) if "=" in option else (option, "") for option in args.set)
    unknown = options.keys() - list(inspect.signature(known[args.job]).parameters)[2:]
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"bidscope-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
