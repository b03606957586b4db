"""Run one report and write its result as Parquet.

Usage::

    spark-submit --py-files shelfstats.zip shelfstats/__main__.py REPORT TABLES_DIR OUTPUT_DIR
    python -m shelfstats REPORT TABLES_DIR OUTPUT_DIR

``REPORT`` is the name of a function in ``shelfstats.reports`` (for example
``category_wow``); ``python -m shelfstats --list`` prints them.  The output
is written as a new folder under ``OUTPUT_DIR`` and its path is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfstats import reports


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfstats", description="Run a shelfstats report.")
    parser.add_argument("report", nargs="?", help="report name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output_dir", nargs="?", help="folder under which the result is written")
    parser.add_argument("--target", help="folder that a streaming, upsert or landing job resumes from or replaces")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(report_names()))
        return 0
    if args.report not in report_names() or not args.tables_dir or not args.output_dir:
        parser.error("give a known report, a tables folder and an output folder")

    from pyspark.sql import SparkSession

    from shelfstats.sources.sinks import write_version

    spark = SparkSession.builder.appName(f"shelfstats-{args.report}").getOrCreate()
    options = {"target": args.target} if args.target else {}
    result = getattr(reports, args.report)(spark, args.tables_dir, **options)
    print(write_version(result, f"{args.output_dir.rstrip('/')}/{args.report}"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
