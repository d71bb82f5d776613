"""Command line: list the jobs, run one, or run the export.

    python -m panelprep list
    python -m panelprep run check_inputs_report --input /data/panel
    python -m panelprep run latest_history --input /data/panel --output /data/latest --format parquet
    python -m panelprep export --input /data/raw --input-format csv --output /data/out

``run`` shows the first rows of the result, or writes the whole result when ``--output`` is given
(replacing earlier output). The session uses ``recommended_settings``; anything else comes from
``spark-submit`` options as usual.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from panelprep.session import recommended_settings

JOB_MODULES = (
    "panelprep.plans.checks",
    "panelprep.plans.gaps",
    "panelprep.plans.explore",
    "panelprep.plans.prepare",
    "panelprep.plans.history",
    "panelprep.plans.forecast",
    "panelprep.plans.trading",
    "panelprep.plans.review",
    "panelprep.plans.modelling",
    "panelprep.plans.deliveries",
    "panelprep.streaming.daily_totals",
    "panelprep.streaming.latest_history",
    "panelprep.streaming.feed_load",
)


def jobs() -> dict:
    """Every job taking ``(spark, base_dir)`` and returning a DataFrame, by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module_name or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "base_dir"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            found[name] = fn
    return found


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("panelprep")
    for key, value in recommended_settings().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelprep", description="Daily panel preparation jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding the panel tables")
    run.add_argument("--output", help="write the whole result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    export = sub.add_parser("export", help="fill, join and write sales-meta and future-meta")
    export.add_argument("--input", required=True)
    export.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    export.add_argument("--output", required=True)
    export.add_argument("--fill-store", action="append", help="store whose unknown open flags become 1")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    spark = _session()
    if args.command == "export":
        from panelprep.plans.prepare import run_export

        for path in run_export(spark, args.input, args.output, args.fill_store, fmt=args.input_format).values():
            print(path)
        return 0

    table = jobs().get(args.job)
    if table is None:
        print(f"unknown job {args.job!r}; see 'python -m panelprep list'", file=sys.stderr)
        return 2
    result = table(spark, args.input)
    if args.output:
        from panelprep.sources.csv import write_csv

        if args.format == "csv":
            write_csv(result, args.output)
        else:
            result.write.mode("overwrite").parquet(args.output)
        print(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
