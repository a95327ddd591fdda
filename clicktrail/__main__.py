"""Command line: run a report or a job against a folder of input tables.

    python -m clicktrail report channel_mart --input /data/marketing --output /out/mart_csv
    python -m clicktrail dashboard --input /data/marketing --output /out/dashboard
    python -m clicktrail refresh --input /data/incoming --store /out/mart_store
    python -m clicktrail load --input /data/raw --output /data/typed

``--master`` is for local runs; under spark-submit the cluster's settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clicktrail.plans import jobs, refresh, reports, runtime
from clicktrail.sources import sinks

REPORTS = {
    name: function
    for name, function in inspect.getmembers(reports, inspect.isfunction)
    if function.__module__ == reports.__name__ and not name.startswith("_")
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktrail", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="save one report as CSV")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--input", required=True, help="folder of the four input tables")
    report.add_argument("--output", required=True, help="folder for the CSV files")

    dashboard = commands.add_parser("dashboard", help="save the mart and every mart report")
    dashboard.add_argument("--input", required=True)
    dashboard.add_argument("--output", required=True)

    refresh_cmd = commands.add_parser("refresh", help="build or refresh a saved mart incrementally")
    refresh_cmd.add_argument("--input", required=True, help="folder with one sub-folder per table")
    refresh_cmd.add_argument("--store", required=True, help="folder of the mart and its state")

    load = commands.add_parser("load", help="save typed copies of the input tables")
    load.add_argument("--input", required=True)
    load.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = runtime.session("clicktrail", master=args.master)
    if args.command == "report":
        sinks.export_csv(REPORTS[args.name](spark, args.input), args.output)
    elif args.command == "dashboard":
        jobs.run_dashboard(spark, args.input, args.output)
    elif args.command == "refresh":
        refresh.refresh_mart(spark, args.input, args.store)
    elif args.command == "load":
        out = args.output.rstrip("/")
        jobs.load_sessions(spark, args.input, f"{out}/sessions")
        jobs.load_leads(spark, args.input, f"{out}/leads")
        jobs.load_ad_spend(spark, args.input, f"{out}/ad_spend")
    return 0


if __name__ == "__main__":
    sys.exit(main())
