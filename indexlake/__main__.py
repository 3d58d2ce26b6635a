"""Command line: run a job or print a report, exiting 0 on success, 1 on failure.

    python -m indexlake full-refresh --data DIR --warehouse URI [--landing URI] [--backup URI]
    python -m indexlake setup|ingest|staging|marts --data DIR --warehouse URI
    python -m indexlake validate --warehouse URI
    python -m indexlake report NAME --data DIR [--rows N]

``--data`` is a folder with ``cpi_data``, ``categories``, ``state_regions``
and ``load_metadata`` as Parquet. Spark settings come from the usual
``spark-submit`` options or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from indexlake.plans import folder, jobs, layers
from indexlake.session import build_session
from indexlake.sources.audit import LoadAudit
from indexlake.sources.warehouse import Warehouse

REPORTS = (
    "latest_state_inflation",
    "latest_category_inflation",
    "state_rankings",
    "top_inflation_states",
    "category_definitions",
    "load_history",
    "recent_load_summary",
    "latest_inflation_rates",
    "top_inflation_categories",
    "state_price_comparison",
    "quick_analysis_report",
    "national_series",
    "state_levels_vs_mean",
    "dataset_profile",
    "late_reporters",
    "series_gaps",
)
JOBS = ("setup", "ingest", "staging", "marts", "full-refresh", "validate")


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="indexlake", description="Price-index warehouse jobs and reports")
    parser.add_argument("command", choices=(*JOBS, "report"))
    parser.add_argument("name", nargs="?", choices=REPORTS, help="report to print")
    parser.add_argument("--data", help="folder of input tables")
    parser.add_argument("--warehouse", help="root URI of the layer tables")
    parser.add_argument("--landing", help="folder for landing copies")
    parser.add_argument("--backup", help="root URI of dated snapshots (enables the backup)")
    parser.add_argument("--rows", type=int, default=50, help="rows of a report to print")
    parser.add_argument("--reset", action="store_true", help="setup: empty the existing tables, except the load log")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "report" and (not args.name or not args.data):
        parser.error("report needs a NAME and --data")
    if args.command in JOBS and not args.warehouse:
        parser.error(f"{args.command} needs --warehouse")
    if args.command in ("ingest", "full-refresh") and not args.data:
        parser.error(f"{args.command} needs --data")
    return args


def run(args: argparse.Namespace) -> None:
    spark = build_session(master=args.master)
    if args.command == "report":
        getattr(folder, args.name)(spark, args.data).show(args.rows, truncate=False)
        return
    config = jobs.RefreshConfig(
        warehouse=Warehouse(args.warehouse),
        landing_dir=args.landing,
        backup_root=args.backup,
        backup_enabled=args.backup is not None,
    )
    audit = LoadAudit(config.warehouse)
    states = folder.read_states(spark, args.data) if args.data else None
    if args.command == "setup":
        out = layers.layer_setup(spark, config.warehouse, audit, args.reset)
        if states is not None:
            layers.declare_layer_tables(spark, config.warehouse, states)
    elif args.command == "ingest":
        raw = spark.read.parquet(folder.table_path(args.data, "cpi_data"))
        out = jobs.ingest_job(raw, folder.read_categories(spark, args.data), config, audit)
    elif args.command == "staging":
        out = jobs.staging_job(spark, config)
    elif args.command == "marts":
        out = jobs.mart_job(spark, config, states)
    elif args.command == "full-refresh":
        raw = spark.read.parquet(folder.table_path(args.data, "cpi_data"))
        out = jobs.full_refresh(raw, folder.read_categories(spark, args.data), config, audit, states)
    else:
        result = jobs.run_validation(spark, config.warehouse)
        if result.status != 0:
            raise RuntimeError("layer tables could not be read")
        out = result.report
    out.show(args.rows, truncate=False)


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    args = parse(sys.argv[1:] if argv is None else argv)
    return jobs.exit_status(lambda: run(args))


if __name__ == "__main__":
    sys.exit(main())
