"""Load, verify or erase from the warehouse, refresh the dashboard, or run a single job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from starmart.jobs.registry import discover_jobs
from starmart.plans.dashboard import refresh_dashboard
from starmart.plans.erasure import erase_customers
from starmart.plans.manifest import Manifest
from starmart.plans.warehouse import load_warehouse
from starmart.reports.integrity import check_warehouse
from starmart.runtime.session import build_session
from starmart.sources.sqlite import SqliteSource
from starmart.sources.store import TableStore


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    source = args.source
    keys = dict(pair.split("=", 1) for pair in args.key)
    if args.sqlite:
        database = SqliteSource(spark, args.sqlite, loose=True)
        source = database.tables()
        keys = database.primary_keys() | keys
    warehouse = load_warehouse(
        spark,
        source,
        args.staging,
        args.warehouse,
        rebuild=args.rebuild,
        primary_keys=keys,
    )
    print(*Manifest.of(warehouse).published, sep="\n")


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    erase_customers(spark, args.staging, args.warehouse, args.since)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    failed = (
        check_warehouse(TableStore(spark, args.warehouse))
        .filter("Violations > 0")
        .collect()
    )
    if failed:
        raise SystemExit(
            "\n".join(f"{r.TableName} {r.Rule}: {r.Violations} rows" for r in failed)
        )
    print("All rules hold")


def _print_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = SqliteSource(spark, args.sqlite).tables()
    print(json.dumps({name: dict(df.dtypes) for name, df in tables.items()}, indent=2))


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    countries = spark.read.parquet(args.countries) if args.countries else None
    print(
        *refresh_dashboard(spark, args.warehouse, args.output, countries).names(),
        sep="\n",
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    locations = {
        name: getattr(args, name) for name in ("staging", "warehouse", "output")
    }
    locations = {name: location for name, location in locations.items() if location}
    if unsupported := sorted(
        set(locations).difference(inspect.signature(job).parameters)
    ):
        raise SystemExit(f"{args.job} takes no --{unsupported[0]}")
    result = job(spark, args.source, **locations)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    load = commands.add_parser(
        "load", help="bring the warehouse up to date with a full dump"
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder of Parquet source tables")
    source.add_argument("--sqlite", help="SQLite file, or a glob of several")
    load.add_argument("--staging", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument(
        "--rebuild", action="store_true", help="forget all earlier loads first"
    )
    load.add_argument(
        "--key",
        action="append",
        default=[],
        metavar="TABLE=COLUMN",
        help="a table's primary key",
    )
    load.set_defaults(action=_load)

    erase = commands.add_parser(
        "erase", help="erase the personal data of inactive customers"
    )
    erase.add_argument("--staging", required=True)
    erase.add_argument("--warehouse", required=True)
    erase.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="spare who ordered from this day on",
    )
    erase.set_defaults(action=_erase)

    verify = commands.add_parser(
        "verify", help="check a warehouse's keys; fail if any is broken"
    )
    verify.add_argument("--warehouse", required=True)
    verify.set_defaults(action=_verify)

    schema = commands.add_parser(
        "schema", help="print a SQLite source's tables and types as JSON"
    )
    schema.add_argument("--sqlite", required=True)
    schema.set_defaults(action=_print_schema)

    dashboard = commands.add_parser(
        "dashboard", help="refresh the dashboard's data sets"
    )
    dashboard.add_argument("--warehouse", required=True)
    dashboard.add_argument("--output", required=True)
    dashboard.add_argument(
        "--countries", help="Parquet country list; by default the ISO list"
    )
    dashboard.set_defaults(action=_dashboard)

    run = commands.add_parser("run", help="run one job on a folder of source tables")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("--source", required=True, help="folder of Parquet source tables")
    for name in ("--staging", "--warehouse", "--output"):
        run.add_argument(
            name, help="where the job keeps its tables, if it has such a location"
        )
    run.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.set_defaults(action=_run)

    commands.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    args.action(build_session(args.master), args)
