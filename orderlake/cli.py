"""Command-line interface. Each command runs one job and exits with status 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import (
    BuildFailed,
    OrderlakeError,
    SourceRejected,
    summarize_error,
)
from orderlake.jobs import build, daily, exports, ingest, loads, repairs
from orderlake.jobs.warehouse import Warehouse
from orderlake.plans.pricing import get_max_order_id
from orderlake.plans.staging import STAGING_MODELS, clean_orders
from orderlake.quality import checks, layers
from orderlake.schemas import REQUEST_TYPES
from orderlake.session import build_session
from orderlake.sources.csv_files import read_csv
from orderlake.sources.database import open_database
from orderlake.sources.json_files import write_json_lines
from orderlake.sources.landing import LandingFolder
from orderlake.sources.scratch import create_control_df, materialize
from orderlake.streaming.landing import start_daily_runs

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "history",
    "reports",
    "streaming",
    "learning",
)

Command = Callable[[Warehouse, Namespace], DataFrame | None]
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Command, tuple[Argument, ...]]] = {}


def make_argument(name: str, description: str, **options: object) -> Argument:
    return name, {"help": description, **options}


def command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    """Register a function as a warehouse subcommand. A returned DataFrame becomes its output."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


DATABASE_HELP = "a JDBC URL or the path of a SQLite file"
LANDING_ARGUMENTS = (
    make_argument("landing", "the folder that order files arrive in"),
    make_argument("--archive", "where finished files go (default: <landing>/archive)"),
    make_argument("--failed", "where files are set aside (default: <landing>/failed)"),
)


@command(
    "bootstrap",
    make_argument("--customers", DATABASE_HELP, required=True),
    make_argument("--products", "JSON array files", required=True),
    make_argument("--orders", "the historical order CSV", required=True),
    make_argument("--inventory", "the stock feed CSV", required=True),
)
def _bootstrap(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load all four sources into the raw layer, stopping at the first failure."""
    source_paths = {
        name: getattr(args, name) for name in ("products", "orders", "inventory")
    }
    results = loads.bootstrap(
        warehouse, customers=open_database(args.customers), **source_paths
    )
    for result in results:
        if result.error:
            raise SourceRejected(f"{result.source}: {result.error}")
    return loads.describe_bootstrap(warehouse, results)


@command(
    "load-customers",
    make_argument("database", DATABASE_HELP),
    make_argument("--table", "the customer table", default="customers"),
)
def _load_customers(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite raw customers from a database table."""
    loads.load_customers(warehouse, open_database(args.database), args.table)


@command("load-products", make_argument("path", "JSON array files"))
def _load_products(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite raw products from JSON array files."""
    loads.load_product_files(warehouse, args.path)


@command("pull-products", make_argument("urls", "all pages of the catalog", nargs="+"))
def _pull_products(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite raw products with a full pull from the catalog API."""
    loads.load_product_pull(
        warehouse, create_control_df(warehouse.spark, zip(args.urls), "url string")
    )


@command("load-history", make_argument("path", "a CSV file or a folder of them"))
def _load_history(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite raw orders from the historical CSV."""
    loads.load_order_history(warehouse, args.path)


@command("load-inventory", make_argument("path", "a CSV file or a folder of them"))
def _load_inventory(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite raw inventory from the inventory feed."""
    loads.load_inventory(warehouse, args.path)


@command("ingest", make_argument("paths", "daily order files", nargs="+"))
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert daily order files into raw orders, loading each file at most once."""
    results = ingest.ingest_order_files(warehouse, args.paths)
    if rejections := [
        f"{result.file_name}: {result.reason}" for result in results if result.reason
    ]:
        raise SourceRejected("; ".join(rejections))


@command(
    "build",
    make_argument(
        "--full-refresh", "rebuild the fact instead of merging", action="store_true"
    ),
    make_argument("--lookback-days", "how far back to merge", type=float, default=2),
)
def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Build the silver views and gold tables, gated by data quality checks."""
    options = {
        "full_refresh": args.full_refresh,
        "lookback": timedelta(args.lookback_days),
    }
    build.build_warehouse(warehouse, **options).raise_if_failed()


@command("repair-fact")
def _repair_fact(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge orders missed by the lookback window, without a full refresh."""
    return repairs.repair_fact(warehouse)


@command("backfill-customers")
def _backfill_customers(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Backfill state and tier on orders with late-arriving customer records."""
    return repairs.backfill_customers(warehouse)


@command(
    "reconcile",
    make_argument("--orders", "list orders instead of days", action="store_true"),
)
def _reconcile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reconcile the gold layer against raw and show the mismatched days or orders."""
    orders = warehouse.silver(clean_orders)
    fact = warehouse.built("fct_orders")
    if args.orders:
        return layers.find_fact_drift(orders, fact)
    reconciliation = layers.reconcile_days(
        orders, fact, warehouse.built("mart_daily_sales")
    )
    return reconciliation.filter("NOT balanced").orderBy("order_day")


@command(
    "daily",
    *LANDING_ARGUMENTS,
    make_argument("--all", "go on until no file remains", action="store_true"),
)
def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest the next landing file, build the warehouse and archive the file."""
    landing = _get_landing_folder(warehouse, args)
    daily.run_daily(warehouse, landing)
    while args.all and landing.waiting():
        daily.run_daily(warehouse, landing)


@command(
    "watch",
    *LANDING_ARGUMENTS,
    make_argument("--every", "such as '5 minutes' (default: catch up and stop)"),
)
def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Run the daily job as a stream over the landing folder."""
    stream_dir = f"{warehouse.root}/runs/landing-stream"
    landing = _get_landing_folder(warehouse, args)
    start_daily_runs(
        warehouse, landing, stream_dir, every=args.every
    ).awaitTermination()


@command("clear-backlog", *LANDING_ARGUMENTS)
def _clear_backlog(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load all valid landing files and quarantine the rest."""
    return daily.clear_backlog(warehouse, _get_landing_folder(warehouse, args))


@command("pending", *LANDING_ARGUMENTS)
def _pending(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the landing files in processing order."""
    pending_files = daily.list_pending_files(
        _get_landing_folder(warehouse, args), warehouse.ledger.read()
    )
    return pending_files.orderBy("position")


@command("ledger")
def _ledger(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the load ledger, latest file first."""
    return (
        warehouse.ledger.read().drop("sequence").orderBy("file_name", ascending=False)
    )


@command(
    "check", make_argument("--violations", "list the offenders", action="store_true")
)
def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Run data quality checks on the stored tables without building anything."""
    models = {model.name: warehouse.silver(model) for model in STAGING_MODELS}
    models |= {
        name: table.read() for name, table in warehouse.gold.items() if table.exists()
    }
    runnable_checks = [
        check for check in checks.WAREHOUSE_CHECKS if check.model in models
    ]
    if args.violations:
        result = failures = materialize(
            checks.check_violations(models, runnable_checks)
        )
    else:
        result = materialize(checks.check_report(models, runnable_checks))
        failures = result.filter("failures > 0")
    _output_result(result, args)
    if not failures.isEmpty():
        raise BuildFailed("the stored tables do not pass the data checks")


@command("compact")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact upserts to raw orders and the fact table into their snapshots."""
    warehouse.orders.compact()
    warehouse.fact.compact()


@command(
    "intake",
    make_argument("requests", "order requests as CSV"),
    make_argument("folder", "where each day's order file is written"),
)
def _intake(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Price order requests, assign order ids and write daily order files."""
    requests = read_csv(warehouse.spark, args.requests, REQUEST_TYPES)
    max_order_id = get_max_order_id(warehouse.loaded("orders"))
    return exports.process_order_requests(
        requests, warehouse.built("dim_products"), max_order_id, args.folder
    )


@command(
    "export-orders", make_argument("folder", "replaced by one subfolder per order day")
)
def _export_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Export raw orders as CSV."""
    exports.export_orders_by_day(warehouse.loaded("orders"), args.folder)


@command(
    "export-products",
    make_argument("folder", "replaced by files with one record per line"),
)
def _export_products(warehouse: Warehouse, args: Namespace) -> None:
    """Export raw products as JSON."""
    write_json_lines(warehouse.loaded("products").drop("loaded_at"), args.folder)


@command(
    "publish-sales",
    make_argument("database", DATABASE_HELP),
    make_argument("--table", "the table to replace", default="mart_daily_sales"),
)
def _publish_sales(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the daily sales mart to a database and verify it."""
    mart = warehouse.built("mart_daily_sales")
    return exports.publish_sales(mart, open_database(args.database), args.table)


@command(
    "sql",
    make_argument(
        "statement", "over views such as silver_stg_orders or gold_fct_orders"
    ),
)
def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Query any layer with Spark SQL."""
    warehouse.publish_views()
    return warehouse.spark.sql(args.statement)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs and reports that run on a folder of extracts, keyed by name."""
    modules = [
        import_module(f"orderlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    if args.command == "queries":
        for name, func in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(func).splitlines()[0]}")
        return 0
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        if args.command == "query":
            query = discover_queries()[args.name]
            result = query(
                spark, args.folder, **_parse_query_parameters(query, args.set)
            )
        else:
            handler, _ = _COMMANDS[args.command]
            warehouse = Warehouse(
                spark, args.warehouse, catalog=args.catalog, null_words=args.null
            )
            result = handler(warehouse, args)
        if result is not None:
            _output_result(result, args)
    except (
        OrderlakeError,
        FileNotFoundError,
        FileExistsError,
        StreamingQueryException,
    ) as error:
        log.error("%s", summarize_error(error))
        return 1
    return 0


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _parse_query_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse a query's optional parameters from `name=value` strings, with ISO dates and times."""
    _, _, *optional_params = inspect.signature(query).parameters.values()
    defaults = {param.name: param.default for param in optional_params}
    params = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise OrderlakeError(
                f"{query.__name__} takes {list(defaults)}, but not {name}"
            )
        is_temporal = isinstance(defaults[name], date)
        params[name] = (
            defaults[name].fromisoformat(raw_value) if is_temporal else raw_value
        )
    return params


def _get_landing_folder(warehouse: Warehouse, args: Namespace) -> LandingFolder:
    return LandingFolder(warehouse.spark, args.landing, args.archive, args.failed)


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--master", help="such as local[*] (default: what spark-submit chose)"
    )
    parent_parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting as key=value"
    )
    parent_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    parent_parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to show"
    )

    parser = argparse.ArgumentParser(
        "orderlake", description="A retail order warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=[parent_parser], help=help_text, description=help_text
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds the warehouse's tables"
        )
        subparser.add_argument(
            "--catalog", action="store_true", help="keep views in Spark's catalog"
        )
        subparser.add_argument(
            "--null", action="append", default=[], help="CSV text that means null"
        )
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    subparsers.add_parser(
        "queries", help="List the jobs and reports that run on extracts."
    )
    query_parser = subparsers.add_parser(
        "query", parents=[parent_parser], help="Run one of them."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "folder", help="a folder of Parquet extracts or, for reports, a warehouse"
    )
    query_parser.add_argument(
        "--set", action="append", default=[], help="such as as_of=2026-09-01"
    )
    return parser
