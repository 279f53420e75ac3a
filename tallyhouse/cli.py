"""Validate, load and analyse retail data on Spark."""

from __future__ import annotations

import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from types import ModuleType

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as analytics_queries
from tallyhouse.feeds import queries as feed_queries
from tallyhouse.feeds.carts import sparse_cart_rows
from tallyhouse.feeds.users import flat_users
from tallyhouse.functions.text import strip
from tallyhouse.models import queries as model_queries
from tallyhouse.plans import queries as job_queries
from tallyhouse.plans.database_load import load_database
from tallyhouse.plans.database_report import export_database_report
from tallyhouse.plans.file_import import import_files
from tallyhouse.plans.incremental_load import load_increment
from tallyhouse.plans.merges import merge_customers, merge_orders
from tallyhouse.plans.product_feed import run_product_feed
from tallyhouse.plans.replay import replay_orphans
from tallyhouse.plans.sales_report import export_sales_report
from tallyhouse.plans.warehouse_load import load_warehouse, read_warehouse
from tallyhouse.quality import queries as quality_queries
from tallyhouse.quality.trial_data import write_synthetic_delivery
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.deliveries import read_delivered_table, read_delivery
from tallyhouse.sources.http import http_fetcher
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.json_files import read_json_as_pages
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import write_table
from tallyhouse.streaming import jobs as stream_jobs

FLATTENERS = {"users": flat_users, "carts": sparse_cart_rows}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries that run on a data directory, keyed by name."""
    return _get_public_functions(
        quality_queries, analytics_queries, feed_queries, job_queries, model_queries
    )


def generate(spark: SparkSession, args: Namespace) -> None:
    """Write an invented, deliberately dirty CSV delivery."""
    row_counts = {
        "customers": args.customers,
        "products": args.products,
        "orders": args.orders,
    }
    write_synthetic_delivery(spark, args.delivery, seed=args.seed, **row_counts)


def load(spark: SparkSession, args: Namespace) -> int:
    """Validate a CSV delivery and replace the warehouse's tables with it."""
    database = Database.from_settings(os.environ) if args.database else None
    warehouse = TableStore(spark, args.warehouse)
    result = load_warehouse(args.delivery, warehouse)
    result.summary().show()
    if not result.published:
        result.offenders().show(truncate=60)
        return 1
    if database:
        load_database(read_warehouse(warehouse), database, foreign_keys=True)
    return 0


def merge(spark: SparkSession, args: Namespace) -> int:
    """Update and insert a delivery's customers, its orders, or all of it, in the warehouse."""
    warehouse = TableStore(spark, args.warehouse)
    if args.table == "all":
        load_result = load_increment(
            read_delivery(spark, args.delivery), warehouse, enforce=args.enforce
        )
        load_result.summary.show()
        return int(
            not all(
                write_result.published for write_result in load_result.writes.values()
            )
        )
    if args.table == "customers":
        customers = read_delivered_table(spark, args.delivery, "customers")
        write_result = merge_customers(customers, warehouse, enforce=args.enforce)
    else:
        write_result = merge_orders(
            read_delivery(spark, args.delivery), warehouse, enforce=args.enforce
        )
    if write_result.published:
        warehouse.read(args.table).groupBy("merge_action").count().show()
    return int(not write_result.published)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Recover quarantined orders whose customer and product the warehouse now has."""
    warehouse = TableStore(spark, args.warehouse)
    result = replay_orphans(warehouse, warehouse.read_all(["customers", "products"]))
    result.rows.groupBy("old_reason", "new_reason").count().show(truncate=False)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the sales report from a warehouse, or else from the database in DB_* variables."""
    if args.warehouse:
        export_sales_report(
            read_warehouse(TableStore(spark, args.warehouse)), args.report_file
        )
    else:
        export_database_report(
            spark, Database.from_settings(os.environ), args.report_file
        )


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Request the product feed's URLs, one per line, and append to a store, or else to the DB_* database."""
    target = (
        TableStore(spark, args.store)
        if args.store
        else Database.from_settings(os.environ)
    )
    urls = (
        spark.read.text(args.url_file)
        .select(strip("value").alias("url"))
        .filter("url != ''")
    )
    print(
        f"The product table now has {run_product_feed(urls, http_fetcher(), target).count()} rows"
    )


def flatten(spark: SparkSession, args: Namespace) -> None:
    """Convert JSON documents of users or carts to flat CSV."""
    flattened = FLATTENERS[args.feed](
        read_json_as_pages(spark, args.json_path, args.feed)
    )
    write_csv(flattened, f"{args.output_dir}/{args.feed}.csv")


def import_exports(spark: SparkSession, args: Namespace) -> None:
    """Import CSV exports of users, payments, products and carts into typed tables."""
    import_files(args.input_dir, TableStore(spark, args.store)).show(
        100, truncate=False
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder or a store, and show its first rows."""
    query_fn = discover_queries()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query_fn).parameters
    result = query_fn(
        spark,
        args.data_dir,
        **({"output_dir": args.output_dir} if accepts_output_dir else {}),
    )
    if args.output_dir:
        result = write_table(result, f"{args.output_dir}/{args.name}.parquet")
    result.show(truncate=False)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job on the files that arrive in an inbox."""
    store = TableStore(spark, args.store)
    config = stream_jobs.StreamSetup(
        args.inbox, args.data_dir or args.inbox, store, args.interval
    )
    _get_public_functions(stream_jobs)[args.job](config).show(truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="show Spark's warnings and stack traces"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *path_args: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        return command_parser

    subparser = add_command("generate", generate, "delivery")
    for name, default in {
        "customers": 350,
        "products": 100,
        "orders": 500,
        "seed": 42,
    }.items():
        subparser.add_argument(f"--{name}", type=int, default=default)

    subparser = add_command("load", load, "delivery", "warehouse")
    subparser.add_argument(
        "--database", action="store_true", help="also load the DB_* database"
    )

    subparser = add_command("merge", merge, "delivery", "warehouse")
    subparser.add_argument(
        "--table", choices=["customers", "orders", "all"], default="orders"
    )
    subparser.add_argument(
        "--enforce", action="store_true", help="refuse a write that breaks a constraint"
    )

    add_command("replay", replay, "warehouse")
    add_command("report", report, "report_file").add_argument("--warehouse")
    add_command("fetch", fetch, "url_file").add_argument("store", nargs="?")
    add_command("import", import_exports, "input_dir", "store")

    subparser = add_command("flatten", flatten, "json_path", "output_dir")
    subparser.add_argument("--feed", choices=list(FLATTENERS), required=True)

    subparser = add_command("query", query)
    subparser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    subparser.add_argument(
        "data_dir", help="a data folder, or a store that `load` or `import` filled"
    )
    subparser.add_argument(
        "--output-dir", help="keep the result, and whatever the query writes, here"
    )

    subparser = add_command("follow", follow)
    subparser.add_argument("job", choices=list(_get_public_functions(stream_jobs)))
    subparser.add_argument(
        "inbox", help="files arrive in its folders named <table>.parquet"
    )
    subparser.add_argument("store")
    subparser.add_argument(
        "--data-dir", help="where the fixed tables lie, if not in the inbox"
    )
    subparser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a write was blocked, and 2 if the command failed."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN" if args.verbose else "FATAL")
    try:
        return args.action(spark, args) or 0
    except (ValueError, LookupError, OSError, PySparkException, Py4JJavaError) as error:
        if args.verbose:
            raise
        print(f"tallyhouse: {_format_error(error)}", file=sys.stderr)
        return 2


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _format_error(error: Exception) -> str:
    """Format an error without stack traces. For Java errors, include the root cause's message."""
    if not isinstance(error, Py4JJavaError):
        return f"{type(error).__name__}: {error}"
    java_exception = cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return f"{java_exception.toString().splitlines()[0]}\n{cause.getMessage()}"
