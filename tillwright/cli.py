"""Command-line interface for full refreshes, incremental updates and reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillwright.incremental import repairs
from tillwright.incremental.customers import upsert_customers
from tillwright.incremental.fact_merge import merge_orders
from tillwright.incremental.order_lines import upsert_order_lines
from tillwright.incremental.products import upsert_products
from tillwright.model.shop import Shop
from tillwright.plans.bootstrap import bootstrap
from tillwright.plans.refresh import RefreshFailed, refresh
from tillwright.plans.tasks import build_standard_reports
from tillwright.session import create_local_session, get_or_create_session
from tillwright.sources import schemas
from tillwright.streaming.dimensions import track_customers
from tillwright.streaming.jobs import read_feed
from tillwright.streaming.order_feed import enrich_updates, monitor_feed
from tillwright.streaming.order_files import ingest_order_files
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import CORE_TABLES

log = logging.getLogger("tillwright")

QUERY_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "reports",
    "incremental",
    "streaming",
    "mining",
    "learning",
)
FEEDS = {
    "orders": (schemas.ORDER_UPDATE_SCHEMA, merge_orders),
    "order-lines": (schemas.ORDER_UPDATE_SCHEMA, upsert_order_lines),
    "customers": (schemas.CUSTOMER_UPDATE_SCHEMA, upsert_customers),
    "products": (schemas.PRODUCT_UPDATE_SCHEMA, upsert_products),
}
STREAMS = {
    "order-files": (None, ingest_order_files),
    "enrich-orders": (schemas.ORDER_UPDATE_SCHEMA, enrich_updates),
    "monitor-orders": (schemas.ORDER_UPDATE_SCHEMA, monitor_feed),
    "customers": (schemas.CUSTOMER_UPDATE_SCHEMA, track_customers),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a refresh failed a quality gate."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except RefreshFailed as exc:
        log.error("%s", exc)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module. Each takes a session and a data folder."""
    modules = [
        import_module(f"tillwright.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild all tables and reports from the files in a landing folder."""
    result = refresh(
        _open_warehouse(options),
        options.landing,
        price_order=options.price_order,
        resume=options.resume,
    )
    for outcome in result.outcomes:
        print(
            f"{outcome.task:<24}{outcome.status:<9}{', '.join(outcome.failed_rules)}".rstrip()
        )
    result.raise_on_failure()


def _bootstrap(options: argparse.Namespace) -> None:
    """Load all tables from Parquet extracts, skipping quality gates."""
    warehouse = _open_warehouse(options)
    bootstrap(warehouse, Shop(warehouse.spark, options.data), *CORE_TABLES)


def _apply(options: argparse.Namespace) -> None:
    """Apply one batch of a change feed, stored as Parquet."""
    warehouse = _open_warehouse(options)
    schema, apply_batch = FEEDS[options.feed]
    apply_batch(warehouse, warehouse.spark.read.schema(schema).parquet(options.load))


def _stream(options: argparse.Namespace) -> None:
    """Process the files added to a folder since the last run, or watch it continuously."""
    warehouse = _open_warehouse(options)
    schema, make_job = STREAMS[options.job]
    job = make_job(
        warehouse,
        read_feed(warehouse.spark, options.inbox, schema) if schema else options.inbox,
    )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def _repair(options: argparse.Namespace) -> None:
    """Replay the quarantined fact rows, or backfill one year, against the current dimensions."""
    warehouse = _open_warehouse(options)
    if options.year is None:
        repairs.replay_quarantine(warehouse, *warehouse.dimensions())
    else:
        repairs.backfill_year(warehouse, options.year, *warehouse.dimensions())


def _compact(options: argparse.Namespace) -> None:
    """Compact every table that has incremental changes to restore read performance."""
    warehouse = _open_warehouse(options)
    for table in warehouse.register_tables():
        warehouse.compact(table)


def _sql(options: argparse.Namespace) -> None:
    """Run a query over the stored tables, named like gold.fact_order."""
    warehouse = _open_warehouse(options)
    warehouse.register_tables()
    warehouse.spark.sql(options.statement).show(options.rows, truncate=False)


def _report(options: argparse.Namespace) -> None:
    """Run the standard reports on the warehouse tables and print the first rows of each."""
    for name, report_df in build_standard_reports(_open_warehouse(options)).items():
        print(name)
        report_df.show(options.rows, truncate=False)


def _query(options: argparse.Namespace) -> None:
    """Run a named query over a folder of extracts."""
    result_df = discover_queries()[options.name](_open_session(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:<32}{inspect.getdoc(query)}")


def _open_session(options: argparse.Namespace) -> SparkSession:
    return (
        create_local_session(options.local)
        if options.local
        else get_or_create_session()
    )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_open_session(options), options.warehouse, options.prefix)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwright", description="A retail profit warehouse on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="root folder of the tables"
            )
            subparser.add_argument(
                "--prefix", default="", help="put before the layer names in the catalog"
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "landing", help="folder with JSON orders, XLSX customers and CSV products"
    )
    refresh_parser.add_argument(
        "--price-order",
        choices=("value", "text"),
        default="value",
        help="how prices compare",
    )
    refresh_parser.add_argument(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="redo a run that broke off",
    )

    add_command("bootstrap", _bootstrap).add_argument("data", help="folder of extracts")

    apply_parser = add_command("apply", _apply)
    apply_parser.add_argument("feed", choices=FEEDS)
    apply_parser.add_argument("load", help="Parquet file or folder")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "inbox",
        help="folder in which order documents or Parquet files of a feed arrive",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch after each such interval, like '1 minute'",
    )

    add_command("repair", _repair).add_argument(
        "--year", type=int, help="rebuild all lines of this year"
    )
    add_command("report", _report).add_argument(
        "--rows", type=int, default=20, help="rows to print of each"
    )
    add_command("compact", _compact)

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement", help="Spark SQL")
    sql_parser.add_argument("--rows", type=int, default=20, help="rows to print")

    query_parser = add_command("query", _query, needs_warehouse=False)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument("data", help="folder of extracts")
    query_parser.add_argument("--rows", type=int, default=20, help="rows to print")
    query_parser.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )

    add_command("list", _list, needs_warehouse=False)
    return parser
