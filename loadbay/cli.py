"""Load, check and audit a retail data warehouse. Every command can be run again after a failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from loadbay import queries
from loadbay.errors import LoadError
from loadbay.functions.dates import register_tenure_months
from loadbay.operators.audit import Stamp
from loadbay.plans import (
    changes,
    corrections,
    daily,
    facts,
    maintenance,
    repairs,
    trails,
)
from loadbay.plans.customers import close_missing_customers
from loadbay.plans.sales import ORPHANS, SALES_TABLE
from loadbay.schemas import SALES, TABLES, WAREHOUSE_TABLES
from loadbay.session import build_session
from loadbay.sources.files import Files
from loadbay.sources.tables import read_feeds, read_table, require_columns, table_path
from loadbay.sources.warehouse import Warehouse
from loadbay.streaming.activity import DailyCountsJob, SessionsJob
from loadbay.streaming.loads import CustomersJob, ExportsJob, SalesJob
from loadbay.streaming.replica import ReplicaJob
from loadbay.streaming.waiting import AwaitCustomersJob

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAM_JOBS = {
    job.name: job
    for job in (
        ExportsJob,
        SalesJob,
        CustomersJob,
        AwaitCustomersJob,
        ReplicaJob,
        DailyCountsJob,
        SessionsJob,
    )
}
SHOWN_ROWS = 50


def init(spark: SparkSession, options: Namespace) -> None:
    """Start a warehouse from a folder of Parquet tables, without copying them."""
    files = Files(spark, options.tables)
    with Warehouse(spark, options.warehouse).transaction("init") as transaction:
        for table in WAREHOUSE_TABLES:
            if files.exists(path := table_path(options.tables, table)):
                require_columns(spark.read.parquet(path), TABLES[table], table)
                transaction.adopt(table, path, TABLES[table])
        if not transaction.writes:
            raise LoadError(
                f"{options.tables} holds none of {', '.join(WAREHOUSE_TABLES)}"
            )
    log.info("started with %s", ", ".join(write.table for write in transaction.writes))


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load one date's customers and sales, or finish that load if it was stopped."""
    warehouse = Warehouse(spark, options.warehouse)
    batch = daily.DailyLoad(
        warehouse,
        options.date,
        fail_on_orphans=options.fail_on_orphans,
        register_towns=options.register_towns,
        screen_sales=options.screen_sales,
        whole_snapshots=not options.delivery,
    )
    if options.inbox:
        batch.run_from_files(options.inbox)
    else:
        batch.run(*read_feeds(spark, options.feeds))
    return batch.report()


def backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load every delivery date of the feeds that is not loaded yet, oldest first."""
    warehouse = Warehouse(spark, options.warehouse)
    daily.backfill(warehouse, *read_feeds(spark, options.feeds))
    return daily.read_run_log(warehouse).orderBy(desc(daily.DELIVERY_DATE))


def watch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in an inbox."""
    job = STREAM_JOBS[options.job](Warehouse(spark, options.warehouse), options.inbox)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
    return job.result()


def repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Release orphans whose customer has come, remove doubled sales, or restore outlier flags."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.fault == "orphans":
        return repairs.release_quarantined_orphans(warehouse)
    if options.fault == "doubles":
        return repairs.deduplicate_sales(warehouse, Stamp.now(spark))
    return repairs.restore_outlier_flags(warehouse)


def refresh_facts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reload the fact table and its insert audit with all sales, or with one year's."""
    warehouse = Warehouse(spark, options.warehouse)
    sales = warehouse.read(SALES_TABLE, years=[options.year] if options.year else None)
    facts.refresh_facts(warehouse, sales, Stamp.now(spark), options.year)
    return facts.reconcile_with_audit(warehouse)


def append_facts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Carry the sales loaded since the last refresh or append into the fact table, audited."""
    warehouse = Warehouse(spark, options.warehouse)
    facts.append_facts(warehouse, Stamp.now(spark))
    return facts.reconcile_with_audit(warehouse)


def set_price(spark: SparkSession, options: Namespace) -> None:
    """Correct a sale's price in the fact table, and log its old values."""
    sale = col("idventa") == options.sale
    price = {"precio": lit(options.price)}
    matched = facts.update_facts(
        Warehouse(spark, options.warehouse), sale, price, Stamp.now(spark)
    )
    log.info("updated %d rows", matched)


def apply_log(spark: SparkSession, options: Namespace) -> None:
    """Merge the transaction log into the fact table, up to a cutoff."""
    records = read_table(spark, options.feeds, "bitacora")
    changes.apply_log(Warehouse(spark, options.warehouse), records, options.cutoff)


def apply_corrections(spark: SparkSession, options: Namespace) -> DataFrame:
    """Carry the edits and deletions of a full sales snapshot into the fact table."""
    warehouse, (_, snapshot) = Warehouse(spark, options.warehouse), read_feeds(
        spark, options.feeds
    )
    return corrections.apply_corrections(
        warehouse, snapshot, Stamp.now(spark), options.max_share
    )


def days_to_reload(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the days on which a full sales snapshot holds something that a load would mend."""
    warehouse, (_, snapshot) = Warehouse(spark, options.warehouse), read_feeds(
        spark, options.feeds
    )
    sales, held = (warehouse.read(table, SALES) for table in (SALES_TABLE, ORPHANS))
    return corrections.find_days_to_reload(snapshot, sales, held)


def close_missing(spark: SparkSession, options: Namespace) -> DataFrame:
    """Mark as closed the customers that a full snapshot no longer lists."""
    warehouse, (snapshot, _) = Warehouse(spark, options.warehouse), read_feeds(
        spark, options.feeds
    )
    return close_missing_customers(
        warehouse, snapshot, Stamp.now(spark), options.max_share
    )


def log_sizes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the rows of tables and add them to the size log."""
    warehouse = Warehouse(spark, options.warehouse)
    return trails.log_table_sizes(warehouse, options.table, Stamp.now(spark))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a table into evenly sized files."""
    maintenance.compact(Warehouse(spark, options.warehouse), options.table)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders that no table uses any more."""
    for folder in maintenance.find_unused_folders(Warehouse(spark, options.warehouse)):
        print(folder)


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query over the warehouse's tables."""
    Warehouse(spark, options.warehouse).register_views()
    register_tenure_months(spark)
    return spark.sql(options.statement)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables, which stays unchanged."""
    available = queries.get_queries_by_name()
    if options.name not in available:
        raise LoadError(f"no query {options.name}; choose from {', '.join(available)}")
    return available[options.name](spark, options.tables)


def build_parser() -> ArgumentParser:
    """The commands and their arguments."""
    parser = ArgumentParser(prog="loadbay", description=__doc__)
    parser.add_argument(
        "--output", help="a new folder for the result as Parquet; else it is shown"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, folder: str = "warehouse") -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(name, help=text, description=text)
        added.add_argument(folder, help=f"the folder of the {folder}")
        added.set_defaults(command=command)
        return added

    add(init).add_argument("tables", help="a folder with one <table>.parquet per table")

    loading = add(load)
    loading.add_argument(
        "date", type=date.fromisoformat, help="the batch date, as yyyy-mm-dd"
    )
    source = loading.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--inbox", help="a folder with the files clientes*.csv and ventas*.csv"
    )
    source.add_argument("--feeds", help="a folder with both feeds as Parquet tables")
    loading.add_argument(
        "--fail-on-orphans", action="store_true", help="stop, not quarantine"
    )
    loading.add_argument(
        "--register-towns", action="store_true", help="give new towns ids first"
    )
    loading.add_argument(
        "--screen-sales", action="store_true", help="log errors, store audit keys"
    )
    loading.add_argument(
        "--delivery", action="store_true", help="the feeds are no full snapshots"
    )

    for comparing in (add(backfill), add(days_to_reload)):
        comparing.add_argument(
            "feeds", help="a folder with both feeds as Parquet tables"
        )

    watching = add(watch)
    watching.add_argument("job", choices=STREAM_JOBS)
    watching.add_argument("inbox")
    watching.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )

    add(repair).add_argument("fault", choices=["orphans", "doubles", "flags"])
    add(refresh_facts).add_argument("--year", type=int)
    add(append_facts)

    pricing = add(set_price)
    pricing.add_argument("sale", type=int)
    pricing.add_argument("price", type=Decimal)

    applying = add(apply_log)
    applying.add_argument("feeds", help="a folder with the log as bitacora.parquet")
    applying.add_argument("cutoff", type=datetime.fromisoformat)

    for removing in (add(apply_corrections), add(close_missing)):
        removing.add_argument(
            "feeds", help="a folder with both full snapshots as Parquet tables"
        )
        removing.add_argument(
            "--max-share",
            type=float,
            default=0.05,
            help="refuse if more of the table is missing",
        )

    add(log_sizes).add_argument("table", nargs="+")
    add(compact).add_argument("table")
    add(unused)
    add(sql).add_argument("statement")
    add(query, "tables").add_argument("name")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a job refused to publish."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    try:
        result = options.command(build_session(), options)
    except LoadError as error:
        log.error("%s", error)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(SHOWN_ROWS, truncate=False)
    return 0
