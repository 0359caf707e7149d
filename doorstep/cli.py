"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from doorstep import schemas
from doorstep.functions.clock import DayRange
from doorstep.plans import bronze, gold
from doorstep.plans.builds import DEFAULT_TARGET, build
from doorstep.plans.daily_run import Extract, run_daily
from doorstep.plans.deliveries import apply_delivery, merge_late_messages
from doorstep.plans.erasure import erase_customers
from doorstep.plans.monthly_orders import (
    SEED_TARGET,
    SOURCE_TABLE,
    load_seed,
    monthly_orders_project,
)
from doorstep.quality.audits import source_tests
from doorstep.quality.data_tests import DataTestsFailed, count_failures, require_passed
from doorstep.session import build_session
from doorstep.sources.base import TableSource
from doorstep.sources.files import ParquetSource
from doorstep.sources.jdbc import JdbcSource
from doorstep.storage.compaction import TARGET_FILE_BYTES, compact
from doorstep.storage.warehouse import Warehouse
from doorstep.streaming import current, ingest, windows
from doorstep.streaming.feeds import FeedFolder
from doorstep.streaming.replay import Job, replay
from doorstep.streaming.runner import StreamRunner, await_all

# JDBC settings come from environment variables because command-line arguments are visible to all users on a host.
JDBC_URL = "DOORSTEP_JDBC_URL"
JDBC_USER = "DOORSTEP_JDBC_USER"
JDBC_PASSWORD = "DOORSTEP_JDBC_PASSWORD"

# Maps each streaming job name to its function and input feed schemas.
STREAMS = {
    "payloads": (ingest.land_payloads, [schemas.PAYLOAD_FEED_SCHEMA]),
    "dedup": (ingest.deduplicate_messages, [schemas.MESSAGE_FEED_SCHEMA]),
    "city-volume": (windows.count_city_messages, [schemas.MESSAGE_FEED_SCHEMA]),
    "sessions": (windows.emit_sessions, [schemas.MESSAGE_FEED_SCHEMA]),
    "alerts": (windows.alert_unanswered, [schemas.MESSAGE_FEED_SCHEMA]),
    "first-contacts": (
        windows.match_first_contacts,
        [schemas.ORDER_FEED_SCHEMA, schemas.MESSAGE_FEED_SCHEMA],
    ),
    "conversations": (current.track_conversations, [schemas.MESSAGE_FEED_SCHEMA]),
    "gold": (
        current.maintain_gold,
        [schemas.ORDER_FEED_SCHEMA, schemas.MESSAGE_FEED_SCHEMA],
    ),
    "monthly-counts": (current.maintain_monthly_counts, [schemas.ORDER_FEED_SCHEMA]),
}


class UsageError(ValueError):
    """Raised for an invalid combination of command-line arguments."""


def _create_source(args: Namespace) -> TableSource:
    if args.source_dir:
        return ParquetSource(args.source_dir)
    if JDBC_URL not in os.environ:
        raise UsageError(f"give --source-dir or set {JDBC_URL}")
    credentials = os.getenv(JDBC_USER), os.getenv(JDBC_PASSWORD)
    return JdbcSource(
        os.environ[JDBC_URL], *credentials, args.connections, args.split_column
    )


def _extract(warehouse: Warehouse, args: Namespace) -> None:
    """Land one source table in bronze, whole or for a range of days."""
    options = {
        "schema": args.schema,
        "partition_column": args.partition_column,
        "partition_name": args.partition_name,
    }
    if not args.days:
        table = bronze.extract_table(
            warehouse, _create_source(args), args.table, **options
        )
    elif args.partition_column:
        table = bronze.extract_days(
            warehouse,
            _create_source(args),
            args.table,
            days=DayRange(*args.days),
            **options,
        )
    else:
        raise UsageError("--days needs --partition-column")
    if args.preview:
        warehouse.preview(table)


def _build_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Build the gold table from stored orders and messages, whole or for a range of order days."""
    overrides = {
        name: value
        for name in gold.GoldBuildConfig._fields
        if (value := getattr(args, name))
    }
    if args.days:
        gold.backfill_gold(warehouse, DayRange(*args.days), **overrides)
    else:
        gold.build_gold(warehouse, **overrides)
    if args.preview:
        warehouse.preview(gold.GOLD_TABLE)


def _run_daily(warehouse: Warehouse, args: Namespace) -> None:
    """Extract orders and messages, then build gold."""
    extracts = [
        Extract(args.schema, args.orders, "creation_time"),
        Extract(args.schema, args.messages, "message_sent_time"),
    ]
    orders_table, messages_table = (
        bronze.bronze_table_name(extract.table, extract.schema) for extract in extracts
    )
    run_daily(
        warehouse,
        _create_source(args),
        args.run_id,
        extracts,
        orders_table,
        messages_table,
        args.through_silver,
    )


def _merge_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Apply a delivery of order changes to the bronze orders."""
    bronze.upsert_orders(warehouse, warehouse.spark.read.parquet(args.path))


def _merge_messages(warehouse: Warehouse, args: Namespace) -> None:
    """Add the new messages of a delivery to bronze and gold."""
    merge_late_messages(warehouse, warehouse.spark.read.parquet(args.path))


def _process_delivery(warehouse: Warehouse, args: Namespace) -> None:
    """Carry a delivery of order changes and messages through every layer up to gold."""
    apply_delivery(
        warehouse,
        *map(warehouse.spark.read.parquet, (args.order_changes, args.messages)),
    )


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase the messages of listed customers, and correct the gold table."""
    erase_customers(warehouse, warehouse.spark.read.parquet(args.customers))


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the small files of a table that is partitioned by day."""
    print(f"{len(compact(warehouse, args.table, args.target_bytes))} day(s) compacted")


def _seed(warehouse: Warehouse, args: Namespace) -> None:
    """Load CSV exports of the order descriptors as the source of the monthly models."""
    if not load_seed(warehouse, args.path, args.target):
        print(f"nothing loaded: seeds are for target {SEED_TARGET} only")


def _build_monthly_models(warehouse: Warehouse, args: Namespace) -> None:
    """Test the source of the monthly models, then build and publish them."""
    source_table = ".".join(
        filter(None, (args.source_catalog, args.source_schema, args.source_table))
    )
    project = monthly_orders_project(source_table=source_table)
    report = build(
        warehouse,
        project,
        args.target,
        args.select,
        args.full_refresh,
        args.recount_from,
    )
    for model, status in report.models.items():
        print(f"{model}: {status}")
    require_passed(report.failures)


def _validate_sources(warehouse: Warehouse, args: Namespace) -> None:
    """Test the stored source tables for missing values, repeated keys and broken links."""
    require_passed(
        count_failures(
            warehouse.read, source_tests(args.orders, args.messages, args.descriptors)
        )
    )


def _create_job_and_feeds(
    warehouse: Warehouse, args: Namespace
) -> tuple[Job, list[FeedFolder]]:
    job, feed_schemas = STREAMS[args.job]
    if len(args.feeds) != len(feed_schemas):
        raise UsageError(f"{args.job} reads {len(feed_schemas)} feed folder(s)")
    return job, [
        FeedFolder(warehouse.spark, *feed)
        for feed in zip(args.feeds, feed_schemas, strict=True)
    ]


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on folders to which feed records are added."""
    job, feeds = _create_job_and_feeds(warehouse, args)
    streams = [feed.stream(args.batch_bytes) for feed in feeds]
    await_all(job(StreamRunner(warehouse, args.checkpoints, args.interval), *streams))


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Fill a streaming job's tables, which must not exist yet, from archives of its feeds."""
    job, archives = _create_job_and_feeds(warehouse, args)
    replay(warehouse, job, [archive.read() for archive in archives])


def _source_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--source-dir",
        help=f"a folder of Parquet exports; without it, the database in {JDBC_URL}",
    )
    parser.add_argument(
        "-s", "--schema", default=bronze.DEFAULT_SCHEMA, help="the schema in the source"
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=JdbcSource.connections,
        help="per database table",
    )
    parser.add_argument(
        "--split-column",
        help="the indexed column by which the connections share a table",
    )
    return parser


def _write_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        help="only these days, END excluded",
    )
    parser.add_argument(
        "--preview", action="store_true", help="print the table's columns and five rows"
    )
    return parser


def _feed_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument(
        "feeds",
        nargs="+",
        help="Parquet folders; where there are two, the order feed comes first",
    )
    return parser


def build_parser() -> ArgumentParser:
    """Build the argument parser. Call ``args.run(warehouse, args)`` on the parsed arguments to run the selected job."""
    parser = ArgumentParser(
        prog="doorstep", description="Spark jobs for delivery orders and their chats."
    )
    parser.add_argument(
        "--root", help="the folder for new databases; by default the catalog decides"
    )
    parser.add_argument(
        "--format", default="parquet", help="the file format of new tables"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable[[Warehouse, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    command = add_command("extract", _extract, _source_options(), _write_options())
    command.add_argument("table")
    command.add_argument(
        "-p",
        "--partition-column",
        help="a date or time column by whose day to partition",
    )
    command.add_argument(
        "--partition-name", default=schemas.DATE_PARTITION, help="what to call that day"
    )

    command = add_command("gold", _build_gold, _write_options())
    command.add_argument("--orders", dest="orders_table", help="the stored order table")
    command.add_argument(
        "--messages", dest="messages_table", help="the stored message table"
    )
    command.add_argument(
        "--stage", choices=["last", "first"], help="whose order stage to report"
    )

    command = add_command("daily-run", _run_daily, _source_options())
    command.add_argument(
        "--orders", default="delivery_orders", help="the order table in the source"
    )
    command.add_argument(
        "--messages", default="chat_messages", help="the message table in the source"
    )
    command.add_argument(
        "--run-id", help="a restart under the same id keeps the finished extracts"
    )
    command.add_argument(
        "--through-silver",
        action="store_true",
        help="clean both tables before building gold",
    )

    add_command("merge-orders", _merge_orders).add_argument(
        "path", help="Parquet records of the order feed"
    )
    add_command("merge-messages", _merge_messages).add_argument(
        "path", help="Parquet records of the message feed"
    )

    command = add_command("deliver", _process_delivery)
    command.add_argument("order_changes", help="Parquet records of the order feed")
    command.add_argument("messages", help="Parquet records of the message feed")

    add_command("erase", _erase).add_argument(
        "customers", help="a Parquet table with the column customer_id"
    )

    command = add_command("compact", _compact)
    command.add_argument("table")
    command.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of a full file",
    )

    command = add_command("seed", _seed)
    command.add_argument("path", help="a CSV file or a folder of them")
    command.add_argument("--target", default=DEFAULT_TARGET)

    command = add_command("build", _build_monthly_models)
    command.add_argument(
        "--target",
        default=DEFAULT_TARGET,
        help="decides the schemas that the models go to",
    )
    schema, table = SOURCE_TABLE.split(".")
    command.add_argument(
        "--source-catalog",
        help="the catalog of the source table; by default the session's",
    )
    command.add_argument("--source-schema", default=schema)
    command.add_argument(
        "--source-table", default=table, help="an existing table of order descriptors"
    )
    command.add_argument(
        "--select",
        nargs="+",
        default=[],
        help="+model adds its upstream, model+ its downstream",
    )
    command.add_argument(
        "--recount-from",
        type=date.fromisoformat,
        help="keep the stored months before this one",
    )
    command.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild whole, despite --recount-from",
    )

    command = add_command("check", _validate_sources)
    command.add_argument(
        "--orders", default=bronze.BRONZE_ORDERS, help="the stored order table"
    )
    command.add_argument(
        "--messages", default=bronze.BRONZE_MESSAGES, help="the stored message table"
    )
    command.add_argument(
        "--descriptors", default=SOURCE_TABLE, help="the stored order descriptors"
    )

    command = add_command("stream", _stream, _feed_options())
    command.add_argument(
        "--checkpoints",
        required=True,
        help="a shared folder that records the job's progress",
    )
    command.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    command.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of this size, oldest first",
    )

    add_command("replay", _replay, _feed_options())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code. The session is stopped whether the job succeeds or not."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    with build_session(f"doorstep {args.command}") as spark:
        try:
            args.run(Warehouse(spark, args.root, args.format), args)
        except UsageError as error:
            parser.error(str(error))
        except DataTestsFailed as error:
            print(error, file=sys.stderr)
            return 1
    return 0
