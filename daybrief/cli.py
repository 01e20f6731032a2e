"""Command-line interface with one subcommand per scheduled job."""

import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from daybrief.catalog import discover_queries
from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.dates import today
from daybrief.incremental.daily_metrics import DailyMetricsTable
from daybrief.incremental.earliest import FirstSeenTable
from daybrief.incremental.user_days import UserDayTable
from daybrief.ingest import queries as ingest
from daybrief.ingest.loading import LineLoader
from daybrief.ingest.parsing import FEED_JSON, MESSAGE_TSV
from daybrief.plans import extracts, jobs
from daybrief.plans import queries as plans
from daybrief.plans.morning import run_daily_pipeline
from daybrief.session import get_session
from daybrief.sources.events import (
    read_feed,
    read_feed_and_messages,
    read_table,
    split_by_load_time,
    get_table_path,
)
from daybrief.sources.jdbc import SLICES, Connection
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, REPORT_RUNS
from daybrief.streaming import activity, daily
from daybrief.streaming.ingest import FeedIngestJob
from daybrief.streaming.milestones import PostMilestonesJob
from daybrief.upkeep.erasure import erase_users
from daybrief.upkeep.expiry import build_daily_history, expire_events
from daybrief.upkeep.store import Delivery, PersistentStore

_EXPORT_FORMATS = {"feed": FEED_JSON, "messenger": MESSAGE_TSV}

# Database credentials are read from the environment to keep them off the command line.
_DB_CREDENTIAL_ENV_VARS = {
    "user": "DAYBRIEF_DB_USER",
    "password": "DAYBRIEF_DB_PASSWORD",
}

_STREAMING_JOBS = {
    "feed-ingest": FeedIngestJob,
    "feed-daily": daily.FeedDailyJob,
    "messenger-daily": daily.MessengerDailyJob,
    "cross-service-users": daily.CrossServiceUsersJob,
    "new-users": daily.NewUsersJob,
    "sliding-activity": activity.SlidingActivityJob,
    "feed-sessions": activity.FeedSessionsJob,
    "post-milestones": PostMilestonesJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.run(get_session(f"daybrief {args.command}"), args)
    except (ValueError, AnalysisException) as error:
        print(f"daybrief: {error}", file=sys.stderr)
        return 1
    return 0


def _run_feed_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the basic feed report and print its digest."""
    report = jobs.run_feed_report(spark, args.input, args.output, args.as_of, args.days)
    _print_digests(jobs.digest_texts(report))


def _run_app_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the app-wide report and print its digests."""
    first_seen = FirstSeenTable(spark, args.first_seen) if args.first_seen else None
    if args.resumable:
        as_of = args.as_of or today()
        stages = extracts.event_extracts(
            *read_feed_and_messages(spark, args.input), as_of, args.days
        )
        report = extracts.publish_extracts(spark, stages, args.output, as_of)
    else:
        window = (args.as_of, args.days)
        report = jobs.run_app_report(
            spark, args.input, args.output, *window, first_seen
        )
    _print_digests(jobs.digest_texts(report))


def _run_warehouse_report(spark: SparkSession, args: Namespace) -> None:
    """Start or resume the app-wide report from the SQL database at a JDBC URL."""
    credentials = {
        option: os.environ[name]
        for option, name in _DB_CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    connection = Connection(args.input, credentials)
    warehouse = extracts.Warehouse(
        connection, args.feed_table, args.message_table, args.slices
    )
    report = extracts.run_warehouse_report(
        spark, warehouse, args.output, args.as_of, args.days
    )
    _print_digests(jobs.digest_texts(report))


def _run_morning_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Ingest a delivery into the event store, then publish the app-wide report from the store."""
    table_paths = (
        get_table_path(args.input, schema) for schema in (FEED_ACTIONS, MESSAGE_ACTIONS)
    )
    delivery = Delivery(args.delivery, *map(spark.read.parquet, table_paths))
    report = run_daily_pipeline(
        delivery, args.store, args.output, args.as_of, args.days
    )
    _print_digests(jobs.digest_texts(report))


def _run_expire(spark: SparkSession, args: Namespace) -> None:
    """Replace stored raw events older than the report window with exact aggregates."""
    expire_events(PersistentStore(spark, args.store), args.as_of or today(), args.days)


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users' history from a store and filter it out of later deliveries."""
    erase_users(
        PersistentStore(spark, args.store), spark.read.parquet(args.users), args.cutoff
    )


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """Write daily metrics for all stored days, including expired ones, to a new directory."""
    build_daily_history(PersistentStore(spark, args.store)).write.parquet(args.output)


def _print_digests(texts: Sequence[str]) -> None:
    print("\n\n".join(texts) or "There is nothing to report for this window.")


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the daily tables for all reports that the scheduler missed."""
    backfilled_df = plans.report_backfill(spark, args.input, args.days, args.output)
    print(
        f"Wrote {backfilled_df.select('report', 'as_of').distinct().count()} missed reports."
    )


def _run_conform(spark: SparkSession, args: Namespace) -> None:
    """Ingest both event tables into a date-partitioned store, quarantining invalid rows."""
    counts_df = ingest.conform_events(spark, args.input, args.output, args.delivery)
    counts_df.groupBy("service").sum("stored", "quarantined").show()


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load each of a service's exported lines into its event table exactly once."""
    export_format = _EXPORT_FORMATS[args.service]
    LineLoader(spark, args.output, export_format).load(
        read_table(spark, args.input, export_format.lines)
    )


def _run_first_seen(spark: SparkSession, args: Namespace) -> None:
    """Merge feed events into the table of first-seen dates per user and source."""
    if args.since is None:
        feed_df = read_feed(spark, args.input)
    else:
        _, feed_df = split_by_load_time(
            read_feed(spark, args.input, need=["loaded_at"]), args.since
        )
    FirstSeenTable(spark, args.output).merge(feed_df)


def _run_user_days(spark: SparkSession, args: Namespace) -> None:
    """Build the user-day table, or refresh the dates affected by new events."""
    table = UserDayTable(spark, args.output)
    if args.since is None:
        table.build(*read_feed_and_messages(spark, args.input))
    else:
        table.refresh(
            *read_feed_and_messages(spark, args.input, need=["loaded_at"]), args.since
        )


def _run_daily_metrics(spark: SparkSession, args: Namespace) -> None:
    """Merge the delivered feed reports into the persistent daily metrics table."""
    runs_df = read_table(spark, args.input, REPORT_RUNS)
    if args.since is not None:
        _, runs_df = split_by_load_time(runs_df, args.since, column="started_at")
    feed_df = read_feed(spark, args.input, need=["loaded_at"])
    DailyMetricsTable(spark, args.output).merge(feed_df, runs_df)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on files arriving in the input directory."""
    job = _STREAMING_JOBS[args.job](spark, args.output)
    job.follow(args.input, args.interval, args.max_files)
    if args.settle:
        job.settle()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows, or write the full result to a new directory."""
    query = discover_queries()[args.name]
    options = {"as_of": args.as_of} if args.as_of else {}
    if options and "as_of" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} covers all days and takes no --as-of")
    result_df = query(spark, args.input, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="daybrief", description="Daily product reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_io_command(
        name: str, handler: Callable, output_required: bool = True
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--input", required=True, help="the data folder, or a JDBC address"
        )
        subparser.add_argument(
            "--output", required=output_required, help="the folder to write to"
        )
        return subparser

    feed_report = add_io_command("feed-report", _run_feed_report)
    app_report = add_io_command("app-report", _run_app_report)
    exclusive_group = app_report.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--first-seen", help="a first-seen table to use instead of all history"
    )
    exclusive_group.add_argument(
        "--resumable", action="store_true", help="keep each finished extract"
    )
    warehouse = add_io_command("warehouse-report", _run_warehouse_report)
    warehouse.add_argument("--feed-table", default=FEED_ACTIONS.name)
    warehouse.add_argument("--message-table", default=MESSAGE_ACTIONS.name)
    warehouse.add_argument(
        "--slices", type=int, default=SLICES, help="connections per read"
    )
    morning = add_io_command("morning", _run_morning_pipeline)
    morning.add_argument(
        "--delivery", required=True, help="a name under which to add the input"
    )
    expire = add_command("expire", _run_expire)
    erase = add_command("erase", _run_erase)
    erase.add_argument(
        "--users", required=True, help="a Parquet table with a user_id column"
    )
    erase.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="erase up to this UTC time",
    )
    history = add_command("history", _run_history)
    history.add_argument("--output", required=True, help="the folder to write to")
    for subparser in (morning, expire, erase, history):
        subparser.add_argument(
            "--store", required=True, help="the lasting store of events"
        )
    report_parsers = (feed_report, app_report, warehouse, morning, expire)
    for subparser in report_parsers:
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, help="report date (default: today)"
        )
    for subparser in (*report_parsers, add_io_command("backfill", _run_backfill)):
        subparser.add_argument(
            "--days", type=int, default=WINDOW_DAYS, help="the length of the window"
        )

    add_io_command("conform", _run_conform).add_argument(
        "--delivery",
        help="a name under which to add the input (default: a digest of its rows)",
    )
    add_io_command("load", _run_load).add_argument("service", choices=_EXPORT_FORMATS)
    table_handlers = {
        "first-seen": _run_first_seen,
        "user-days": _run_user_days,
        "daily-metrics": _run_daily_metrics,
    }
    for name, handler in table_handlers.items():
        add_io_command(name, handler).add_argument(
            "--since",
            type=datetime.fromisoformat,
            help="take only what is new since this UTC time",
        )

    stream = add_io_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--interval", help='keep running, e.g. "5 minutes" (default: run once)'
    )
    stream.add_argument("--max-files", type=int, help="the most input files per batch")
    stream.add_argument(
        "--settle", action="store_true", help="then fold in open corrections"
    )

    query = add_io_command("query", _run_query, output_required=False)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'daybrief list'"
    )
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="the report date, if it takes one"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser
