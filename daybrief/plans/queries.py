"""Named queries for the daily reports over a data folder.

Queries that publish write to ``output_dir``, or to a new scratch folder if none is given.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybrief.defaults import PINNED_REPORT_DATE, WINDOW_DAYS
from daybrief.functions.dates import report_due_time, timestamp_ntz_literal
from daybrief.functions.rows import union_with_label
from daybrief.operators.daily import aggregate_engagement
from daybrief.plans import charts, reports
from daybrief.plans.backfill import backfill
from daybrief.plans.morning import run_daily_pipeline
from daybrief.sources.events import (
    filter_loaded_by,
    normalize_event_log,
    read_feed,
    read_messages,
    read_feed_and_messages,
    read_table,
)
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, REPORT_RUNS
from daybrief.storage.scratch import new_scratch_path
from daybrief.upkeep.store import Delivery

TEAM_TIME_ZONES = ("UTC", "Asia/Kolkata", "America/Los_Angeles")

_FEED_DAILY_SCHEMA = "date date, dau bigint, views bigint, likes bigint, ctr double"


def feed_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the feed's active users, views, likes and click-through rate for the report window."""
    return reports.build_feed_daily(read_feed(spark, data_dir), as_of, days)


def feed_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the feed's engagement, platform mix and acquisition for the report window."""
    return reports.build_feed_report(read_feed(spark, data_dir), as_of, days)


def feed_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed report's columns for all days, including days with no new users."""
    return reports.build_feed_history(read_feed(spark, data_dir))


def messenger_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the messenger's senders, message volume and platform mix for the report window."""
    return reports.build_messenger_report(read_messages(spark, data_dir), as_of, days)


def cross_service_users(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count users who both used the feed and sent a message, per day of the report window."""
    return reports.count_cross_service_users(
        *read_feed_and_messages(spark, data_dir), as_of, days
    )


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline metric's change from the previous reported day and a week earlier."""
    return reports.compute_headline_growth(*read_feed_and_messages(spark, data_dir))


def local_day_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
    zones: Sequence[str] = TEAM_TIME_ZONES,
) -> DataFrame:
    """Return feed engagement by local calendar day in each team's time zone."""
    return reports.build_local_feed_daily(
        read_feed(spark, data_dir), zones, as_of, days
    )


def event_log_feed_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
    table: str = "events",
    user_column: str = "user_id",
    time_column: str = "ts",
    action_column: str = "event_type",
    view_label: str = "view",
    like_label: str = "click",
) -> DataFrame:
    """Return the engagement table for any event log, given its column names and action labels."""
    column_mapping = {
        "user_id": user_column,
        "time": time_column,
        "action": action_column,
    }
    event_log = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return reports.build_feed_daily(
        normalize_event_log(event_log, column_mapping, view_label, like_label),
        as_of,
        days,
    )


def feed_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the chart data for the feed's eight-panel figure."""
    points = charts.build_feed_figure(feed_report(spark, data_dir, as_of, days))
    return points.drop(*charts.LAYOUT_COLUMNS)


def messenger_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the chart data for the messenger's four-panel figure."""
    query_args = (spark, data_dir, as_of, days)
    points = charts.build_messenger_figure(
        messenger_report(*query_args), cross_service_users(*query_args)
    )
    return points.drop(*charts.LAYOUT_COLUMNS)


def chart_annotations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the points of all three figures with their bar labels and date ranges."""
    query_args = (spark, data_dir, as_of, days)
    figures = {
        "basic": charts.build_basic_figure(feed_daily(*query_args)).drop(
            *charts.LAYOUT_COLUMNS
        ),
        "feed": feed_chart_series(*query_args),
        "messenger": messenger_chart_series(*query_args),
    }
    return union_with_label("layout", figures)


def chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the points of all three figures without annotations."""
    return chart_annotations(spark, data_dir, as_of, days).drop(
        "label", "x_min", "x_max"
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    days: int = WINDOW_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily tables of all reports that the scheduler never delivered."""
    runs = read_table(spark, data_dir, REPORT_RUNS)
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    return backfill(*read_feed_and_messages(spark, data_dir), runs, output_dir, days)


def _build_preview(bundle: DataFrame, report: str, as_of: date) -> DataFrame:
    metadata_columns = (lit(as_of).alias("as_of"), lit(report).alias("report"))
    return bundle.drop("headline", *charts.LAYOUT_COLUMNS).select(
        *metadata_columns, "*"
    )
