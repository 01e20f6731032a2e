"""Named queries that build an incremental table from older data and update it with newer data.

They write to ``output_dir``, or to a new scratch directory if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.defaults import PINNED_REPORT_DATE
from daybrief.functions.dates import start_of_day, window_bounds
from daybrief.incremental.daily_metrics import DailyMetricsTable
from daybrief.incremental.earliest import FirstSeenTable
from daybrief.incremental.user_days import UserDayTable
from daybrief.sources.events import (
    read_feed,
    read_feed_and_messages,
    read_table,
    split_by_load_time,
)
from daybrief.sources.schemas import REPORT_RUNS
from daybrief.storage.scratch import new_scratch_path


def daily_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the runs before ``as_of``, then the rest, and return the daily metrics table."""
    feed = read_feed(spark, data_dir, need=["loaded_at"])
    runs = read_table(spark, data_dir, REPORT_RUNS)
    table = DailyMetricsTable(
        spark, output_dir or new_scratch_path(spark, "daily-metrics")
    )
    for batch in split_by_load_time(runs, start_of_day(as_of), column="started_at"):
        table.merge(feed, batch)
    return table.read()


def first_seen_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the first-seen table, labelled with the changes since the report window began."""
    since, _ = window_bounds(as_of)
    history, new_events = split_by_load_time(
        read_feed(spark, data_dir, need=["loaded_at"]), start_of_day(since)
    )
    table = FirstSeenTable(spark, output_dir or new_scratch_path(spark, "first-seen"))
    table.merge(history, f"before-{since}")
    table.merge(new_events, f"since-{since}")
    return table.changes_by(f"since-{since}")


def user_day_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the user-day table from events loaded before ``as_of``, then refresh with the rest."""
    feed, messages = read_feed_and_messages(spark, data_dir, need=["loaded_at"])
    since = start_of_day(as_of)
    table = UserDayTable(spark, output_dir or new_scratch_path(spark, "user-days"))
    table.build(
        split_by_load_time(feed, since)[0], split_by_load_time(messages, since)[0]
    )
    table.refresh(feed, messages, since)
    return table.read()
