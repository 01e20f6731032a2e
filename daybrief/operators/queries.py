"""Named queries for individual report steps, used to trace a reported metric to its inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, unix_date

from daybrief.defaults import PINNED_REPORT_DATE, WINDOW_DAYS
from daybrief.functions import labels
from daybrief.functions.numbers import (
    VALUE_DECIMALS,
    percent,
    safe_divide,
    round_half_even,
)
from daybrief.operators import acquisition, daily, user_days
from daybrief.sources.events import read_feed, read_messages, read_feed_and_messages

_FEED_COLUMNS = ("date", "user_id", "post_id", "action", "time", "os", "source")


def project_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the date and user of every feed event, keeping duplicates."""
    return read_feed(spark, data_dir).select("date", "user_id")


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed and message events with the calendar date each is attributed to."""
    events = user_days.union_activity(*read_feed_and_messages(spark, data_dir))
    return events.select("service", "user_id", "time", "date")


def append_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed events with platform and channel columns added."""
    return (
        read_feed(spark, data_dir)
        .select(*_FEED_COLUMNS)
        .withColumns(labels.segment_columns())
    )


def category_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the reported action, platform and source labels each feed event matches."""
    labels_by_column = {
        "action": labels.ACTIONS,
        "os": labels.PLATFORMS,
        "source": labels.SOURCES,
    }
    flags = (
        labels.matches_label(column, label).alias(f"is_{label.lower()}")
        for column, values in labels_by_column.items()
        for label in values
    )
    return read_feed(spark, data_dir).select("user_id", "time", *flags)


def trailing_days(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the feed events in the report window."""
    return daily.filter_trailing_days(read_feed(spark, data_dir), as_of, days).select(
        *_FEED_COLUMNS
    )


def window_bounds(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the bounds and event count of the report window ending on each date in the feed."""
    trailing_window = Window.orderBy(unix_date("date")).rangeBetween(1 - days, 0)
    return (
        read_feed(spark, data_dir)
        .groupBy("date")
        .count()
        .select(
            date_add("date", 1).alias("as_of"),
            date_sub("date", days - 1).alias("first_day"),
            col("date").alias("last_day"),
            F.sum("count").over(trailing_window).alias("events"),
        )
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, source, date) combinations in the feed."""
    return read_feed(spark, data_dir).select("user_id", "source", "date").distinct()


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct feed users per day, across all actions."""
    return daily.count_daily_distinct(read_feed(spark, data_dir), "user_id", "dau")


def daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct posts with activity per day."""
    return daily.count_daily_distinct(read_feed(spark, data_dir), "post_id", "posts")


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per day."""
    return read_feed(spark, data_dir).groupBy("date").agg(*daily.action_counts())


def daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily click-through rate (likes per view)."""
    return daily.with_ctr(action_counts(spark, data_dir)).select("date", "ctr")


def daily_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages sent per day."""
    return daily.daily_messages(read_messages(spark, data_dir))


def user_day_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single platform attributed to each feed user on each active day."""
    return user_days.aggregate_user_day_attribute(read_feed(spark, data_dir), "os")


def platform_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count iOS and Android feed users per day."""
    return user_days.count_users_by_platform(read_feed(spark, data_dir))


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first feed date of each (user, source) pair."""
    return acquisition.first_seen(read_feed(spark, data_dir))


def first_seen_in_window(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the (user, source) pairs that the report counts as new."""
    return acquisition.first_seen_in_window(read_feed(spark, data_dir), as_of, days)


def new_users(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count new feed users per day in the report window."""
    return source_split(spark, data_dir, as_of, days).select("date", "new_users")


def source_split(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count new feed users per day in the report window, with an ads and organic breakdown."""
    return acquisition.daily_acquisition(read_feed(spark, data_dir), as_of, days)


def join_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the daily engagement, platform and acquisition metrics on date."""
    feed = read_feed(spark, data_dir)
    new_user_counts = acquisition.count_new_users(acquisition.first_seen(feed))
    return daily.join_daily(
        daily.aggregate_engagement(feed),
        user_days.count_users_by_platform(feed),
        new_user_counts,
    )


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed engagement, sorted by date descending."""
    return daily.sort_by_date_desc(
        daily.aggregate_engagement(read_feed(spark, data_dir))
    )


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed engagement for the two latest dates with data."""
    return daily.latest(daily.aggregate_engagement(read_feed(spark, data_dir)), 2)


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rates rounded as in the reports, to four, two and zero decimal places."""
    return daily.aggregate_engagement(read_feed(spark, data_dir)).select(
        "date",
        round_half_even("ctr", VALUE_DECIMALS).alias("ctr"),
        percent("likes", "views").alias("ctr_p"),
        round_half_even(safe_divide("views", "dau"), 0).alias("views_per_user"),
    )


def percent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentage of feed users on iOS and on Android."""
    counts = (
        user_days.aggregate_feed_user_days(read_feed(spark, data_dir))
        .groupBy("date")
        .agg(count("*").alias("dau"), *user_days.platform_count_exprs())
    )
    return daily.with_shares(counts, ["ios_users", "android_users"], "dau")
