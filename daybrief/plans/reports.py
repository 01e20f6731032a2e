"""Build the daily metric tables used in the reports."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.dates import local_midnight, window_bounds
from daybrief.functions.labels import FEED, MESSENGER
from daybrief.functions.rows import explode_records, record, union_with_label
from daybrief.operators.acquisition import (
    daily_acquisition,
    count_new_users,
    first_seen,
)
from daybrief.operators.daily import (
    count_daily_distinct,
    aggregate_engagement,
    join_daily,
    sort_by_date_desc,
    sum_columns,
    filter_trailing_days,
    with_ctr,
    with_shares,
)
from daybrief.operators.growth import series_growth
from daybrief.operators.user_days import (
    count_daily_cross_service_users,
    aggregate_feed_user_days,
    platform_count_exprs,
    aggregate_sender_days,
)

_ACQUISITION_COLUMNS = ["new_users", "ads_traffic", "organic_traffic"]


def build_feed_daily(
    feed: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return active users, views, likes and click-through rate per day of the report window."""
    return sort_by_date_desc(
        aggregate_engagement(filter_trailing_days(feed, as_of, days))
    )


def build_feed_report(
    feed: DataFrame,
    as_of: date,
    days: int = WINDOW_DAYS,
    how: str = "inner",
    start_dates: DataFrame | None = None,
) -> DataFrame:
    """Return engagement, platform mix and acquisition per day of the report window.

    Days without new users are dropped unless ``how`` is "left". Finding new users requires a
    full history scan; pass a maintained first-seen table as ``start_dates`` to avoid it.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    if start_dates is None:
        acquisition = daily_acquisition(feed, as_of, days)
    else:
        acquisition = count_new_users(
            filter_trailing_days(start_dates, as_of, days, "start_date")
        )
    return sort_by_date_desc(
        _build_feed_table(filter_trailing_days(feed, as_of, days), acquisition, how)
    )


def build_feed_history(feed: DataFrame) -> DataFrame:
    """Return the ``build_feed_report`` columns for every day with events, even without new users."""
    return _build_feed_table(feed, count_new_users(first_seen(feed)), "left")


def build_messenger_report(
    messages: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return sender count, message count and platform mix per day of the report window."""
    return sort_by_date_desc(
        build_messenger_history(filter_trailing_days(messages, as_of, days))
    )


def build_messenger_history(messages: DataFrame) -> DataFrame:
    """Return the ``build_messenger_report`` columns for every day with messages."""
    return _with_platform_shares(
        aggregate_messenger_daily(aggregate_sender_days(messages))
    )


def aggregate_messenger_daily(sender_days: DataFrame) -> DataFrame:
    """Roll up sender-days to one row per day."""
    return sender_days.groupBy("date").agg(
        count("*").alias("dau"), *sum_columns("messages"), *platform_count_exprs()
    )


def count_cross_service_users(
    feed: DataFrame, messages: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Count the users of both services per day of the report window, omitting days with none."""
    feed = filter_trailing_days(feed, as_of, days)
    messages = filter_trailing_days(messages, as_of, days)
    return sort_by_date_desc(
        count_daily_cross_service_users(feed, messages, "active_users")
    )


def compute_headline_growth(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute day-over-day and week-over-week growth of both services' headline metrics.

    Covers all days, not just the report window.
    """
    feed_growth = series_growth(
        aggregate_engagement(feed), ["dau", "views", "likes", "ctr"]
    )
    messenger_growth = series_growth(
        build_messenger_history(messages), ["dau", "messages"]
    )
    return union_with_label("service", {FEED: feed_growth, MESSENGER: messenger_growth})


def build_local_feed_daily(
    feed: DataFrame, zones: Sequence[str], as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Like ``build_feed_daily``, but by local calendar day, for several time zones in one scan."""
    # Every UTC offset is under 24 hours, so one extra day on each side covers all zones.
    padded_feed = filter_trailing_days(feed, as_of + timedelta(1), days + 2)
    zone_dates = (
        record(zone=zone, date=_local_date(zone, as_of, days))
        for zone in dict.fromkeys(zones)
    )
    local_events = padded_feed.select("user_id", "action", explode_records(*zone_dates))
    return aggregate_engagement(
        local_events.filter(col("date").isNotNull()), by=["zone", "date"]
    )


def _local_date(zone: str, as_of: date, days: int) -> Column:
    """Return an event's local date in ``zone``, or null if it is outside the report window.

    Comparing against a few midnight boundaries is far cheaper than converting every timestamp.
    """
    first_day, _ = window_bounds(as_of, days)
    local_date = when(col("time") < local_midnight(first_day, zone), None)
    for day in (first_day + timedelta(offset) for offset in range(days)):
        local_date = local_date.when(
            col("time") < local_midnight(day + timedelta(1), zone), day
        )
    return local_date


def _build_feed_table(feed: DataFrame, acquisition: DataFrame, how: str) -> DataFrame:
    # Count users and posts separately: two distinct counts in one aggregate would make Spark
    # expand every event into three rows.
    audience = (
        aggregate_feed_user_days(feed)
        .groupBy("date")
        .agg(
            count("*").alias("dau"),
            *sum_columns("views", "likes"),
            *platform_count_exprs(),
        )
    )
    post_counts = count_daily_distinct(feed, "post_id", "posts")
    daily = (
        join_daily(with_ctr(join_daily(audience, post_counts)), acquisition, how=how)
        .fillna(0, _ACQUISITION_COLUMNS)
        .select(
            "date",
            "dau",
            "posts",
            "views",
            "likes",
            "ctr",
            "ios_users",
            "android_users",
            *_ACQUISITION_COLUMNS,
        )
    )
    return with_shares(
        _with_platform_shares(daily), ["organic_traffic", "ads_traffic"], "new_users"
    )


def _with_platform_shares(daily: DataFrame) -> DataFrame:
    return with_shares(daily, ["android_users", "ios_users"], "dau")
