"""Audience size metrics by service, segment and time period. All counts are exact."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from daybrief.defaults import ROLLING_WINDOW_DAYS, WINDOW_DAYS
from daybrief.functions.bits import bit_mask
from daybrief.functions.labels import OTHER, PLATFORMS, SERVICES, SOURCES, label_index
from daybrief.functions.numbers import percent, safe_divide
from daybrief.functions.rows import explode_records, record, union_all
from daybrief.operators.daily import (
    action_counts,
    sum_columns,
    filter_trailing_days,
    with_ctr,
    with_shares,
)
from daybrief.operators.user_days import (
    aggregate_app_user_days,
    aggregate_feed_user_days,
    explode_user_days_by_service,
    uses_both_services,
)

ALL_SEGMENTS = "all"
_PLATFORMS = (*PLATFORMS, OTHER)
_CHANNELS = (*SOURCES, OTHER)


def compute_audience_split(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily app users by whether they used the feed, the messenger or both."""
    daily_counts = (
        aggregate_app_user_days(feed, messages)
        .groupBy("date")
        .agg(
            count("*").alias("app_dau"),
            count_if(col("messages") == 0).alias("feed_only"),
            count_if(col("feed_rows") == 0).alias("messenger_only"),
            count_if(uses_both_services()).alias("both_services"),
        )
    )
    return with_shares(daily_counts, ["both_services"], "app_dau")


def compute_rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute rolling 1-, 7- and 30-day distinct users and stickiness per service and active day.

    A user counts towards a window if their latest active day falls within it, and an active day
    remains the latest until their next one. User-days can therefore be pre-aggregated by date and
    gap to the next active day, so only those counts, not users, are exploded over later dates.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    next_active_date = lead("date").over(
        Window.partitionBy("user_id", "service").orderBy("date")
    )
    recency_counts = (
        explode_user_days_by_service(feed, messages)
        .withColumn(
            "wait", least(datediff(next_active_date, "date"), lit(max_window_days))
        )
        .groupBy("service", "date", "wait")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("wait") - 1)))
    )
    active_user_aggs = (
        F.sum(when(col("age") < window_days, col("count"))).alias(name)
        for name, window_days in ROLLING_WINDOW_DAYS.items()
    )
    return (
        recency_counts.groupBy("service", date_add("date", "age").alias("date"))
        .agg(*active_user_aggs)
        .filter(col("dau") > 0)
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def active_days_histogram(
    feed: DataFrame, messages: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Count users per service by their number of active days in the report window."""
    window_events = (
        filter_trailing_days(feed, as_of, days),
        filter_trailing_days(messages, as_of, days),
    )
    users = (
        explode_user_days_by_service(*window_events)
        .groupBy("service", "user_id")
        .agg(count("*").alias("active_days"))
    )
    all_bins = feed.sparkSession.range(1, days + 1).select(
        explode(lit(list(SERVICES))).alias("service"), col("id").alias("active_days")
    )
    return (
        users.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("service", col("active_days").cast("int").alias("active_days"))
        .agg(count("user_id").alias("users"))
        .withColumn(
            "users_p",
            percent("users", F.sum("users").over(Window.partitionBy("service"))),
        )
    )


def period_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the headline metrics per week (starting Monday) and per calendar month."""
    period_keys = ["period", "period_start"]
    # Bitmask of active days in the period, aggregated per user and then across all users.
    day_bits = bit_or(bit_mask(datediff("date", "period_start"))).alias("day_bits")
    audience = (
        aggregate_app_user_days(feed, messages)
        .select("*", _explode_periods())
        .groupBy(*period_keys, "user_id")
        .agg(*sum_columns("feed_rows", "views", "likes", "messages"), day_bits)
        .groupBy(*period_keys)
        .agg(
            bit_count(bit_or("day_bits")).cast("long").alias("days"),
            count_if(col("feed_rows") > 0).alias("feed_users"),
            count_if(col("messages") > 0).alias("messenger_users"),
            count("*").alias("app_users"),
            *sum_columns("views", "likes", "messages"),
            F.sum(bit_count("day_bits")).alias("user_days"),
        )
    )
    post_counts = (
        feed.select("date", "post_id")
        .distinct()
        .select("post_id", _explode_periods())
        .groupBy(*period_keys)
        .agg(count_distinct("post_id").alias("posts"))
    )
    return with_ctr(audience.join(post_counts, period_keys, "left")).select(
        *period_keys,
        "days",
        "feed_users",
        "messenger_users",
        "app_users",
        zeroifnull("posts").alias("posts"),
        "views",
        "likes",
        "messages",
        "ctr",
        safe_divide("user_days", "days").alias("avg_dau"),
    )


def segment_metrics(feed: DataFrame) -> DataFrame:
    """Compute daily feed metrics by platform and channel, with "all" subtotals for either or both.

    A cube of distinct counts would shuffle each user and post once per subtotal. Instead, each is
    reduced to a bitmask of the segments it appeared in that day and counted by bitmask. Each
    output row then sums the counts whose bitmask overlaps its own segments.
    """
    segment_mask = bit_mask(
        len(_CHANNELS) * label_index("os", PLATFORMS) + label_index("source", SOURCES)
    )
    events = feed.withColumn("segments", segment_mask)

    def count_by_segment_mask(id_col: str, output_col: str) -> DataFrame:
        masks = events.groupBy("date", id_col).agg(bit_or("segments").alias("segments"))
        return masks.groupBy("date", "segments").agg(count(id_col).alias(output_col))

    return with_ctr(
        union_all(
            count_by_segment_mask("user_id", "dau"),
            count_by_segment_mask("post_id", "posts"),
            events.groupBy("date", "segments").agg(*action_counts()),
        )
        .select("*", _build_segment_rows())
        .filter(col("segments").bitwiseAND(col("covers")) != 0)
        .groupBy("date", "platform", "channel")
        .agg(*sum_columns("dau", "posts", "views", "likes"))
    )


def platform_switches(feed: DataFrame) -> DataFrame:
    """Count daily returning users by their platform on the previous and current active day."""
    prev_platform = lag("platform").over(Window.partitionBy("user_id").orderBy("date"))
    from_platform_window = Window.partitionBy("date", "from_platform")
    return (
        aggregate_feed_user_days(feed)
        .select(
            "date",
            prev_platform.alias("from_platform"),
            col("platform").alias("to_platform"),
        )
        .filter(col("from_platform").isNotNull())
        .groupBy("date", "from_platform", "to_platform")
        .agg(count("*").alias("users"))
        .withColumn(
            "share", safe_divide("users", F.sum("users").over(from_platform_window))
        )
    )


def _explode_periods() -> Column:
    periods = (
        record(period=unit, period_start=trunc("date", unit))
        for unit in ("week", "month")
    )
    return explode_records(*periods)


def _build_segment_rows() -> Column:
    """Generate the 16 segment and subtotal rows, each with its segment bitmask in ``covers``."""

    def build_mask(platform: str, channel: str) -> int:
        segments = enumerate(product(_PLATFORMS, _CHANNELS))
        return sum(
            1 << i
            for i, (p, c) in segments
            if platform in (p, ALL_SEGMENTS) and channel in (c, ALL_SEGMENTS)
        )

    rows = product((*_PLATFORMS, ALL_SEGMENTS), (*_CHANNELS, ALL_SEGMENTS))
    return explode_records(
        *(record(platform=p, channel=c, covers=build_mask(p, c)) for p, c in rows)
    )
