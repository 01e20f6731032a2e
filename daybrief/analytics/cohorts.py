"""User lifecycle metrics: acquisition, activation, retention and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from daybrief.functions.labels import OTHER, SOURCES, is_like, is_view, matches_label
from daybrief.functions.numbers import safe_divide
from daybrief.functions.rows import explode_records, record
from daybrief.operators.daily import first_event_time, sum_columns
from daybrief.operators.skew import HotKeys
from daybrief.operators.user_days import union_activity, aggregate_user_days_with_os

ACTIVATION_DAYS = 7


def app_new_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count new and cumulative users per day and channel, deduplicated across both services.

    The channel is the source of the user's earliest feed event, with ties resolved in favour of
    ads, or "none" for users who have only sent messages.
    """
    users = (
        union_activity(feed, messages)
        .groupBy("user_id")
        .agg(
            F.min("date").alias("date"),
            first_event_time(col("in_feed")).alias("first_feed"),
            first_event_time(~col("in_feed")).alias("first_message"),
            *(
                first_event_time(matches_label("source", source)).alias(source)
                for source in SOURCES
            ),
        )
    )
    first_feed = col("first_feed")
    channel = coalesce(
        when(first_feed.isNull(), "none"),
        *(when(col(source) == first_feed, source) for source in SOURCES),
        lit(OTHER),
    )
    is_messenger_first = first_feed.isNull() | (col("first_message") < first_feed)
    cumulative_window = Window.partitionBy("channel").orderBy("date")
    return (
        users.groupBy("date", channel.alias("channel"))
        .agg(
            count("*").alias("new_users"),
            count_if(is_messenger_first).alias("messenger_first"),
        )
        .withColumn("total_users", F.sum("new_users").over(cumulative_window))
    )


def retention_by_source(feed: DataFrame) -> DataFrame:
    """Compute day-N retention for daily cohorts of users from ads and from organic traffic."""
    user_days = feed.groupBy("user_id", "date").agg(
        *(bool_or(matches_label("source", source)).alias(source) for source in SOURCES)
    )
    user_window = Window.partitionBy("user_id")
    start_dates = {
        source: F.min(when(col(source), col("date"))).over(user_window)
        for source in SOURCES
    }
    cohorts = (record(source=source, start_date=col(source)) for source in SOURCES)
    # Every cohort member is active on day 0, so the maximum count is the cohort size.
    cohort_size = F.max("retained").over(Window.partitionBy("source", "start_date"))
    return (
        user_days.withColumns(start_dates)
        .select("date", explode_records(*cohorts))
        .filter(col("date") >= col("start_date"))
        .groupBy(
            "source", "start_date", datediff("date", "start_date").alias("day_number")
        )
        .agg(count("*").alias("retained"))
        .select(
            "source",
            "start_date",
            "day_number",
            cohort_size.alias("cohort_size"),
            "retained",
        )
        .withColumn("retention", safe_divide("retained", "cohort_size"))
    )


def growth_accounting(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count weekly new, retained and returned users, and those churned since the previous week."""
    prev_active_week = lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    gap_days = col("absence")
    active_weeks = (
        union_activity(feed, messages)
        .select("user_id", trunc("date", "week").alias("week_start"))
        .distinct()
        .withColumn("absence", datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(gap_days.isNull()).alias("new_users"),
            count_if(gap_days == 7).alias("retained_users"),
            count_if(gap_days > 7).alias("returned_users"),
        )
    )
    prev_week_users = lag("active_users", default=0).over(Window.orderBy("week_start"))
    all_weeks = _fill_missing_weeks(active_weeks)
    return all_weeks.withColumn("lost_users", prev_week_users - col("retained_users"))


def compute_activation_funnel(
    feed: DataFrame, messages: DataFrame, days: int = ACTIVATION_DAYS
) -> DataFrame:
    """Count users per daily cohort who viewed, then liked, then messaged in their first days."""
    events = union_activity(feed, messages)
    deadline = date_add("start_date", days).cast("timestamp_ntz")
    new_users = events.groupBy("user_id").agg(
        F.min("date").alias("start_date"),
        first_event_time(is_view()).alias("first_view"),
    )
    view_step_counts = new_users.groupBy("start_date").agg(
        count("*").alias("users"),
        count_if(col("first_view") < deadline).alias("viewed"),
    )

    # Any like may qualify for the funnel, but only a user's last message of each day is needed.
    likes = feed.filter(is_like())
    funnel_events = (
        likes.select("user_id", "time", lit(True).alias("is_like"))
        .distinct()
        .unionByName(
            messages.groupBy("user_id", "date")
            .agg(F.max("time").alias("time"), lit(False).alias("is_like"))
            .drop("date")
        )
    )
    later_step_counts = (
        HotKeys.find(likes, "user_id")
        .join(funnel_events, new_users, "user_id")
        .filter((col("time") >= col("first_view")) & (col("time") < deadline))
        .groupBy("user_id", "start_date")
        .agg(
            first_event_time(col("is_like")).alias("first_like"),
            F.max(when(~col("is_like"), col("time"))).alias("last_message"),
        )
        .groupBy("start_date")
        .agg(
            count("first_like").alias("liked"),
            count_if(col("last_message") >= col("first_like")).alias("messaged"),
        )
    )
    return view_step_counts.join(later_step_counts, "start_date", "left").fillna(
        0, ["liked", "messaged"]
    )


def summarize_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's active date range, longest streak, event totals and latest platform."""
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    user_totals = (
        aggregate_user_days_with_os(feed, messages)
        .withColumn("streak", date_sub("date", row_number))
        .groupBy("user_id", "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            *sum_columns("views", "likes", "messages"),
            max_by(greatest("feed_os", "messenger_os"), "date").alias("last_os"),
        )
        .groupBy("user_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            *sum_columns("views", "likes", "messages"),
            max_by("last_os", "last_date").alias("last_os"),
        )
    )
    post_counts = feed.groupBy("user_id").agg(count_distinct("post_id").alias("posts"))
    return user_totals.join(post_counts, "user_id", "left").select(
        "user_id",
        "first_date",
        "last_date",
        "active_days",
        "longest_streak",
        "views",
        "likes",
        zeroifnull("posts").alias("posts"),
        "messages",
        "last_os",
    )


def _fill_missing_weeks(weekly: DataFrame) -> DataFrame:
    """Add zero-filled rows for the missing weeks of a table with one row per week."""
    week = col("week_start")
    fill_until = coalesce(date_sub(lead(week).over(Window.orderBy(week)), 7), week)
    offset = col("offset")
    counts = (
        when(offset == 0, col(name)).otherwise(0).alias(name)
        for name in weekly.columns[1:]
    )
    return (
        weekly.withColumn("gap", datediff(fill_until, week))
        .withColumn("offset", explode(sequence(lit(0), "gap", lit(7))))
        .select(date_add(week, offset).alias("week_start"), *counts)
    )
