"""User-day aggregates: one row per day and active user, the base grain for most audience metrics.

Spark partially aggregates these rows before the shuffle. Each user then has at most one row per
calendar day, so later steps can partition by user without skew from very active accounts. Columns
that a caller does not use are pruned and never computed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from daybrief.functions.labels import (
    ANDROID,
    APP,
    FEED,
    IOS,
    MESSENGER,
    PLATFORMS,
    greatest_label,
)
from daybrief.operators.daily import (
    action_counts,
    first_event_time,
    label_counts,
    sum_columns,
)


def union_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed and message events, tagging each row with ``service`` and ``in_feed``."""
    feed = feed.withColumns({"service": lit(FEED), "in_feed": lit(True)})
    messages = messages.withColumns({"service": lit(MESSENGER), "in_feed": lit(False)})
    return feed.unionByName(messages, allowMissingColumns=True)


def service_counts() -> list[Column]:
    """Return aggregate expressions that count each service's rows in ``union_activity`` output."""
    in_feed = col("in_feed")
    return [count_if(in_feed).alias("feed_rows"), count_if(~in_feed).alias("messages")]


def aggregate_feed_user_days(feed: DataFrame) -> DataFrame:
    return feed.groupBy("date", "user_id").agg(
        count("*").alias("feed_rows"), *action_counts(), _platform_expr()
    )


def aggregate_sender_days(messages: DataFrame) -> DataFrame:
    return messages.groupBy("date", "user_id").agg(
        count("*").alias("messages"), _platform_expr()
    )


def aggregate_app_user_days(
    feed: DataFrame, messages: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate both services to user-days, with any ``extra_aggs`` over ``union_activity`` output.

    Aggregating the union of the two tables takes one shuffle and no join.
    """
    events = union_activity(feed, messages)
    return events.groupBy("date", "user_id").agg(
        *service_counts(), *action_counts(), *extra_aggs
    )


def aggregate_user_days_with_os(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Like ``aggregate_app_user_days``, plus the user's maximum ``os`` (bytewise) in each service.

    Spark uses a sort aggregate for the maximum of a string, so events are hash-aggregated first.
    """
    return (
        union_activity(feed, messages)
        .groupBy("date", "user_id", "os")
        .agg(*service_counts(), *action_counts())
        .groupBy("date", "user_id")
        .agg(
            *sum_columns("feed_rows", "messages", "views", "likes"),
            F.max(when(col("feed_rows") > 0, col("os"))).alias("feed_os"),
            F.max(when(col("messages") > 0, col("os"))).alias("messenger_os"),
        )
    )


def explode_user_days_by_service(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per user-day and service used, plus one for the app as a whole."""
    services = array(
        when(col("feed_rows") > 0, FEED), when(col("messages") > 0, MESSENGER), lit(APP)
    )
    return (
        aggregate_app_user_days(feed, messages)
        .select(explode(services).alias("service"), "date", "user_id")
        .filter(col("service").isNotNull())
    )


def aggregate_user_day_attribute(events: DataFrame, column: str = "os") -> DataFrame:
    """Return each user-day's maximum non-null ``column`` value (bytewise) and its event count."""
    return (
        events.groupBy("date", "user_id", column)
        .agg(count("*").alias("events"))
        .groupBy("date", "user_id")
        .agg(F.max(column).alias(column), *sum_columns("events"))
    )


def platform_count_exprs() -> list[Column]:
    """Return aggregate expressions that count iOS and Android user-days, ignoring other platforms."""
    return label_counts("platform", {"ios_users": IOS, "android_users": ANDROID})


def count_users_by_platform(events: DataFrame) -> DataFrame:
    """Count daily users per platform from either service's events."""
    user_days = events.groupBy("date", "user_id").agg(_platform_expr())
    return user_days.groupBy("date").agg(*platform_count_exprs())


def same_day_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the user-days with events in both services, along with the service used first."""
    first_feed_time = first_event_time(col("in_feed"))
    first_message_time = first_event_time(~col("in_feed"))
    first_service = (
        when(first_feed_time < first_message_time, FEED)
        .when(first_message_time < first_feed_time, MESSENGER)
        .otherwise("tie")
    )
    return (
        aggregate_app_user_days(feed, messages, first_service.alias("first_service"))
        .filter(uses_both_services())
        .drop("views", "likes")
    )


def count_daily_cross_service_users(
    feed: DataFrame, messages: DataFrame, output_column: str
) -> DataFrame:
    """Count the users of both services per day, omitting days with none."""
    cross_service_days = aggregate_app_user_days(feed, messages).filter(
        uses_both_services()
    )
    return cross_service_days.groupBy("date").agg(count("*").alias(output_column))


def uses_both_services() -> Column:
    return (col("feed_rows") > 0) & (col("messages") > 0)


def _platform_expr() -> Column:
    """Derive a user's platform for a day from their maximum ``os``: "web" > "iOS" > "Android"."""
    return greatest_label("os", PLATFORMS).alias("platform")
