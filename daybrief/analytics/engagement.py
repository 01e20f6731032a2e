"""Engagement metrics for users, sessions and conversations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    sqrt,
    struct,
    var_samp,
    when,
)

from daybrief.defaults import SESSION_GAP_MINUTES
from daybrief.functions.dates import seconds_between
from daybrief.functions.labels import PLATFORMS, SOURCES, greatest_label
from daybrief.functions.numbers import safe_divide
from daybrief.functions.rows import explode_records, record
from daybrief.operators.daily import action_counts
from daybrief.operators.interactions import filter_direct_messages
from daybrief.operators.quantiles import with_quantiles
from daybrief.operators.sessions import sessionize
from daybrief.operators.timelines import summarize_with_previous
from daybrief.operators.user_days import (
    union_activity,
    aggregate_app_user_days,
    service_counts,
)

_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}

# Maps each comparison dimension to the labels of its groups a and b.
_COMPARISONS = {"source": SOURCES, "os": PLATFORMS}


def app_sessions(
    feed: DataFrame, messages: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize app activity and count each session's events per service."""
    return sessionize(union_activity(feed, messages), service_counts(), gap_minutes)


def activity_quantiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact daily quantiles of views and likes per feed user and of messages per sender."""
    is_feed_user = col("feed_rows") > 0
    is_sender = col("messages") > 0
    metric_rows = explode_records(
        record(metric="views", value=when(is_feed_user, col("views"))),
        record(metric="likes", value=when(is_feed_user, col("likes"))),
        record(metric="messages", value=when(is_sender, col("messages"))),
    )
    histogram = (
        aggregate_app_user_days(feed, messages)
        .select("date", metric_rows)
        .filter(col("value").isNotNull())
        .groupBy("date", "metric", "value")
        .count()
    )
    return (
        with_quantiles(histogram, ["date", "metric"], "value", "count", _PERCENTILES)
        .groupBy("date", "metric")
        .agg(
            F.sum("count").alias("users"),
            safe_divide(F.sum(col("value") * col("count")), F.sum("count")).alias(
                "mean"
            ),
            *(F.max(name).alias(name) for name in _PERCENTILES),
            F.max("value").alias("maximum"),
        )
    )


def compare_ctr(feed: DataFrame) -> DataFrame:
    """Run Welch's t-test on per-user click-through rates: ads vs. organic and iOS vs. Android.

    Each user is one observation, so all users have equal weight regardless of their activity.
    """
    user_ctr = (
        feed.groupBy("user_id")
        .agg(
            *action_counts(),
            *(
                greatest_label(column, labels).alias(column)
                for column, labels in _COMPARISONS.items()
            ),
        )
        .withColumn("rate", safe_divide("likes", "views"))
    )
    comparisons = (
        record(
            dimension=column, a=_summarize_ctr(column, a), b=_summarize_ctr(column, b)
        )
        for column, (a, b) in _COMPARISONS.items()
    )
    group_stats = user_ctr.agg(array(*comparisons).alias("groups")).select(
        inline("groups")
    )

    se_sq_a, se_sq_b = (
        safe_divide(f"{group}.variance", f"{group}.users") for group in "ab"
    )
    dof_denominator = safe_divide(se_sq_a**2, col("a.users") - 1) + safe_divide(
        se_sq_b**2, col("b.users") - 1
    )
    return group_stats.select(
        "dimension",
        col("a.users").alias("users_a"),
        col("b.users").alias("users_b"),
        col("a.mean").alias("mean_a"),
        col("b.mean").alias("mean_b"),
        safe_divide(col("a.mean") - col("b.mean"), sqrt(se_sq_a + se_sq_b)).alias(
            "t_statistic"
        ),
        safe_divide((se_sq_a + se_sq_b) ** 2, dof_denominator).alias(
            "degrees_of_freedom"
        ),
    )


def summarize_conversations(messages: DataFrame) -> DataFrame:
    """Compute messages sent by each user, reply count and mean reply time per user pair."""
    direct_messages = filter_direct_messages(messages).select(
        least("user_id", "receiver_id").alias("user_a"),
        greatest("user_id", "receiver_id").alias("user_b"),
        "time",
        (col("user_id") > col("receiver_id")).alias("by_b"),
    )
    is_from_b = col("by_b")
    message_count = col("copies")
    reply_seconds = when(
        col("previous.by_b") != is_from_b, seconds_between("previous.time", "time")
    )

    def aggregate_by_pair(timelines: DataFrame) -> DataFrame:
        return timelines.groupBy("user_a", "user_b").agg(
            F.sum(when(is_from_b, 0).otherwise(message_count)).alias("sent_by_a"),
            F.sum(when(is_from_b, message_count).otherwise(0)).alias("sent_by_b"),
            count(reply_seconds).alias("replies"),
            safe_divide(
                F.sum(reply_seconds).cast("double"), count(reply_seconds)
            ).alias("mean_reply_seconds"),
            F.max("time").alias("last_time"),
        )

    message_struct = struct("time", "by_b")
    return summarize_with_previous(
        direct_messages, ["user_a", "user_b"], "by_b", message_struct, aggregate_by_pair
    )


def _summarize_ctr(column: str, label: str) -> Column:
    rate = when(col(column) == label, col("rate"))
    # Merging partial variances introduces floating-point error even when all rates are equal.
    has_variance = (F.min(rate) < F.max(rate)).cast("int")
    return record(
        users=count(rate), mean=avg(rate), variance=var_samp(rate) * has_variance
    )
