"""Root cause analysis of metric changes by time, segment and account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    hour,
    lit,
    map_from_entries,
    minute,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from daybrief.functions.dates import at_hour, event_date, slot_start
from daybrief.functions.labels import (
    ACTIONS,
    PLATFORMS,
    label_or_other,
    segment_columns,
)
from daybrief.functions.numbers import safe_divide
from daybrief.functions.rows import explode_records, record
from daybrief.operators.daily import action_counts, sum_columns, with_ctr
from daybrief.operators.growth import days_earlier
from daybrief.operators.quantiles import with_quantiles
from daybrief.operators.user_days import union_activity

SLOT_MINUTES = 15

# An hour's baseline is the median of the same hour over the previous BASELINE_DAYS days. It is
# flagged if it differs from that by more than ANOMALY_DEVIATIONS median absolute deviations.
BASELINE_DAYS = 7
ANOMALY_DEVIATIONS = 5

# An account is heavy on a day if its event count exceeds this multiple of the per-user median.
HEAVY_ACCOUNT_FACTOR = 10


def intraday_comparison(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count users and events per 15-minute slot, with that slot's users a day and a week ago."""
    slot_keys = ["service", hour("slot_start"), minute("slot_start")]
    return (
        union_activity(feed, messages)
        .groupBy("service", slot_start("time", SLOT_MINUTES).alias("slot_start"))
        .agg(count_distinct("user_id").alias("users"), count("*").alias("events"))
        .withColumn("date", event_date("slot_start"))
        .withColumns(
            {
                "users_day_before": zeroifnull(days_earlier("users", slot_keys, 1)),
                "users_week_before": zeroifnull(days_earlier("users", slot_keys, 7)),
            }
        )
        .drop("date")
    )


def ctr_change_drivers(feed: DataFrame) -> DataFrame:
    """Decompose the daily change in click-through rate into mix and rate effects per segment.

    ``mix_effect`` is the change in the segment's share of views, weighted by its previous rate;
    ``rate_effect`` is the change in its rate, weighted by its current share.
    """
    segments = (
        feed.filter(col("action").isin(*ACTIONS))
        .withColumns(segment_columns())
        .groupBy("date", "platform", "channel")
        .agg(*action_counts())
        .withColumn(
            "weight",
            safe_divide("views", F.sum("views").over(Window.partitionBy("date"))),
        )
        .filter(col("weight").isNotNull())
        .withColumn("rate", zeroifnull(safe_divide("likes", "views")))
    )
    # At most nine rows per calendar day remain. Each is emitted as the current value for its date
    # and the previous value for the next date with views, so a segment that disappears keeps a row.
    later_days_window = Window.orderBy(desc(unix_date("date"))).rangeBetween(
        Window.unboundedPreceding, -1
    )
    day = col("date")
    weight = col("weight")
    rate = col("rate")
    comparison_rows = explode_records(
        record(
            date=day,
            prev_date=None,
            weight=weight,
            rate=rate,
            old_weight=0.0,
            old_rate=0.0,
        ),
        record(
            date=col("next_date"),
            prev_date=day,
            weight=0.0,
            rate=0.0,
            old_weight=weight,
            old_rate=rate,
        ),
    )
    return (
        segments.withColumn("next_date", F.min("date").over(later_days_window))
        .select("platform", "channel", comparison_rows)
        .groupBy("date", "platform", "channel")
        .agg(
            F.max("prev_date").alias("prev_date"),
            *sum_columns("weight", "rate", "old_weight", "old_rate"),
        )
        .select(
            "date",
            "platform",
            "channel",
            F.max("prev_date").over(Window.partitionBy("date")).alias("prev_date"),
            ((weight - col("old_weight")) * col("old_rate") + 0.0).alias("mix_effect"),
            (weight * (rate - col("old_rate")) + 0.0).alias("rate_effect"),
        )
        .dropna(subset=["date", "prev_date"])
    )


def detect_hourly_anomalies(feed: DataFrame) -> DataFrame:
    """Flag anomalies in hourly users per platform, relative to the same hour over the past week.

    A day is scored only if the feed has events on that day and on every day of its baseline.
    """
    hourly = feed.groupBy(
        "date", hour("time").alias("hour"), label_or_other("os", PLATFORMS).alias("os")
    ).agg(count_distinct("user_id").alias("users"))
    # Collect each day's counts (at most 72) into a map so hours without events can be zero-filled.
    map_key = struct("hour", "os")
    dense_hourly = (
        hourly.groupBy("date")
        .agg(map_from_entries(collect_list(struct(map_key, "users"))).alias("counts"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("os", explode(lit(list(PLATFORMS))))
        .select(
            "date",
            "hour",
            "os",
            zeroifnull(try_element_at("counts", map_key)).alias("users"),
        )
    )

    hour_window = Window.partitionBy("os", "hour").orderBy(unix_date("date"))
    baseline_window = hour_window.rangeBetween(-BASELINE_DAYS, -1)
    deviation = col("users") - col("baseline")
    threshold = ANOMALY_DEVIATIONS * greatest("spread", lit(1))
    flag = (
        when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("normal")
    )
    return (
        dense_hourly.withColumn("past", collect_list("users").over(baseline_window))
        .filter(size("past") == BASELINE_DAYS)
        .withColumn("baseline", _baseline_median(col("past")))
        .withColumn(
            "spread",
            _baseline_median(transform("past", lambda n: F.abs(n - col("baseline")))),
        )
        .select(
            at_hour("date", col("hour")).alias("hour_start"),
            "os",
            "users",
            "baseline",
            "spread",
            flag.alias("flag"),
        )
    )


def compute_activity_levels(user_days: DataFrame) -> DataFrame:
    """Build a daily histogram of feed events per user, with each day's lower median."""
    histogram = user_days.groupBy("date", "feed_rows").agg(
        count("*").alias("users"), *sum_columns("views", "likes")
    )
    return with_quantiles(
        histogram, ["date"], "feed_rows", "users", {"median_rows": 50}
    )


def find_heavy_accounts(user_days: DataFrame, activity_levels: DataFrame) -> DataFrame:
    """Return user-days that look automated, given the output of ``compute_activity_levels``."""
    # Safe to broadcast: one row per calendar day.
    medians = broadcast(activity_levels.select("date", "median_rows").distinct())
    return (
        user_days.join(medians, "date")
        .filter(_is_heavy_account())
        .select("date", "user_id", "feed_rows")
    )


def compute_metrics_excluding_heavy_accounts(activity_levels: DataFrame) -> DataFrame:
    """Compute daily totals for heavy accounts and feed metrics for all other users."""

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    is_heavy = _is_heavy_account()
    users = col("users")
    return with_ctr(
        activity_levels.groupBy("date", "median_rows").agg(
            sum_if(users, is_heavy).alias("heavy_users"),
            sum_if(users * col("feed_rows"), is_heavy).alias("heavy_rows"),
            sum_if(users, ~is_heavy).alias("dau"),
            sum_if(col("views"), ~is_heavy).alias("views"),
            sum_if(col("likes"), ~is_heavy).alias("likes"),
        )
    )


def _is_heavy_account() -> Column:
    return col("feed_rows") > HEAVY_ACCOUNT_FACTOR * col("median_rows")


def _baseline_median(values: Column) -> Column:
    return get(sort_array(values), BASELINE_DAYS // 2)
