"""Forecast one week of headline metrics from their full daily history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    median,
    percentile,
    pmod,
    sequence,
    signum,
    when,
    zeroifnull,
)

from daybrief.functions.numbers import safe_divide
from daybrief.operators.daily import sum_columns
from daybrief.operators.user_days import aggregate_app_user_days

HORIZON_DAYS = 7

# Trend and weekly seasonality use all earlier days, with weights that decay at this half-life.
_HALF_LIFE_DAYS = 14

# Number of trailing days used to estimate the current level.
_LEVEL_DAYS = 10

_METRICS = ("feed_dau", "messenger_dau", "views", "likes", "messages")


def forecast_week(feed: DataFrame, messages: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and forecast metrics for the week starting on ``cutoff``, fit on prior days.

    The forecast is a level plus a damped trend, multiplied by a day-of-week factor. Each component
    is a median, so a one-day outage or ad spike does not carry over into the next week.
    """
    offset, history = col("offset"), col("past")
    metric_window = Window.partitionBy("metric")
    week_window = Window.partitionBy("metric", floor(offset / 7))
    weekday_window = Window.partitionBy("metric", pmod(offset, lit(7)))
    # Treat the days before a metric's first nonzero value as missing rather than zero.
    has_started = F.max("actual").over(metric_window.orderBy("offset")) > 0

    weight = ceil(1000 * F.pow(0.5, -offset / _HALF_LIFE_DAYS))

    def weighted_median(value: Column | str) -> Column:
        return percentile(value, 0.5, weight)

    seasonality = weighted_median(
        safe_divide(history, avg(history).over(week_window))
    ).over(weekday_window)
    weekly_change = history - lag(history, 7).over(metric_window.orderBy("offset"))
    # Damp the trend when the week-over-week changes disagree in sign.
    total_weight = F.sum(when(col("change").isNotNull(), weight)).over(metric_window)
    sign_agreement = safe_divide(
        F.sum(signum("change") * weight).over(metric_window), total_weight
    )
    slope = weighted_median("change").over(metric_window) / 7 * sign_agreement**2
    detrended = safe_divide(history, "factor") - col("slope") * offset
    level = median(when(offset >= -_LEVEL_DAYS, detrended)).over(metric_window)
    forecast = (col("level") + col("slope") * offset) * col("factor")
    return (
        _build_daily_series(feed, messages, cutoff)
        .withColumn("past", when((offset < 0) & has_started, col("actual")))
        .withColumn("change", weekly_change)
        .withColumn("slope", zeroifnull(slope))
        .withColumn("factor", coalesce(seasonality, lit(1.0)))
        .withColumn("level", zeroifnull(level))
        .filter(offset >= 0)
        .select(
            "metric", "date", "actual", greatest(forecast, lit(0.0)).alias("forecast")
        )
    )


def _build_daily_series(
    feed: DataFrame, messages: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per metric and day through the horizon, zero-filling days without events."""
    before_horizon_end = col("date") < cutoff + timedelta(HORIZON_DAYS)
    horizon_dates = feed.sparkSession.range(HORIZON_DAYS).select(
        date_add(lit(cutoff), col("id").cast("int")).alias("date")
    )
    daily_metrics = (
        aggregate_app_user_days(
            feed.filter(before_horizon_end), messages.filter(before_horizon_end)
        )
        .unionByName(horizon_dates, allowMissingColumns=True)
        .groupBy(col("date").alias("known"))
        .agg(
            count_if(col("feed_rows") > 0).alias("feed_dau"),
            count_if(col("messages") > 0).alias("messenger_dau"),
            *sum_columns("views", "likes", "messages"),
        )
        .unpivot("known", list(_METRICS), "metric", "count")
    )
    next_date = lead("known").over(Window.partitionBy("metric").orderBy("known"))
    actual = zeroifnull(when(col("date") == col("known"), col("count")))
    return (
        daily_metrics.withColumn("until", coalesce(next_date - 1, "known"))
        .withColumn("date", explode(sequence("known", "until")))
        .select("metric", "date", datediff("date", lit(cutoff)), actual)
        .toDF("metric", "date", "offset", "actual")
    )
