"""Estimate the incremental effect of an ad campaign over baseline advertising.

Ads acquire some users every day. The counterfactual assumes that, without the campaign, its days
would have acquired cohorts like those of the previous two weeks, with the same activity at the
same cohort age. The effect is the campaign cohorts' activity above that baseline. Comparing
cohorts rather than daily totals excludes weekends, outages and growth among other users from the
estimate; it does not capture spillover effects of campaign users on other users.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    unix_date,
    when,
)

from daybrief.functions.labels import ADS, matches_label
from daybrief.functions.numbers import percent
from daybrief.operators.daily import sum_columns
from daybrief.operators.user_days import aggregate_app_user_days
from daybrief.storage.scratch import materialize, new_scratch_path

BASELINE_DAYS = 14
_MIN_BASELINE_DAYS = 7

# On a campaign day, ad acquisitions exceed the baseline by this many Poisson standard deviations
# and by this fraction, since in a large app even a normal weekend is statistically significant.
_SURGE_DEVIATIONS = 3.0
_SURGE_SHARE = 0.5

_METRIC_COLUMNS = ["active_users", "views", "messages"]


@dataclass(frozen=True)
class Campaign:
    start: date
    end: date


def cohort_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate daily activity by ``cohort``: an ad-acquired user's first day, otherwise null."""
    user_window = Window.partitionBy("user_id")
    first_feed_date = F.min(when(col("feed_rows") > 0, col("date"))).over(user_window)
    first_ad_date = F.min(when(col("by_ads"), col("date"))).over(user_window)
    return (
        aggregate_app_user_days(
            feed, messages, bool_or(matches_label("source", ADS)).alias("by_ads")
        )
        .withColumn(
            "cohort",
            when(first_ad_date == first_feed_date, F.min("date").over(user_window)),
        )
        .groupBy("cohort", "date")
        .agg(count("*").alias("active_users"), *sum_columns("views", "messages"))
    )


def find_campaign(cohorts: DataFrame) -> Campaign | None:
    """Return the run of consecutive days with the largest surge in ad acquisitions, or None."""
    acquisitions = F.sum(
        when(col("cohort") == col("date"), col("active_users")).otherwise(0)
    )
    # The unpartitioned windows below only process one row per calendar day.
    baseline_window = Window.orderBy(unix_date("date")).rangeBetween(-BASELINE_DAYS, -1)
    baseline_counts = col("earlier")
    baseline_median = get(
        sort_array(baseline_counts), floor(size(baseline_counts) / 2).cast("int")
    )
    surge_days = (
        cohorts.groupBy("date")
        .agg(acquisitions.alias("arrivals"))
        .withColumn("earlier", collect_list("arrivals").over(baseline_window))
        .filter(size(baseline_counts) >= _MIN_BASELINE_DAYS)
        .withColumn("excess", col("arrivals") - baseline_median)
        .filter(
            col("excess") >= _SURGE_DEVIATIONS * sqrt(greatest(baseline_median, lit(1)))
        )
        .filter(col("excess") >= _SURGE_SHARE * baseline_median)
    )
    largest_surge = (
        surge_days.withColumn(
            "run", date_sub("date", row_number().over(Window.orderBy("date")))
        )
        .groupBy("run")
        .agg(
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            *sum_columns("excess"),
        )
        .orderBy(desc("excess"), "start")
        .first()
    )
    return Campaign(largest_surge.start, largest_surge.end) if largest_surge else None


def estimate_campaign_effect(
    feed: DataFrame, messages: DataFrame, campaign: Campaign | None = None
) -> DataFrame:
    """Return the actual and incremental value per metric and day from the campaign's start.

    ``campaign`` defaults to the largest surge in ad acquisitions; with none, the result is empty.
    ``total_added`` is a cumulative sum, so for active users it counts user-days.
    """
    spark = feed.sparkSession
    cohorts = materialize(
        cohort_activity(feed, messages), new_scratch_path(spark, "ad-cohorts")
    )
    campaign = campaign or find_campaign(cohorts)
    if campaign is None:
        return _compute_lift(
            cohorts.filter(lit(False)), Campaign(date.max, date.max), BASELINE_DAYS
        )

    first_day = cohorts.agg(F.min("date")).first()[0] or campaign.start
    baseline_days = min(BASELINE_DAYS, (campaign.start - first_day).days)
    if baseline_days < _MIN_BASELINE_DAYS:
        raise ValueError(
            f"a campaign needs {_MIN_BASELINE_DAYS} days of history before it"
        )
    return _compute_lift(cohorts, campaign, baseline_days)


def _compute_lift(
    cohorts: DataFrame, campaign: Campaign, baseline_days: int
) -> DataFrame:
    series = cohorts.unpivot(["cohort", "date"], _METRIC_COLUMNS, "metric", "value")
    cohort, value = col("cohort"), col("value")
    observed = (
        series.filter(col("date") >= campaign.start)
        .groupBy("metric", "date")
        .agg(
            F.sum(value).alias("actual"),
            F.sum(when(cohort.between(campaign.start, campaign.end), value)).alias(
                "recruited"
            ),
        )
    )

    # A cohort has no row for an age at which it was inactive, so use sums rather than avg().
    mean = F.sum(value) / baseline_days
    variance = (F.sum(value**2) - baseline_days * mean**2) / (baseline_days - 1)
    baseline_range = (
        campaign.start - timedelta(baseline_days),
        campaign.start - timedelta(1),
    )
    expected = (
        series.filter(cohort.between(*baseline_range))
        .groupBy("metric", datediff("date", cohort).alias("age"))
        .agg(mean.alias("expected"), greatest(variance, lit(0.0)).alias("variance"))
        .withColumn("cohort", explode(sequence(lit(campaign.start), lit(campaign.end))))
        .groupBy("metric", date_add(cohort, "age").alias("date"))
        .agg(*sum_columns("expected", "variance"))
    )

    incremental = col("recruited") - col("expected")
    counterfactual = col("actual") - incremental
    return (
        observed.join(expected, ["metric", "date"], "left")
        .fillna(0)
        .select(
            lit(campaign.start).alias("campaign_start"),
            lit(campaign.end).alias("campaign_end"),
            "metric",
            "date",
            "actual",
            counterfactual.alias("without_campaign"),
            incremental.alias("added"),
            sqrt("variance").alias("standard_error"),
            percent(incremental, counterfactual).alias("lift_pct"),
            F.sum(incremental)
            .over(Window.partitionBy("metric").orderBy("date"))
            .alias("total_added"),
        )
    )
