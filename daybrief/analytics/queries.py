"""Named analytical queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.analytics import audience, cohorts, content, diagnostics, engagement
from daybrief.defaults import PINNED_REPORT_DATE, WINDOW_DAYS
from daybrief.operators import user_days
from daybrief.sources.events import read_feed, read_messages, read_feed_and_messages
from daybrief.storage.ownership import overwrite_owned_table
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path


def same_day_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-days active in both services, with event counts and the service used first."""
    return user_days.same_day_overlap(*read_feed_and_messages(spark, data_dir))


def app_audience_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily app users by whether they used the feed, the messenger or both."""
    return audience.compute_audience_split(*read_feed_and_messages(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for each service and for the app."""
    return audience.compute_rolling_active_users(
        *read_feed_and_messages(spark, data_dir)
    )


def active_days_histogram(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count users by their number of active days in the report window."""
    return audience.active_days_histogram(
        *read_feed_and_messages(spark, data_dir), as_of, days
    )


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly headline metrics, counting each user once per period."""
    return audience.period_metrics(*read_feed_and_messages(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed metrics by platform and channel, with subtotals."""
    return audience.segment_metrics(read_feed(spark, data_dir))


def platform_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily platform transitions of returning feed users."""
    return audience.platform_switches(read_feed(spark, data_dir))


def app_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new and cumulative app users by acquisition channel."""
    return cohorts.app_new_users(*read_feed_and_messages(spark, data_dir))


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention curves for users from ads and from organic traffic."""
    return cohorts.retention_by_source(read_feed(spark, data_dir))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly new, retained, returned and churned users."""
    return cohorts.growth_accounting(*read_feed_and_messages(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, like and message funnel for new users in their first week."""
    return cohorts.compute_activation_funnel(*read_feed_and_messages(spark, data_dir))


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's lifetime activity across both services."""
    return cohorts.summarize_users(*read_feed_and_messages(spark, data_dir))


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app sessions with their duration and event counts per service."""
    return engagement.app_sessions(*read_feed_and_messages(spark, data_dir))


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily p50, p90 and p99 of views, likes and messages per user."""
    return engagement.activity_quantiles(*read_feed_and_messages(spark, data_dir))


def segment_ctr_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user click-through rates by source and by platform with Welch's t-test."""
    return engagement.compare_ctr(read_feed(spark, data_dir))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts in each direction and mean reply time per user pair."""
    return engagement.summarize_conversations(
        read_messages(spark, data_dir, need=["receiver_id"])
    )


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by views for each day."""
    return content.get_top_posts(read_feed(spark, data_dir))


def post_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's reach and how quickly it accumulated views."""
    return content.post_lifecycle(read_feed(spark, data_dir))


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each like's attributed view time and delay, both null for unmatched likes."""
    return content.attribute_likes(read_feed(spark, data_dir))


def intraday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 15-minute activity with a day and a week earlier to find when a change began."""
    return diagnostics.intraday_comparison(*read_feed_and_messages(spark, data_dir))


def ctr_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily click-through rate changes into audience mix and rate effects."""
    return diagnostics.ctr_change_drivers(read_feed(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with anomalously high or low feed user counts on iOS or Android."""
    return diagnostics.detect_hourly_anomalies(read_feed(spark, data_dir))


def heavy_account_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accounts that look automated to Parquet and return daily metrics excluding them."""
    output_dir = output_dir or new_scratch_path(spark, "heavy-accounts")
    feed_user_days = user_days.aggregate_feed_user_days(read_feed(spark, data_dir))
    with ScratchDir(spark, "activity-levels") as scratch:
        activity_levels = scratch.keep(
            diagnostics.compute_activity_levels(feed_user_days)
        )
        heavy_accounts = diagnostics.find_heavy_accounts(
            feed_user_days, activity_levels
        ).hint("rebalance")
        overwrite_owned_table(heavy_accounts, f"{output_dir}/heavy_accounts.parquet")
        impact = diagnostics.compute_metrics_excluding_heavy_accounts(activity_levels)
        return materialize(impact, new_scratch_path(spark, "heavy-account-impact"))
