"""Named queries that run the models on a data directory.

Predictive queries hold out the last days before ``as_of`` and return the observed outcomes
alongside the predictions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from daybrief.defaults import PINNED_REPORT_DATE
from daybrief.models import churn, forecast, likes
from daybrief.models.campaign import Campaign, estimate_campaign_effect
from daybrief.models.projection import project_audience
from daybrief.models.recommendations import recommend_posts, with_hits
from daybrief.models.segments import segment_profiles, segment_users
from daybrief.models.smoothing import smoothed_like_rates
from daybrief.sources.events import read_feed, read_feed_and_messages
from daybrief.storage.ownership import overwrite_owned_table
from daybrief.storage.scratch import new_scratch_path


def audience_projection(
    spark: SparkSession, data_dir: str, as_of: date = PINNED_REPORT_DATE
) -> DataFrame:
    """Project active, recent, lapsing and dormant user counts over the next four weeks."""
    return project_audience(*read_feed_and_messages(spark, data_dir), as_of)


def metric_forecast(
    spark: SparkSession, data_dir: str, as_of: date = PINNED_REPORT_DATE
) -> DataFrame:
    """Return the report week's headline metrics alongside their forecast from earlier weeks."""
    cutoff = as_of - timedelta(forecast.HORIZON_DAYS)
    return forecast.forecast_week(*read_feed_and_messages(spark, data_dir), cutoff)


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: date = PINNED_REPORT_DATE
) -> DataFrame:
    """Return each recently active user's churn probability and outcome for the report week."""
    return churn.churn_risk(
        *read_feed_and_messages(spark, data_dir), as_of - timedelta(churn.HORIZON_DAYS)
    )


def like_prediction(
    spark: SparkSession, data_dir: str, as_of: date = PINNED_REPORT_DATE
) -> DataFrame:
    """Return the like probability and outcome for each first view in the report week."""
    cutoff = as_of - timedelta(likes.HORIZON_DAYS)
    return likes.predict_like_probabilities(read_feed(spark, data_dir), cutoff)


def user_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into five segments by activity and write a profile of each segment."""
    segmented_users = segment_users(*read_feed_and_messages(spark, data_dir))
    output_dir = output_dir or new_scratch_path(spark, "segments")
    overwrite_owned_table(
        segment_profiles(segmented_users), f"{output_dir}/segment_profiles.parquet"
    )
    return segmented_users


def smoothed_post_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's smoothed like rate, suitable for ranking even posts with few viewers."""
    return smoothed_like_rates(read_feed(spark, data_dir))


def post_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = PINNED_REPORT_DATE
) -> DataFrame:
    """Recommend ten posts per user as of the day before the report, flagging those later liked."""
    feed = read_feed(spark, data_dir)
    cutoff = as_of - timedelta(1)
    return with_hits(recommend_posts(feed, cutoff), feed, cutoff)


def campaign_impact(
    spark: SparkSession, data_dir: str, campaign: Campaign | None = None
) -> DataFrame:
    """Estimate a campaign's incremental users, views and messages (default: largest detected)."""
    return estimate_campaign_effect(*read_feed_and_messages(spark, data_dir), campaign)
