"""Named queries that replay a data directory through a streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.storage.scratch import new_scratch_path
from daybrief.streaming.activity import FeedSessionsJob, SlidingActivityJob
from daybrief.streaming.daily import (
    CrossServiceUsersJob,
    FeedDailyJob,
    MessengerDailyJob,
    NewUsersJob,
)
from daybrief.streaming.ingest import FeedIngestJob
from daybrief.streaming.milestones import PostMilestonesJob
from daybrief.streaming.replay import replay


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON export into the event table and count accepted and rejected lines per hour."""
    return replay(
        FeedIngestJob(spark, new_scratch_path(spark, "live-ingest")), data_dir
    )


def stream_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed engagement, dropping events that arrive after a day's final report."""
    return replay(FeedDailyJob(spark, new_scratch_path(spark, "live-feed")), data_dir)


def stream_messenger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily senders, message volume and platform mix from the message stream."""
    return replay(
        MessengerDailyJob(spark, new_scratch_path(spark, "live-messenger")), data_dir
    )


def stream_cross_service_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users active in both the feed and message streams on each day."""
    return replay(
        CrossServiceUsersJob(spark, new_scratch_path(spark, "live-overlap")), data_dir
    )


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new users by source from the feed stream, correcting for late events."""
    return replay(
        NewUsersJob(spark, new_scratch_path(spark, "live-new-users")), data_dir
    )


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed traffic per platform over one-hour sliding windows."""
    return replay(
        SlidingActivityJob(spark, new_scratch_path(spark, "live-activity")), data_dir
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed stream. Late events may extend or merge sessions."""
    return replay(
        FeedSessionsJob(spark, new_scratch_path(spark, "live-sessions")), data_dir
    )


def stream_post_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when each post reached 10, 100, 1000, ... viewers from the feed stream."""
    return replay(
        PostMilestonesJob(spark, new_scratch_path(spark, "live-milestones")), data_dir
    )
