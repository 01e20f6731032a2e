"""User-post interactions and direct messages, the inputs to content and network analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybrief.operators.daily import action_counts


def filter_post_events(feed: DataFrame) -> DataFrame:
    return feed.filter(col("post_id").isNotNull())


def aggregate_user_posts(feed: DataFrame) -> DataFrame:
    """Count views and likes for each (user, post) pair in the feed."""
    return filter_post_events(feed).groupBy("user_id", "post_id").agg(*action_counts())


def filter_direct_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose recipient is non-null and differs from the sender."""
    return messages.filter(col("receiver_id") != col("user_id"))
