"""Named queries that read events from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.sources.events import read_feed, read_messages


def scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed events, validated and cast, with the columns that the reports use."""
    return read_feed(spark, data_dir).select(
        "user_id", "post_id", "action", "time", "os", "source"
    )


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sent messages, validated and cast, with the columns that the reports use."""
    return read_messages(spark, data_dir).select("user_id", "time", "os")
