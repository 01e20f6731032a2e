"""Named queries that compute approximate metrics over a data directory.

Queries that persist tables write to ``output_dir``, or to a new scratch directory by default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.defaults import PINNED_REPORT_DATE, WINDOW_DAYS
from daybrief.estimates import sketches
from daybrief.estimates.bootstrap import bootstrap_ctr_intervals
from daybrief.estimates.panel import write_panel
from daybrief.operators.daily import filter_trailing_days
from daybrief.sources.events import read_feed, read_feed_and_messages
from daybrief.storage.scratch import new_scratch_path


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist daily HyperLogLog user sketches and estimate DAU, WAU and MAU from them."""
    sketch_table = sketches.AudienceSketches(
        spark, output_dir or new_scratch_path(spark, "audience-sketches")
    )
    sketch_table.update(*read_feed_and_messages(spark, data_dir))
    return sketch_table.rolling()


def approx_service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each day's feed users send a message within the next week."""
    return sketches.estimate_service_overlap(*read_feed_and_messages(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of warehouse ingestion latency, along with the maximum."""
    return sketches.estimate_arrival_delay(
        *read_feed_and_messages(spark, data_dir, need=["loaded_at"])
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and posts that each account for about 0.5% or more of feed events."""
    return sketches.find_heavy_hitters(read_feed(spark, data_dir))


def sampled_user_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 10% user sample as a data directory and return the sampled users."""
    return write_panel(
        *read_feed_and_messages(spark, data_dir),
        output_dir or new_scratch_path(spark, "panel")
    )


def ctr_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return daily click-through rates for the report window with 95% confidence intervals."""
    return bootstrap_ctr_intervals(
        filter_trailing_days(read_feed(spark, data_dir), as_of, days)
    )
