"""New users by acquisition source.

First appearance is tracked per (user, source) pair: a user who returns through a second source
counts as new again, and one who arrives through two sources on one day is one user but two pairs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.labels import ADS, ORGANIC
from daybrief.operators.daily import label_counts, filter_trailing_days

USER_SOURCE_KEY = ("user_id", "source")


def first_seen(feed: DataFrame) -> DataFrame:
    """Return the first date of each (user, source) pair, treating null as a distinct source."""
    return feed.groupBy(*USER_SOURCE_KEY).agg(F.min("date").alias("start_date"))


def first_seen_in_window(
    feed: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the (user, source) pairs first seen in the report window.

    Later events cannot affect the result and are skipped, but all earlier history must be read.
    """
    return filter_trailing_days(
        first_seen(feed.filter(col("date") < as_of)), as_of, days, "start_date"
    )


def count_new_users(user_sources: DataFrame) -> DataFrame:
    """Count new users, and new pairs from ads and from organic traffic, per ``start_date``."""
    return user_sources.groupBy(col("start_date").alias("date")).agg(
        count_distinct("user_id").alias("new_users"),
        *label_counts("source", {"ads_traffic": ADS, "organic_traffic": ORGANIC}),
    )


def daily_acquisition(
    feed: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    return count_new_users(first_seen_in_window(feed, as_of, days))
