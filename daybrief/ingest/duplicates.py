"""Deduplicate redelivered events and measure their impact on reported metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from daybrief.functions.labels import is_like, is_view
from daybrief.functions.numbers import safe_divide


def get_event_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify an event: all except ``loaded_at``."""
    return [column for column in df.columns if column != "loaded_at"]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event with its earliest ``loaded_at`` and its number of ``copies``."""
    return events.groupBy(*get_event_key_columns(events)).agg(
        F.min("loaded_at").alias("loaded_at"), count("*").alias("copies")
    )


def compute_duplicate_impact(deduplicated_feed: DataFrame) -> DataFrame:
    """Compute daily views, likes and click-through rate with and without duplicates."""
    copies = col("copies")
    return (
        deduplicated_feed.groupBy("date")
        .agg(
            F.sum(copies - 1).alias("removed"),
            F.sum(when(is_view(), copies).otherwise(0)).alias("views"),
            count_if(is_view()).alias("unique_views"),
            F.sum(when(is_like(), copies).otherwise(0)).alias("likes"),
            count_if(is_like()).alias("unique_likes"),
        )
        .withColumns(
            {
                "ctr": safe_divide("likes", "views"),
                "unique_ctr": safe_divide("unique_likes", "unique_views"),
            }
        )
    )
