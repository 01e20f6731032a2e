"""Sessionization: split each user's events wherever inactivity exceeds the session gap.

Sorting each user's events would put a busy account's entire history in one task. Events in the same
gap-length time slot always share a session, so they are pre-aggregated into a *span* and only the
spans are sorted: at most 48 per user per day for a 30-minute gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from daybrief.defaults import SESSION_GAP_MINUTES
from daybrief.functions.dates import duration, slot_start
from daybrief.operators.daily import sum_columns

_SPAN_COLUMNS = ("user_id", "session_start", "session_end")


def sessionize(
    events: DataFrame,
    agg_exprs: Sequence[Column],
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Return one row per session with its start, end and ``agg_exprs``, which must be additive."""
    return merge_spans(activity_spans(events, agg_exprs, gap_minutes), gap_minutes)


def activity_spans(
    events: DataFrame, agg_exprs: Sequence[Column], gap_minutes: int
) -> DataFrame:
    return (
        events.groupBy("user_id", slot_start("time", gap_minutes).alias("slot"))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            *agg_exprs,
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_minutes`` apart, summing other columns."""
    metric_cols = [column for column in spans.columns if column not in _SPAN_COLUMNS]
    return (
        number_sessions(spans, gap_minutes)
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(*metric_cols),
        )
        .drop("session")
    )


def number_sessions(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``session``, the per-user index of the session that each span belongs to."""
    window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + duration(
        minutes=gap_minutes
    )
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(window))
        .drop("opens")
    )
