"""Roll up old raw events into summaries that preserve exact daily metrics.

Distinct counts are not additive, so the summaries keep event counts per user and per post. A late
delivery adds its own partition to an expired day, and the partitions are merged on read.
Summarising a partition is idempotent, so an interrupted run can be retried.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.dates import window_bounds
from daybrief.functions.labels import PLATFORMS, greatest_label
from daybrief.functions.rows import union_all
from daybrief.operators.acquisition import count_new_users
from daybrief.operators.daily import (
    action_counts,
    count_daily_distinct,
    join_daily,
    sum_columns,
)
from daybrief.operators.user_days import platform_count_exprs, uses_both_services
from daybrief.storage.parts import PartitionedTable
from daybrief.storage.scratch import ScratchDir
from daybrief.upkeep.store import PersistentStore

_PARTITION_COLUMNS = ["date", "delivery"]


class _SummarySpec(NamedTuple):
    table: PartitionedTable
    raw: PartitionedTable
    summarise: Callable[[DataFrame], DataFrame]

    def of_all_days(self, events: DataFrame, raw_partitions: DataFrame) -> DataFrame:
        """Union the stored summaries with summaries computed from the remaining raw events.

        A raw partition takes precedence over any summary of it left by an interrupted run.
        """
        expired_summaries = self.table.read().join(
            broadcast(raw_partitions), _PARTITION_COLUMNS, "left_anti"
        )
        return expired_summaries.unionByName(self.summarise(events))


def expire_events(
    store: PersistentStore, as_of: date, raw_days: int = WINDOW_DAYS
) -> None:
    """Summarise and then delete raw events dated more than ``raw_days`` before ``as_of``.

    Nothing is deleted until the stored summaries reconcile with the raw row counts. Later days and
    the quarantine are left untouched.
    """
    store.require_first_seen()
    horizon, _ = window_bounds(as_of, raw_days)
    expiring_events = {
        raw_table: df.filter(col("date") < horizon)
        for raw_table, df in _read_raw_events(store).items()
    }
    with ScratchDir(store.spark, "expiry") as scratch:
        counts_by_table = {
            raw_table: scratch.keep(raw_table.count_by_part(df))
            for raw_table, df in expiring_events.items()
        }
        counts_by_table = {
            raw_table: counts
            for raw_table, counts in counts_by_table.items()
            if not counts.isEmpty()
        }
        for summary_table, raw_table, summarise in _build_summary_specs(store):
            if raw_table in counts_by_table:
                summary_table.put(summarise(expiring_events[raw_table]))
                _reconcile_row_counts(summary_table, counts_by_table[raw_table])
        store.advance_horizon(horizon)
        for raw_table, counts in counts_by_table.items():
            raw_table.rewrite(counts, remaining=expiring_events[raw_table].limit(0))


def build_daily_history(store: PersistentStore) -> DataFrame:
    """Compute exact daily metrics from the store alone, with each day's remaining raw row count."""
    events_by_table = _read_raw_events(store)
    # One row per day and delivery, giving both the raw partitions and their row counts.
    counts_by_table = {
        raw_table: store.spark.createDataFrame(raw_table.count_by_part(df).toArrow())
        for raw_table, df in events_by_table.items()
    }
    readers, senders, posts = (
        spec.of_all_days(events_by_table[spec.raw], counts_by_table[spec.raw])
        for spec in _build_summary_specs(store)
    )
    activity = union_all(
        readers.withColumnRenamed("events", "feed_rows"),
        senders.withColumnRenamed("events", "messages").drop("os"),
    )
    platform = greatest_label("os", PLATFORMS).alias("platform")
    user_metrics = (
        activity.groupBy("date", "user_id")
        .agg(*sum_columns("feed_rows", "messages", "views", "likes"), platform)
        .groupBy("date")
        .agg(
            count("feed_rows").alias("feed_dau"),
            count("messages").alias("messenger_dau"),
            count_if(uses_both_services()).alias("active_users"),
            *sum_columns("views", "likes", "messages"),
            *platform_count_exprs(),
        )
    )
    raw_row_counts = (
        union_all(*counts_by_table.values())
        .groupBy("date")
        .agg(F.sum("count").alias("raw_rows"))
    )
    new_user_counts = count_new_users(store.first_seen.start_dates())
    post_counts = count_daily_distinct(posts, "post_id", "posts")
    daily_metrics = join_daily(
        user_metrics, raw_row_counts, post_counts, new_user_counts, how="left"
    )
    return daily_metrics.fillna(0).select(
        *(
            "date",
            "raw_rows",
            "feed_dau",
            "posts",
            "views",
            "likes",
            "ios_users",
            "android_users",
        ),
        *("new_users", "messenger_dau", "messages", "active_users"),
    )


def _read_raw_events(store: PersistentStore) -> dict[PartitionedTable, DataFrame]:
    """Read each event table once for all summaries, since every ``read`` lists all partitions."""
    return {
        raw_table: raw_table.read()
        for raw_table in (store.feed.table, store.messages.table)
    }


def _build_summary_specs(store: PersistentStore) -> list[_SummarySpec]:
    event_count = count("*").alias("events")
    first_time = F.min("time").alias("time")

    def aggregate_by(
        keys: list[str], *extra_aggs: Column
    ) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.groupBy(*_PARTITION_COLUMNS, *keys).agg(
            event_count, *extra_aggs
        )

    feed = store.feed.table
    messages = store.messages.table
    return [
        _SummarySpec(
            store.readers,
            feed,
            aggregate_by(["user_id", "os", "source"], first_time, *action_counts()),
        ),
        _SummarySpec(
            store.senders, messages, aggregate_by(["user_id", "os"], first_time)
        ),
        _SummarySpec(store.posts, feed, aggregate_by(["post_id"])),
    ]


def _reconcile_row_counts(
    summary_table: PartitionedTable, raw_counts: DataFrame
) -> None:
    summary_counts = (
        summary_table.read_parts(raw_counts)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.sum("events"))
    )
    if mismatch := raw_counts.subtract(summary_counts).first():
        details = f"the {mismatch['count']} rows that {mismatch.delivery} brought for {mismatch.date}"
        raise RuntimeError(
            f"{summary_table.path} does not account for {details}; nothing has expired"
        )
