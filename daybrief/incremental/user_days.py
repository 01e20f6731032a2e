"""The persistent user-day table, refreshed only for partitions with new events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybrief.operators.user_days import union_activity, aggregate_user_days_with_os
from daybrief.sources.events import split_by_load_time
from daybrief.storage.tables import DatePartitionedTable, collect_distinct_dates

_TABLE_SCHEMA = (
    "date date, user_id bigint, feed_rows bigint, messages bigint, "
    "feed_os string, messenger_os string, refreshed boolean"
)


class UserDayTable:
    """Each user's daily event counts and platform in both services, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(spark, path, _TABLE_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def build(self, feed: DataFrame, messages: DataFrame) -> None:
        self._write(feed, messages, refreshed=False)

    def refresh(self, feed: DataFrame, messages: DataFrame, since: datetime) -> None:
        """Rebuild the partitions that have an event loaded at or after ``since``.

        Those partitions are fully recomputed rather than incremented, so a refresh is idempotent
        and can overlap the previous one without double counting.
        """
        _, new_events = split_by_load_time(union_activity(feed, messages), since)
        is_affected_date = col("date").isin(collect_distinct_dates(new_events))
        self._write(
            feed.filter(is_affected_date),
            messages.filter(is_affected_date),
            refreshed=True,
        )

    def _write(self, feed: DataFrame, messages: DataFrame, refreshed: bool) -> None:
        user_days = aggregate_user_days_with_os(feed, messages)
        self._table.replace_days(user_days.withColumn("refreshed", lit(refreshed)))
