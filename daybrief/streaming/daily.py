"""Streaming jobs that maintain daily aggregates with exact distinct user counts."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
)

from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.dates import report_deadline
from daybrief.functions.hashing import hashed_choice
from daybrief.functions.labels import PLATFORMS, label_or_other
from daybrief.operators.acquisition import USER_SOURCE_KEY, count_new_users, first_seen
from daybrief.operators.daily import action_counts, sum_columns, with_ctr
from daybrief.operators.user_days import (
    union_activity,
    service_counts,
    uses_both_services,
)
from daybrief.plans.reports import aggregate_messenger_daily
from daybrief.sources.events import normalize_feed_events, normalize_message_events
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, TableSchema
from daybrief.storage.keyed_log import KeyedLog
from daybrief.storage.scratch import ScratchDir
from daybrief.storage.tables import (
    REMOVED,
    DatePartitionedTable,
    collect_distinct_dates,
    overwrite_partitions,
)
from daybrief.streaming.journal import JournalJob, batch_stamp_expr
from daybrief.streaming.live_job import StreamingJob

_USER_DAY_KEY = ("user_id", "date")
_BUCKETS_PER_DAY = 1 << 10


class DailySummary:
    """A table of daily counts, updated once per load. Days whose first count is 0 are deleted."""

    def __init__(self, spark: SparkSession, path: str, count_columns: Sequence[str]):
        ddl = ", ".join(
            ["date date", *(f"{name} bigint" for name in count_columns), "month date"]
        )
        self._table = DatePartitionedTable(spark, path, ddl, day_column="month")
        self._counts = count_columns

    def read(self) -> DataFrame:
        return self._table.read().drop("month")

    def correct(self, before_df: DataFrame, after_df: DataFrame, load_id: str) -> None:
        """Update the stored counts by subtracting ``before_df`` and adding ``after_df``."""

        def apply_deltas(staging: ScratchDir) -> DataFrame:
            deltas_df = after_df.unionByName(
                before_df.withColumns({n: -col(n) for n in self._counts})
            )
            deltas_df = staging.keep(
                deltas_df.withColumn("month", trunc("date", "month"))
            )
            combined_df = self._table.read(
                collect_distinct_dates(deltas_df, "month")
            ).unionByName(deltas_df)
            totals_df = combined_df.groupBy("date", "month").agg(
                *sum_columns(*self._counts)
            )
            return totals_df.withColumn(REMOVED, col(self._counts[0]) == 0)

        self._table.rewrite_once(load_id, apply_deltas)


class DailyCountsJob(StreamingJob):
    """Base job for daily counts to which each user-day contributes independently.

    Each batch looks up state for only its own user-days, and updates the summary with the delta
    between their new and previous contributions.
    """

    state_columns: ClassVar[str]
    counts: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Cluster the state by date, so a batch of today's events reads no other day.
        epoch_day = unix_date("date").cast("long")
        bucket_id = epoch_day * _BUCKETS_PER_DAY + hashed_choice(
            _BUCKETS_PER_DAY, 0, "user_id"
        )
        self.state = KeyedLog(
            spark, f"{folder}/state", self.state_columns, bucket_id, self.combine
        )
        self.summary = DailySummary(spark, f"{folder}/summary", self.counts)

    @abstractmethod
    def fold(self, events_df: DataFrame) -> DataFrame:
        """Aggregate one batch of events into partial state."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial state from different batches."""

    @abstractmethod
    def summarize(self, state_df: DataFrame) -> DataFrame:
        """Aggregate state rows into their contribution to each date's ``counts``."""

    def apply(self, batch: DataFrame, load_id: str) -> None:
        # State is written last, so a retried batch sees the same state as its first attempt.
        if self.state.ends_with(load_id):
            return
        with ScratchDir(self.spark, load_id) as scratch:
            incoming_df = scratch.keep(self.fold(batch))
            before_df = scratch.keep(self.state.lookup(incoming_df, _USER_DAY_KEY))
            self.publish(
                before_df, self.combine(before_df.unionByName(incoming_df)), load_id
            )
            self.state.add(load_id, incoming_df)

    def publish(self, before_df: DataFrame, after_df: DataFrame, load_id: str) -> None:
        self.summary.correct(
            self.summarize(before_df), self.summarize(after_df), load_id
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class FeedDailyJob(DailyCountsJob):
    """Maintains daily feed engagement. A day is final once the last report covering it is due.

    Lateness is determined by each row's ``loaded_at``, so it does not depend on batch boundaries.
    """

    inputs = (FEED_ACTIONS,)
    state_columns = "user_id bigint, date date, views bigint, likes bigint"
    counts = ("dau", "views", "likes")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        feed_df = normalize_feed_events(raw_df, need=["loaded_at"])
        is_on_time = col("loaded_at") <= report_deadline("date", WINDOW_DAYS)
        return feed_df.filter(is_on_time).select(*_USER_DAY_KEY, "action")

    def fold(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*_USER_DAY_KEY).agg(*action_counts())

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*_USER_DAY_KEY).agg(*sum_columns("views", "likes"))

    def summarize(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy("date").agg(
            count("*").alias("dau"), *sum_columns("views", "likes")
        )

    def result(self) -> DataFrame:
        return with_ctr(super().result())


class MessengerDailyJob(DailyCountsJob):
    """Maintains daily messenger senders, message volume and platform breakdown.

    The state stores each sender's maximum ``os``, so a sender seen on a second platform may be
    reassigned but is never counted twice.
    """

    inputs = (MESSAGE_ACTIONS,)
    state_columns = "user_id bigint, date date, messages bigint, os string"
    counts = ("dau", "messages", "ios_users", "android_users")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return normalize_message_events(raw_df).select(*_USER_DAY_KEY, "os")

    def fold(self, events_df: DataFrame) -> DataFrame:
        # max() on a string needs a sort aggregate, so reduce the rows with a hash aggregate first.
        return self.combine(
            events_df.groupBy(*_USER_DAY_KEY, "os").agg(count("*").alias("messages"))
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*_USER_DAY_KEY).agg(
            *sum_columns("messages"), F.max("os").alias("os")
        )

    def summarize(self, state_df: DataFrame) -> DataFrame:
        return aggregate_messenger_daily(
            state_df.withColumn("platform", label_or_other("os", PLATFORMS))
        )


class CrossServiceUsersJob(DailyCountsJob):
    """Counts daily users of both services. The ``matches`` table lists each such user-day once.

    The streams are unioned rather than joined: a stream-stream join would have to buffer a full
    day of events and would pair each of a user's feed events with each of their messages.
    """

    inputs = (FEED_ACTIONS, MESSAGE_ACTIONS)
    state_columns = "user_id bigint, date date, feed_rows bigint, messages bigint"
    counts = ("active_users",)

    def prepare(self, feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
        events_df = union_activity(
            normalize_feed_events(feed_df), normalize_message_events(messages_df)
        )
        return events_df.select(*_USER_DAY_KEY, "in_feed")

    def fold(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*_USER_DAY_KEY).agg(*service_counts())

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*_USER_DAY_KEY).agg(
            *sum_columns("feed_rows", "messages")
        )

    def summarize(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy("date").agg(
            count_if(uses_both_services()).alias("active_users")
        )

    def publish(self, before_df: DataFrame, after_df: DataFrame, load_id: str) -> None:
        previous_df, current_df = (
            df.filter(uses_both_services()) for df in (before_df, after_df)
        )
        new_matches_df = current_df.join(previous_df, list(_USER_DAY_KEY), "left_anti")
        new_matches_df = new_matches_df.select(
            *_USER_DAY_KEY, lit(load_id).alias("load")
        )
        overwrite_partitions(new_matches_df, f"{self.folder}/matches", "load")
        super().publish(before_df, after_df, load_id)


class NewUsersJob(JournalJob):
    """Counts new users by source. A late event can move a user to an earlier first-seen date.

    Each user's state holds the short history of changes to their first-seen dates. Every change
    carries its batch timestamp, which is used to derive the user's contribution before the
    current batch.
    """

    inputs = (FEED_ACTIONS,)
    key = USER_SOURCE_KEY
    journal = TableSchema(
        "first_days", {"user_id": "bigint", "source": "string", "date": "date"}
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        count_columns = ("new_users", "ads_traffic", "organic_traffic")
        self.summary = DailySummary(spark, f"{folder}/summary", count_columns)

    def sightings(self, raw_df: DataFrame) -> DataFrame:
        return normalize_feed_events(raw_df).select(*USER_SOURCE_KEY, "date")

    def prepare(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.withColumn("batch", batch_stamp_expr())
            .groupBy("user_id")
            .agg(collect_list(struct("source", "date", "batch")).alias("changes"))
            .select("user_id", inline("changes"))
            .select(
                *USER_SOURCE_KEY,
                "date",
                (col("batch") != batch_stamp_expr()).alias("was_known"),
            )
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with ScratchDir(self.spark, load_id) as scratch:
            # Consuming the batch commits the state store, so replayed batches must be read too.
            changes_df = scratch.keep(batch)
            before_df = count_new_users(first_seen(changes_df.filter("was_known")))
            self.summary.correct(
                before_df, count_new_users(first_seen(changes_df)), load_id
            )

    def result(self) -> DataFrame:
        return self.summary.read()
