"""Streaming jobs for intraday feed activity: sliding-window traffic and reading sessions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    trunc,
    when,
    window,
)

from daybrief.defaults import SESSION_GAP_MINUTES
from daybrief.functions.dates import duration, event_date
from daybrief.functions.labels import PLATFORMS, label_or_other
from daybrief.operators.daily import action_counts, with_ctr
from daybrief.operators.sessions import activity_spans, merge_spans
from daybrief.sources.events import normalize_feed_events
from daybrief.sources.schemas import FEED_ACTIONS
from daybrief.storage import files
from daybrief.storage.scratch import ScratchDir
from daybrief.storage.tables import (
    REMOVED,
    DatePartitionedTable,
    collect_distinct_dates,
)
from daybrief.streaming.live_job import StreamingJob

_COUNT_COLUMNS_DDL = "actions bigint, views bigint, likes bigint"

# Sentinel partition for the rare sessions that cross midnight more than once.
_LONG_SESSIONS_PARTITION = date.max

_SESSION_KEY = ["user_id", "session_start"]

# Compact pending corrections once they reach this fraction of the affected partitions' size.
_SETTLING_SHARE = 0.25


class SlidingActivityJob(StreamingJob):
    """Aggregates feed traffic per platform in 60-minute windows that slide every 15 minutes.

    Running totals are kept in Spark's state store. The state grows by 288 rows per day regardless
    of traffic, so old windows can stay open for late events.
    """

    inputs = (FEED_ACTIONS,)
    output_mode = "update"
    # Use few state partitions: each writes files every batch and receives only partial aggregates.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        ddl = f"window_start timestamp_ntz, platform string, {_COUNT_COLUMNS_DDL}, ctr double"
        self.windows = DatePartitionedTable(
            spark, f"{folder}/windows", f"{ddl}, week date", day_column="week"
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        counts_df = (
            normalize_feed_events(rows)
            .groupBy(
                window("time", "60 minutes", "15 minutes"),
                label_or_other("os", PLATFORMS).alias("platform"),
            )
            .agg(count("*").alias("actions"), *action_counts())
        )
        window_start = col("window.start")
        key_columns = {
            "window_start": window_start,
            "week": trunc(event_date(window_start), "week"),
        }
        return with_ctr(counts_df).withColumns(key_columns).drop("window")

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with ScratchDir(self.spark, load_id) as scratch:
            # Consuming the batch commits the state store, so replayed batches must be read too.
            updates_df = scratch.keep(batch)
            self.windows.upsert_once(
                load_id, ["window_start", "platform"], lambda _staging: updates_df
            )

    def result(self) -> DataFrame:
        return self.windows.read().drop("week")


class FeedSessionsJob(StreamingJob):
    """Maintains reading sessions, partitioned by end date, using merge-on-read.

    A batch only appends *corrections*: its events aggregated into intervals. An interval starts a
    new session, extends a stored session within the inactivity gap, or merges two sessions if it
    bridges them. ``result`` applies pending corrections at read time.

    Once the corrections reach a fixed fraction of the affected partitions' size, ``settle`` compacts
    them by rewriting those partitions without the superseded sessions. This bounds write
    amplification regardless of partition size.
    """

    inputs = (FEED_ACTIONS,)

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        time_columns_ddl = "session_start timestamp_ntz, session_end timestamp_ntz"
        ddl = f"user_id bigint, {time_columns_ddl}, {_COUNT_COLUMNS_DDL}, date date"
        self.sessions = DatePartitionedTable(spark, f"{folder}/sessions", ddl)

    def prepare(self, rows: DataFrame) -> DataFrame:
        return normalize_feed_events(rows).select("user_id", "time", "action")

    def apply(self, batch: DataFrame, load_id: str) -> None:
        if files.exists(self.spark, f"{self._corrections()}/_closed"):
            self.settle()
        # A replayed batch may already be in the pending or most recently compacted corrections.
        if load_id not in (*self._loads(), *self._loads(ago=1)):
            self._append(batch, load_id)
        affected_bytes = self.sessions.size(self._days_in_reach())
        if (
            files.size(self.spark, self._corrections())
            >= _SETTLING_SHARE * affected_bytes
        ):
            self.settle()

    def settle(self) -> None:
        if load_ids := self._loads():
            files.mark(self.spark, f"{self._corrections()}/_closed")
            self.sessions.upsert_once(
                load_ids[0], _SESSION_KEY, lambda _staging: self._changes()
            )

    def result(self) -> DataFrame:
        sessions_df = self.sessions.read()
        if self._loads():
            changes_df = self._changes()
            unchanged_df = sessions_df.join(changes_df, _SESSION_KEY, "left_anti")
            sessions_df = unchanged_df.unionByName(
                changes_df.filter(col(REMOVED).isNull()).drop(REMOVED)
            )
        return sessions_df.drop("date")

    def _corrections(self, ago: int = 0) -> str:
        """Return the current corrections directory, or the one from ``ago`` compactions earlier."""
        return f"{self.folder}/corrections/{len(self.sessions.loads()) - ago}"

    def _loads(self, ago: int = 0) -> list[str]:
        return files.list_dir(self.spark, f"{self._corrections(ago)}/_loads")

    def _days_in_reach(self) -> list[date]:
        """Return the partitions that pending corrections may affect.

        The long-session partition is always included, since its sessions can overlap any date.
        """
        days = files.list_dir(self.spark, f"{self._corrections()}/_reach")
        return [*map(date.fromisoformat, days), _LONG_SESSIONS_PARTITION]

    def _intervals(self, load_ids: list[str]) -> DataFrame:
        folder = self._corrections()
        schema = self.sessions.schema[:-1]
        return self.spark.read.schema(schema).parquet(
            *(f"{folder}/{load_id}" for load_id in load_ids)
        )

    def _reach(self) -> tuple[Column, Column]:
        gap = duration(minutes=self._gap_minutes)
        return col("session_start") - gap, col("session_end") + gap

    def _append(self, batch: DataFrame, load_id: str) -> None:
        folder = self._corrections()
        count_exprs = [count("*").alias("actions"), *action_counts()]
        spans_df = activity_spans(batch, count_exprs, self._gap_minutes)
        merge_spans(spans_df, self._gap_minutes).write.mode("overwrite").parquet(
            f"{folder}/{load_id}"
        )
        first_day, last_day = map(event_date, self._reach())
        end_days = explode(sequence(first_day, last_day + 1)).alias("date")
        for day in collect_distinct_dates(self._intervals([load_id]).select(end_days)):
            files.mark(self.spark, f"{folder}/_reach/{day}")
        files.mark(self.spark, f"{folder}/_loads/{load_id}")

    def _changes(self) -> DataFrame:
        """Return sessions merged from pending corrections, plus tombstones for superseded ones."""
        intervals_df, (lower_bound, upper_bound) = (
            self._intervals(self._loads()),
            self._reach(),
        )
        start = col("session_start")
        end = col("session_end")
        user_bounds_df = intervals_df.groupBy("user_id").agg(
            F.min(lower_bound).alias("since"), F.max(upper_bound).alias("until")
        )
        superseded_df = (
            self.sessions.read(self._days_in_reach())
            .join(user_bounds_df, "user_id")
            .filter((end >= col("since")) & (start <= col("until")))
            .select(*intervals_df.columns)
        )
        merged_df = merge_spans(
            intervals_df.unionByName(superseded_df), self._gap_minutes
        )
        changes_df = merged_df.unionByName(
            superseded_df.withColumn(REMOVED, lit(True)), allowMissingColumns=True
        )
        is_long_session = event_date(end) > event_date(start) + 1
        partition_date = when(is_long_session, _LONG_SESSIONS_PARTITION).otherwise(
            event_date(end)
        )
        return changes_df.withColumn("date", partition_date)
