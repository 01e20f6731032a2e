"""Tables that persist between runs of the daily pipeline."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.incremental.earliest import FirstSeenTable, feed_time_columns
from daybrief.ingest.conform import EventStore
from daybrief.ingest.erasures import ErasureRegistry
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from daybrief.storage import files
from daybrief.storage.parts import PartitionedTable

_USER_DAY_DDL = "user_id bigint, os string, time timestamp_ntz"


@dataclass(frozen=True)
class Delivery:
    """An incremental batch of raw feed and message rows, new since the previous delivery."""

    name: str
    feed_rows: DataFrame
    message_rows: DataFrame


class PersistentStore:
    """Stores feed and message events, first-seen dates, and summaries of expired events.

    Events and summaries are partitioned by date and delivery. Concurrent jobs are not supported.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        def make_summary_table(name: str, ddl: str) -> PartitionedTable:
            ddl = f"{ddl}, events bigint, date date, delivery string"
            return PartitionedTable(
                spark, f"{base_dir}/summaries/{name}", ddl, ["date", "delivery"]
            )

        self.spark = spark
        self.feed = EventStore(spark, base_dir, FEED_ACTIONS)
        self.messages = EventStore(spark, base_dir, MESSAGE_ACTIONS)
        self.first_seen = FirstSeenTable(spark, f"{base_dir}/first_seen")
        self.erasures = ErasureRegistry(spark, base_dir)
        self.readers = make_summary_table(
            "readers", f"{_USER_DAY_DDL}, source string, views bigint, likes bigint"
        )
        self.senders = make_summary_table("senders", _USER_DAY_DDL)
        self.posts = make_summary_table("posts", "post_id bigint")
        self._horizons = f"{base_dir}/summaries/_horizons"

    def receive(self, delivery: Delivery) -> None:
        """Ingest a delivery idempotently and update the first-seen dates incrementally."""
        # Validate both schemas before writing either table.
        feed_df = FEED_ACTIONS.conform(delivery.feed_rows)
        messages_df = MESSAGE_ACTIONS.conform(delivery.message_rows)
        # If events are stored unchanged, their max timestamps can be computed without rereading them.
        is_unchanged = "loaded_at" in feed_df.columns and not self.erasures.exists()
        time_columns = list(feed_time_columns(feed_df).values()) if is_unchanged else []
        max_timestamps = self.feed.add(feed_df, delivery.name, time_columns)
        self.messages.add(messages_df, delivery.name)
        if delivery.name not in self.first_seen.loads():
            self.first_seen.merge(
                self.feed.events(delivery.name), delivery.name, max_timestamps
            )

    def require_first_seen(self) -> None:
        if missing_deliveries := sorted(
            set(self.feed.deliveries()) - set(self.first_seen.loads())
        ):
            raise ValueError(
                f"the first-seen table is behind: it lacks {', '.join(missing_deliveries)}"
            )

    def horizon(self) -> date:
        """Return the earliest date for which raw events are guaranteed to be retained."""
        days = files.list_dir(self.spark, self._horizons)
        return max(map(date.fromisoformat, days), default=date.min)

    def advance_horizon(self, day: date) -> None:
        files.mark(self.spark, f"{self._horizons}/{day}")
