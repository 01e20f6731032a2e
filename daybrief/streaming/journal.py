"""Streaming jobs that track when each key was first seen across all history.

Each job chains two streaming aggregations. Both keep their state in Spark's RocksDB state store,
which looks up only the keys in the current batch. The first tracks each key's earliest time and
appends new or updated values to a changelog, the *journal*. The second reads the journal, so it
processes every change and skips events that changed nothing.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery

from daybrief.sources.events import get_table_path
from daybrief.sources.schemas import TableSchema
from daybrief.storage import files
from daybrief.storage.ownership import claim_folder
from daybrief.streaming.live_job import StreamingJob, CheckpointedStream, read_stream

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The state row count is only used in progress metrics and costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def batch_stamp_expr() -> Column:
    """Return the micro-batch timestamp, which is the same for all rows and stable on replay."""
    return unix_millis(current_timestamp())


class JournalJob(StreamingJob):
    """Base job whose ``prepare`` and ``apply`` consume the journal built from ``sightings``.

    The journal can contain duplicate changes after a crash, so subclasses must tolerate them.
    """

    key: ClassVar[Sequence[str]]
    journal: ClassVar[TableSchema]
    output_mode = "update"
    settings = _ROCKSDB_STATE_STORE_CONF

    @property
    def journal_path(self) -> str:
        return get_table_path(self.folder, self.journal)

    @abstractmethod
    def sightings(self, *streams: DataFrame) -> DataFrame:
        """Project the raw ``inputs`` to the ``key`` columns plus one date or timestamp column."""

    def record(self, changes_df: DataFrame, load_id: str) -> None:
        """Append ``changes_df`` to the journal in a single pass. ``is_new`` flags new keys."""
        changes_df.select(*self.journal.types).write.mode("append").parquet(
            self.journal_path
        )

    def start_recording(
        self, events_df: DataFrame, interval: str | None
    ) -> list[StreamingQuery]:
        """Start the queries that write the journal."""
        writer = EarliestEventWriter(
            self.spark, f"{self.folder}/earliest", self.record, self.key
        )
        return writer.start(events_df, interval=interval)

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        claim_folder(self.spark, self.journal_path, "journal")
        writer_queries = self.start_recording(self.sightings(*streams), interval)
        changes_df = read_stream(self.spark, self.folder, self.journal)
        return [*writer_queries, *super().start(changes_df, interval=interval)]


class JournalWriter(CheckpointedStream):
    """Passes each batch to ``write_batch``, whose output is read by a downstream query."""

    def __init__(self, spark: SparkSession, folder: str, write_batch: Callable):
        super().__init__(spark, folder)
        self._record = write_batch

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query. Without an ``interval``, block so downstream queries see all output."""
        (query,) = super().start(*streams, interval=interval)
        if not interval:
            query.awaitTermination()
        return [query]

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return events_df

    def apply(self, batch: DataFrame, load_id: str) -> None:
        marker_path = f"{self.folder}/recorded/{load_id}"
        if files.exists(self.spark, marker_path):
            # Consuming the batch commits the state store, so replayed batches must be read too.
            batch.write.format("noop").mode("append").save()
        else:
            self._record(batch, load_id)
            files.mark(self.spark, marker_path)


class EarliestEventWriter(JournalWriter):
    """Writes only the events that are the earliest seen so far for their ``key``."""

    output_mode = "update"
    settings = _ROCKSDB_STATE_STORE_CONF

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        write_batch: Callable,
        key: Sequence[str],
    ):
        super().__init__(spark, folder, write_batch)
        self._key = key

    def prepare(self, events_df: DataFrame) -> DataFrame:
        (time_column,) = events_df.drop(*self._key).columns
        earliest = F.min(struct(time_column, "batch")).alias("earliest")
        is_new = (F.min("batch") == F.max("batch")).alias("is_new")
        return (
            events_df.withColumn("batch", batch_stamp_expr())
            .groupBy(*self._key)
            .agg(earliest, is_new)
            .filter(col("earliest.batch") == batch_stamp_expr())
            .select(*self._key, f"earliest.{time_column}", "is_new")
        )
