"""Shared base for streaming jobs: file sources, checkpointing and recovery."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybrief.session import temporary_settings
from daybrief.sources.events import get_table_path
from daybrief.sources.schemas import TableSchema


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: TableSchema,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a table's directory, at most ``max_files`` per batch."""
    # By default Spark skips files a week older than the newest, which could drop part of a backlog.
    reader = spark.readStream.schema(schema.ddl).option("maxFileAge", "3650d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(get_table_path(input_dir, schema))


class CheckpointedStream(ABC):
    """A streaming query that stores its tables and checkpoint under ``folder``.

    Events can arrive weeks late and device clocks can run ahead, so no query sets a watermark,
    which would silently drop rows. Per-user state is therefore never evicted, and is kept in tables
    or RocksDB, both backed by shared storage, rather than in executor memory.

    On restart, Spark replays the unfinished batch with the same ID, so ``apply`` must be
    idempotent, even after a partial run. The tables track those IDs, so reprocessing from the
    beginning requires a new ``folder``, not just a new checkpoint.
    """

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Define the streaming transformation of the sources.

        Select only what ``apply`` needs: Spark cannot prune columns across ``foreachBatch``.
        """

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Update the stored tables with one micro-batch of ``prepare``'s output."""

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query, triggering every ``interval`` or, by default, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.apply(batch, f"batch-{batch_id}")
            )
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, self.settings):
            return [writer.start()]


class StreamingJob(CheckpointedStream):
    """A streaming job that incrementally maintains a result from raw ``inputs``."""

    inputs: ClassVar[tuple[TableSchema, ...]]

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def settle(self) -> None:
        """Run deferred work, such as compaction, to speed up reads without changing the result."""

    def follow(
        self, input_dir: str, interval: str | None = None, max_files: int | None = None
    ) -> None:
        """Process new files in ``input_dir`` and block until all queries terminate."""
        streams = (
            read_stream(self.spark, input_dir, schema, max_files)
            for schema in self.inputs
        )
        active_queries = self.start(*streams, interval=interval)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in active_queries:
                query.stop()
