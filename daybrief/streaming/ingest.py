"""Streaming ingestion of the feed's JSON export."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.ingest.loading import LineLoader, summarize_hourly_ingestion
from daybrief.ingest.parsing import FEED_JSON
from daybrief.sources.schemas import FEED_LINES
from daybrief.streaming.live_job import StreamingJob


class FeedIngestJob(StreamingJob):
    """Appends valid lines to the event table and quarantines invalid ones, each exactly once."""

    inputs = (FEED_LINES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.loader = LineLoader(spark, folder, FEED_JSON)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return FEED_LINES.conform(lines_df)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.loader.load(batch)

    def result(self) -> DataFrame:
        return summarize_hourly_ingestion(self.loader.ledger())
