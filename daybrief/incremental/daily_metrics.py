"""A persistent table of daily feed metrics, updated incrementally by each report run."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, struct, trunc

from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.dates import window_dates
from daybrief.operators.daily import aggregate_engagement
from daybrief.plans.runs import FEED_REPORT, succeeded, visible_to_run
from daybrief.storage.scratch import ScratchDir
from daybrief.storage.tables import DatePartitionedTable, collect_distinct_dates

_METRICS = ("dau", "views", "likes", "ctr")
_TABLE_SCHEMA = (
    "date date, run_id bigint, started_at timestamp_ntz, "
    "dau bigint, views bigint, likes bigint, ctr double, month date"
)


class DailyMetricsTable:
    """One row per day, as of the latest run that covered that day; partitioned by month."""

    def __init__(self, spark: SparkSession, path: str, days: int = WINDOW_DAYS):
        self._table = DatePartitionedTable(
            spark, path, _TABLE_SCHEMA, day_column="month"
        )
        self._days = days

    def read(self) -> DataFrame:
        return self._table.read().select("date", "run_id", *_METRICS)

    def merge(self, feed: DataFrame, runs: DataFrame) -> None:
        """Upsert the metrics of the successful feed report runs in ``runs``.

        A later run sees every event an earlier one did, so each day is computed only once, for
        the latest run that covers it. Reapplying a run, or applying an older one, is a no-op.
        """
        latest_runs = _get_latest_per_day(
            runs.filter(succeeded() & (col("report") == FEED_REPORT)).select(
                explode(window_dates("as_of", self._days)).alias("date"),
                "started_at",
                "run_id",
            )
        )
        days = collect_distinct_dates(latest_runs)
        if not days:
            return
        events_in_range = feed.filter(col("date").between(days[0], days[-1]))
        # Safe to broadcast: there is only one row per calendar day.
        visible_events = events_in_range.join(broadcast(latest_runs), "date").filter(
            visible_to_run()
        )
        updates = aggregate_engagement(
            visible_events, by=["date", "started_at", "run_id"]
        )

        def build_partitions(_staging: ScratchDir) -> DataFrame:
            existing = self._table.read({day.replace(day=1) for day in days}).drop(
                "month"
            )
            merged = _get_latest_per_day(existing.unionByName(updates), *_METRICS)
            return merged.withColumn("month", trunc("date", "month"))

        self._table.rewrite_once(uuid4().hex, build_partitions)


def _get_latest_per_day(df: DataFrame, *value_columns: str) -> DataFrame:
    latest = F.max(struct("started_at", "run_id", *value_columns)).alias("latest")
    return df.groupBy("date").agg(latest).select("date", "latest.*")
