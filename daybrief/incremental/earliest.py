"""Tables that track the first occurrence of each key, accounting for late-arriving events."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from daybrief.functions.dates import event_date
from daybrief.functions.rows import explode_records, record, union_all
from daybrief.operators.acquisition import USER_SOURCE_KEY, first_seen
from daybrief.storage import files
from daybrief.storage.scratch import ScratchDir
from daybrief.storage.tables import (
    REMOVED,
    DatePartitionedTable,
    validate_name,
    collect_distinct_dates,
    null_safe_join_condition,
)


class EarliestValueTable:
    """One row per ``key`` with the earliest value of ``column``, partitioned by that value's date.

    A load rewrites only the partitions that gain or lose a row, which are usually the newest.
    ``inserted_by`` and ``updated_by`` identify the loads that created and last updated a row.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, key: Sequence[str], column: str
    ):
        self._key = list(key)
        self._column = column
        metadata_ddl = "inserted_by string, updated_by string, date date"
        self._table = DatePartitionedTable(spark, path, f"{ddl}, {metadata_ddl}")

    def read(self) -> DataFrame:
        return self._table.read()

    def loads(self) -> list[str]:
        return self._table.loads()

    def merge(self, candidates: DataFrame, load_id: str) -> None:
        """Upsert ``candidates``, which must be unique by key. A repeated ``load_id`` is skipped."""
        self._table.upsert_once(
            load_id, self._key, partial(self._changes, load_id, candidates)
        )

    def restate(self, scope: DataFrame, corrections: DataFrame, load_id: str) -> None:
        """Replace the rows matching ``scope`` with ``corrections``, even if those are later."""
        columns = [*self._key, self._column]

        def build_partitions(_staging: ScratchDir) -> DataFrame:
            existing = (
                self.read().join(scope, scope.columns, "left_semi").select(*columns)
            )
            outdated = existing.subtract(corrections).withColumn(
                "date", event_date(self._column)
            )
            added = corrections.subtract(existing).withColumn(
                "date", event_date(self._column)
            )
            affected_partitions = self._table.read(
                collect_distinct_dates(outdated.union(added))
            ).alias("old")
            retained = affected_partitions.join(
                outdated.alias("out"),
                null_safe_join_condition("old", "out", columns),
                "left_anti",
            )
            inserts = added.withColumns(
                dict.fromkeys(("inserted_by", "updated_by"), lit(load_id))
            )
            # Stage only the dates of outdated rows, so a failure leaves no copy of their data.
            return union_all(
                retained, inserts, outdated.select("date", lit(True).alias(REMOVED))
            )

        self._table.rewrite_once(load_id, build_partitions)

    def _changes(
        self, load_id: str, candidates: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        # Materializing gives Spark size statistics, so a small load is broadcast and filters the
        # stored table during the scan instead of forcing it to shuffle.
        new = scratch.keep(candidates).alias("new")
        join_condition = null_safe_join_condition("new", "old", self._key)
        old = self.read().alias("old").join(new, join_condition, "left_semi")

        new_value = col(f"new.{self._column}")
        old_value = col(f"old.{self._column}")
        versions = explode_records(
            record(**{self._column: new_value, REMOVED: False}),
            record(**{self._column: old_value, REMOVED: True}),
        )
        return (
            new.join(old, join_condition, "left")
            .filter(old_value.isNull() | (new_value < old_value))
            .select(
                *(f"new.{name}" for name in self._key),
                versions,
                coalesce("old.inserted_by", lit(load_id)).alias("inserted_by"),
                lit(load_id).alias("updated_by"),
            )
            .filter(col(self._column).isNotNull())
            .withColumn("date", event_date(self._column))
        )


class FirstSeenTable:
    """Each user's first feed date per source, for counting new users without scanning history."""

    def __init__(self, spark: SparkSession, path: str):
        ddl = "user_id bigint, source string, start_date date"
        self._table = EarliestValueTable(
            spark, path, ddl, USER_SOURCE_KEY, "start_date"
        )
        self._spark = spark
        self._path = path

    def merge(
        self,
        feed: DataFrame,
        load_id: str | None = None,
        max_times: Sequence[str | None] = (),
    ) -> None:
        """Merge the feed events of one load. Previously merged events have no effect.

        Pass ``max_times``, the maximum of each of the ``feed_time_columns``, to save a scan.
        """
        load_id = validate_name(load_id or uuid4().hex, "load")
        if load_id not in self.loads():
            # Write the watermark markers first, so that every completed load has them. They are
            # ignored until the load completes.
            for time_name, watermark in _reach(feed, max_times).items():
                files.mark(
                    self._spark,
                    f"{self._path}/_reach/{time_name}/{watermark}+{load_id}",
                )
        self._table.merge(first_seen(feed), load_id)

    def recount(self, users: DataFrame, feed: DataFrame) -> None:
        """Recompute the first-seen dates of ``users`` from their full feed history."""
        users = users.select("user_id")
        with ScratchDir(self._spark, "first-seen") as scratch:
            corrections = scratch.keep(
                first_seen(feed).join(users, "user_id", "left_semi")
            )
            self._table.restate(users, corrections, f"recount-{uuid4().hex}")

    def loads(self) -> list[str]:
        return self._table.loads()

    def require_current(self, feed: DataFrame) -> None:
        """Raise if the table has no completed loads or its watermarks are behind ``feed``."""
        completed_loads = set(self.loads())
        if not completed_loads:
            raise ValueError(f"there is no first-seen table in {self._path}")
        for time_name, required_watermark in _reach(feed).items():
            markers = files.list_dir(self._spark, f"{self._path}/_reach/{time_name}")
            watermarks = [
                marker.split("+")[0]
                for marker in markers
                if marker.split("+")[1] in completed_loads
            ]
            if max(watermarks, default="") < required_watermark:
                raise ValueError(
                    f"the first-seen table is behind the {time_name} of {required_watermark}"
                )

    def start_dates(self) -> DataFrame:
        """Return the same rows as ``first_seen`` over all loads; date filters prune partitions."""
        return self._table.read().select(
            *USER_SOURCE_KEY, col("date").alias("start_date")
        )

    def changes_by(self, load_id: str) -> DataFrame:
        """Label each (user, source) pair as inserted, moved earlier or kept by ``load_id``."""
        change_type = (
            when(col("inserted_by") == load_id, "inserted")
            .when(col("updated_by") == load_id, "moved")
            .otherwise("kept")
        )
        return self._table.read().select(
            *USER_SOURCE_KEY, "start_date", change_type.alias("change")
        )


def feed_time_columns(feed: DataFrame) -> dict[str, Column]:
    """Return the event time and arrival time expressions.

    A device's clock can run ahead, so event time is capped at arrival time.
    """
    arrival_column = "loaded_at" if "loaded_at" in feed.columns else "time"
    return {"events": least("time", arrival_column), "arrivals": col(arrival_column)}


def _reach(feed: DataFrame, max_times: Sequence[str | None] = ()) -> dict[str, str]:
    """Return the event and arrival high watermarks as sortable, filename-safe strings."""
    time_columns = feed_time_columns(feed)
    if not max_times:
        max_times = feed.agg(
            *(F.max(column).cast("string") for column in time_columns.values())
        ).first()
    watermarks = (
        (timestamp or "").replace(" ", "T").replace(":", "") for timestamp in max_times
    )
    return dict(zip(time_columns, watermarks, strict=True))
