"""Date-partitioned Parquet tables with idempotent writes."""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit
from pyspark.sql.types import StructType

from daybrief.session import temporary_settings
from daybrief.storage import files
from daybrief.storage.scratch import ScratchDir

# Tombstone column that marks a row for deletion in changes passed to a ``DatePartitionedTable``.
REMOVED = "removed"

# Per-file overhead dominates small writes, so stop AQE from coalescing them into a single task.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


def validate_name(name: str, kind: str) -> str:
    """Validate a name used as a path component, to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"a {kind} name takes letters, digits, '_', '.' and '-', got {name!r}"
        )
    return name


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``."""
    _write_partitions(df, path, partition_by, "overwrite")


def _write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    """Rebalance and write ``df``: one file per small partition, many tasks per large one."""
    writer = (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).mode(mode)
    )
    with temporary_settings(df.sparkSession, _PARALLEL_WRITE_CONF):
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(lit(False))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table in ``schema`` column order, or return an empty DataFrame if it is missing."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[date]:
    """Collect the sorted distinct dates. The list grows with the date range, not the row count."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def null_safe_join_condition(
    left: str, right: str, join_keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on ``join_keys`` for two aliased DataFrames."""
    return [
        col(f"{left}.{name}").eqNullSafe(col(f"{right}.{name}")) for name in join_keys
    ]


class DatePartitionedTable:
    """A table with one partition per day. Supports only one writer at a time.

    A small table can use the first day of each week or month as its ``day_column``.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, day_column: str = "date"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(ddl)
        self.day_column = day_column

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing files in other partitions."""
        if days is None:
            return read_or_empty(self.spark, self.path, self.schema)
        partition_paths = [
            path for path in map(self._folder, days) if files.exists(self.spark, path)
        ]
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def size(self, days: Iterable[date]) -> int:
        """Return the total size in bytes of the partitions for ``days``."""
        return sum(files.size(self.spark, self._folder(day)) for day in days)

    def loads(self) -> list[str]:
        """Return the IDs of the fully applied loads."""
        return files.list_dir(self.spark, f"{self.path}/_applied")

    def append(self, df: DataFrame) -> None:
        _write_partitions(
            df.select(*self.schema.names), self.path, [self.day_column], "append"
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``."""
        overwrite_partitions(df.select(*self.schema.names), self.path, self.day_column)

    def rewrite_once(
        self, load_id: str, build_rows: Callable[[ScratchDir], DataFrame]
    ) -> None:
        """Overwrite partitions with rows derived from the table itself, once per ``load_id``.

        Spark commits partitions one at a time, so a failed job can leave a mix of old and new
        partitions, and calling ``build_rows`` again would double-count the load. The rows are
        therefore fully staged first, and the next call completes an interrupted commit from the
        staged copy. Rows flagged ``removed`` are not stored; a partition with only such rows is
        truncated.
        """
        validate_name(load_id, "load")
        self._finish_interrupted_loads()
        if self._is_applied(load_id):
            return
        with ScratchDir(self.spark, load_id, parent=f"{self.path}/_staged") as scratch:
            staged_df = scratch.keep(build_rows(scratch), "contents")
            files.mark(self.spark, f"{scratch.folder}/ready")
            self._swap_in(load_id, staged_df)

    def upsert_once(
        self,
        load_id: str,
        keys: Sequence[str],
        build_changes: Callable[[ScratchDir], DataFrame],
    ) -> None:
        """Upsert or delete rows by ``keys``, rewriting only the partitions that have changes.

        To move a row to another partition, include it twice: the old version flagged ``removed``,
        and the new version.
        """

        def merge_changes(scratch: ScratchDir) -> DataFrame:
            changes_df = scratch.keep(build_changes(scratch)).alias("changed")
            stored_df = self.read(
                collect_distinct_dates(changes_df, self.day_column)
            ).alias("stored")
            unchanged_df = stored_df.join(
                changes_df,
                null_safe_join_condition("stored", "changed", keys),
                "left_anti",
            )
            return unchanged_df.unionByName(changes_df, allowMissingColumns=True)

        self.rewrite_once(load_id, merge_changes)

    def _swap_in(self, load_id: str, staged_df: DataFrame) -> None:
        if REMOVED in staged_df.columns:
            is_removed = col(REMOVED).eqNullSafe(True)
            days_df = staged_df.groupBy(self.day_column).agg(
                every(is_removed).alias("emptied")
            )
            empty_df = create_empty_df(self.spark, self.schema).drop(self.day_column)
            for day in collect_distinct_dates(
                days_df.filter("emptied"), self.day_column
            ):
                empty_df.write.mode("overwrite").parquet(self._folder(day))
            staged_df = staged_df.filter(~is_removed)
        self.replace_days(staged_df)
        files.mark(self.spark, f"{self.path}/_applied/{load_id}")

    def _finish_interrupted_loads(self) -> None:
        for name in files.list_dir(self.spark, f"{self.path}/_staged"):
            load_id = name.rpartition("-")[0]
            staging_dir = f"{self.path}/_staged/{name}"
            if not self._is_applied(load_id) and files.exists(
                self.spark, f"{staging_dir}/ready"
            ):
                self._swap_in(
                    load_id, self.spark.read.parquet(f"{staging_dir}/contents")
                )

    def _is_applied(self, load_id: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_applied/{load_id}")

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day}"
