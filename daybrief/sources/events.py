"""Read raw tables and normalize them into events.

An *event* is a row with a non-null user and time, plus its ``date``. Rows missing either cannot
be attributed to a user-day and are excluded from every metric. Duplicate rows are kept.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from daybrief.functions.dates import event_date, timestamp_ntz_literal
from daybrief.functions.labels import LIKE, VIEW, matches_label
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, TableSchema
from daybrief.storage import ownership

# The kinds of event table that the library partitions by the date of ``time``.
DELIVERED_EVENTS = "delivered-events"
LOADED_EVENTS = "loaded-events"
DISTINCT_EVENTS = "distinct-events"

_EVENT_LOG_SCHEMA = TableSchema(
    "event log", {"user_id": "bigint", "time": "timestamp_ntz", "action": "string"}
)


def get_table_path(data_dir: str, schema: TableSchema) -> str:
    """Return a table's path in ``data_dir``: a single Parquet file or a folder of them."""
    return f"{data_dir}/{schema.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read all rows of a table, requiring every declared column, including optional ones."""
    path = get_table_path(data_dir, schema)
    df = schema.conform(spark.read.parquet(path), need=schema.optional)
    # The only non-event rows in a store are the audit rows of its rewritten partitions.
    is_store = ownership.get_claimed_kind(spark, path) == DELIVERED_EVENTS
    return df.filter(has_user_and_time()) if is_store else df


def read_feed(
    spark: SparkSession, data_dir: str, need: Collection[str] = ()
) -> DataFrame:
    return _read_events(spark, data_dir, FEED_ACTIONS, need)


def read_messages(
    spark: SparkSession, data_dir: str, need: Collection[str] = ()
) -> DataFrame:
    return _read_events(spark, data_dir, MESSAGE_ACTIONS, need)


def read_feed_and_messages(
    spark: SparkSession, data_dir: str, need: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read the feed events and message events from ``data_dir``."""
    return read_feed(spark, data_dir, need), read_messages(spark, data_dir, need)


def normalize_feed_events(
    df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    need: Collection[str] = (),
) -> DataFrame:
    """Normalize a batch or streaming DataFrame into feed events; see ``TableSchema.conform``.

    ``date`` is derived from ``time``. If the input is already partitioned by that same date, map
    ``"date"`` to the partition column in ``column_mapping`` to enable partition pruning.
    """
    return _normalize_events(df, FEED_ACTIONS, column_mapping, need)


def normalize_message_events(
    df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    need: Collection[str] = (),
) -> DataFrame:
    """Like ``normalize_feed_events``, but for message events; ``user_id`` is the sender."""
    return _normalize_events(df, MESSAGE_ACTIONS, column_mapping, need)


def normalize_event_log(
    event_log: DataFrame,
    column_mapping: Mapping[str, str],
    view_label: str = VIEW,
    like_label: str = LIKE,
) -> DataFrame:
    """Normalize another product's event log so that engagement metrics can be computed from it.

    ``column_mapping`` maps ``user_id``, ``time`` and ``action`` to the log's column names where
    they differ.
    """
    action = when(matches_label("action", view_label), VIEW).when(
        matches_label("action", like_label), LIKE
    )
    return (
        _EVENT_LOG_SCHEMA.conform(event_log, column_mapping)
        .filter(has_user_and_time())
        .withColumns({"action": action, "date": event_date()})
    )


def has_user_and_time() -> Column:
    return col("user_id").isNotNull() & col("time").isNotNull()


def filter_loaded_by(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the rows loaded at or before ``cutoff``."""
    return df.filter(col("loaded_at") <= timestamp_ntz_literal(cutoff))


def split_by_load_time(
    df: DataFrame, cutoff: datetime, column: str = "loaded_at"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows loaded strictly before ``cutoff`` and rows loaded at or after it."""
    is_before_cutoff = col(column) < timestamp_ntz_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _read_events(
    spark: SparkSession, data_dir: str, schema: TableSchema, need: Collection[str]
) -> DataFrame:
    """Read events, trusting an existing ``date`` column only if this library partitioned by it."""
    path = get_table_path(data_dir, schema)
    is_date_partitioned = ownership.get_claimed_kind(spark, path) in (
        DELIVERED_EVENTS,
        LOADED_EVENTS,
        DISTINCT_EVENTS,
    )
    return _normalize_events(
        spark.read.parquet(path),
        schema,
        {"date": "date"} if is_date_partitioned else None,
        need,
    )


def _normalize_events(
    df: DataFrame,
    schema: TableSchema,
    column_mapping: Mapping[str, str] | None,
    need: Collection[str],
) -> DataFrame:
    if column_mapping and "date" in column_mapping:
        schema_with_date = replace(schema, types={**schema.types, "date": "date"})
        return schema_with_date.conform(df, column_mapping, need).filter(
            has_user_and_time()
        )
    events = schema.conform(df, column_mapping, need).filter(has_user_and_time())
    return events.withColumn("date", event_date())
