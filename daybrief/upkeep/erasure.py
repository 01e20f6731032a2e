"""Erase user data from every table in the persistent store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from daybrief.functions.dates import event_date
from daybrief.functions.labels import FEED, MESSENGER
from daybrief.functions.rows import union_all, union_with_label
from daybrief.operators.daily import sum_columns
from daybrief.storage import files
from daybrief.storage.parts import PartitionedTable
from daybrief.storage.scratch import ScratchDir
from daybrief.upkeep.store import PersistentStore


def erase_users(store: PersistentStore, users: DataFrame, cutoff: datetime) -> None:
    """Erase activity before ``cutoff``, or with a null timestamp, for each ``user_id`` in ``users``.

    Their rows are deleted from the event, quarantine and summary tables, the recipient is nulled
    out on messages sent to them, and their first-seen dates are recomputed from the remaining data.
    If the cutoff falls within a summarised day, their rows for that whole day are deleted. Only
    partitions containing an affected row are rewritten.

    The ids are registered first, so later deliveries are scrubbed too. Each call applies the whole
    registry, which completes any interrupted erasure, and raises if any affected rows remain.
    """
    registry = store.erasures
    registry.add(users, cutoff)
    for table in _get_user_data_tables(store):
        with ScratchDir(store.spark, "erasure") as scratch:
            df = table.read()
            hot_keys = registry.hot_users(df)
            partition_counts = scratch.keep(
                table.count_by_part(registry.covered(df, hot_keys))
            )
            if partition_counts.isEmpty():
                continue
            table.rewrite(
                partition_counts,
                remaining=registry.scrub(table.read_parts(partition_counts), hot_keys),
            )
            _verify_erased(
                registry.covered(table.read_parts(partition_counts), hot_keys),
                table.path,
            )

    remaining_activity = union_all(store.feed.events(), store.readers.read())
    # Earlier dates were just verified to contain no rows for these users.
    recent_activity = remaining_activity.filter(
        col("date") >= registry.first_cutoff_day()
    )
    store.first_seen.recount(registry.read(), recent_activity)
    start_dates = store.first_seen.start_dates().join(registry.read(), "user_id")
    _verify_erased(
        start_dates.filter(col("start_date") < event_date("cutoff")),
        "the first-seen days",
    )


def find_lapsed_users(store: PersistentStore, since: date) -> DataFrame:
    """Return users who have stored events in either service, but none on or after ``since``."""
    tables = (store.feed.table, store.messages.table, store.readers, store.senders)
    user_dates = union_all(
        *(table.read().select("user_id", "date") for table in tables)
    )
    last_active_dates = user_dates.groupBy("user_id").agg(
        F.max("date").alias("last_day")
    )
    return last_active_dates.filter(col("last_day") < since).select("user_id")


def count_stored_rows_and_users(store: PersistentStore) -> DataFrame:
    """Count raw rows and distinct users per service and day, including quarantined rows."""
    services = {FEED: store.feed, MESSENGER: store.messages}
    dfs_by_service = {
        name: union_all(service.events(), service.quarantined())
        for name, service in services.items()
    }
    is_missing_receiver = (col("service") == MESSENGER) & col("receiver_id").isNull()
    first_day = F.min("date").over(Window.partitionBy("service", "user_id"))
    is_first_day = col("user_id").isNotNull() & (col("date") == first_day)
    return (
        union_with_label("service", dfs_by_service)
        .groupBy("service", "date", "user_id")
        .agg(
            count("*").alias("events"),
            count_if(is_missing_receiver).alias("no_receiver"),
        )
        .withColumn("is_first", is_first_day)
        .groupBy("service", "date")
        .agg(
            *sum_columns("events"),
            count("user_id").alias("users"),
            *sum_columns("no_receiver"),
            count_if("is_first").alias("new_users"),
        )
    )


def _get_user_data_tables(store: PersistentStore) -> list[PartitionedTable]:
    services = (store.feed, store.messages)
    raw_tables = [
        table for service in services for table in (service.table, service.quarantine)
    ]
    tables = [*raw_tables, store.readers, store.senders]
    return [table for table in tables if files.exists(store.spark, table.path)]


def _verify_erased(residual_df: DataFrame, location: str) -> None:
    if not residual_df.isEmpty():
        raise RuntimeError(
            f"rows of erased users remain in {location}; run the erasure again"
        )
