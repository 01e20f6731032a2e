"""Named queries that load a data directory into a persistent store, run maintenance and read it.

The store is written to ``output_dir``, or to a new scratch directory if none is given.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from daybrief.defaults import PINNED_REPORT_DATE, WINDOW_DAYS
from daybrief.functions.dates import (
    start_of_day,
    report_due_time,
    timestamp_ntz_literal,
)
from daybrief.sources.events import read_table
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from daybrief.storage.scratch import new_scratch_path
from daybrief.upkeep.erasure import (
    erase_users,
    count_stored_rows_and_users,
    find_lapsed_users,
)
from daybrief.upkeep.expiry import build_daily_history, expire_events
from daybrief.upkeep.store import Delivery, PersistentStore

_WEEK = timedelta(7)


def event_expiry_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    output_dir: str | None = None,
    raw_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Ingest two deliveries a week apart, expire old events after each, and return daily metrics."""
    store = PersistentStore(
        spark, output_dir or new_scratch_path(spark, "expiring-store")
    )
    is_early = col("loaded_at") <= timestamp_ntz_literal(report_due_time(as_of - _WEEK))
    early, late = _split_into_two_deliveries(spark, data_dir, is_early)
    # Repeat the last run to simulate a scheduler retry.
    for delivery, run_date in ((early, as_of - _WEEK), (late, as_of), (late, as_of)):
        store.receive(delivery)
        expire_events(store, run_date, raw_days)
    return build_daily_history(store)


def user_erasure_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PINNED_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase users who had lapsed a week ago, ingest later data, and count remaining rows and users."""
    store = PersistentStore(
        spark, output_dir or new_scratch_path(spark, "erased-store")
    )
    cutoff = start_of_day(as_of - _WEEK)
    early, late = _split_into_two_deliveries(
        spark, data_dir, col("loaded_at") < timestamp_ntz_literal(cutoff)
    )
    store.receive(early)
    erase_users(store, find_lapsed_users(store, since=cutoff.date() - _WEEK), cutoff)
    store.receive(late)
    return count_stored_rows_and_users(store)


def _split_into_two_deliveries(
    spark: SparkSession, data_dir: str, is_early: Column
) -> list[Delivery]:
    tables = [
        read_table(spark, data_dir, schema)
        for schema in (FEED_ACTIONS, MESSAGE_ACTIONS)
    ]
    predicates = {"early": is_early, "late": ~is_early}
    return [
        Delivery(name, *(df.filter(predicate) for df in tables))
        for name, predicate in predicates.items()
    ]
