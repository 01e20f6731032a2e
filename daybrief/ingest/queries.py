"""Named queries that load, store and audit the events in a data directory.

Queries that write tables use ``output_dir``, or a new scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from daybrief.functions.labels import FEED, MESSENGER
from daybrief.functions.rows import union_with_label
from daybrief.ingest.audit import audit_events
from daybrief.ingest.conform import EventStore
from daybrief.ingest.duplicates import deduplicate_events, compute_duplicate_impact
from daybrief.ingest.loading import LineLoader
from daybrief.ingest.parsing import FEED_JSON, MESSAGE_TSV, LineFormat
from daybrief.operators.sizing import tasks_sized_for
from daybrief.sources.events import (
    DISTINCT_EVENTS,
    read_feed,
    read_table,
    get_table_path,
)
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from daybrief.storage import files
from daybrief.storage.ownership import claim_folder
from daybrief.storage.scratch import new_scratch_path
from daybrief.storage.tables import DatePartitionedTable


def load_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed's JSON export and return each line's status and parsed fields."""
    return _load_export(spark, data_dir, output_dir, FEED_JSON)


def load_message_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the messenger's TSV export and return each line's status and parsed fields."""
    return _load_export(spark, data_dir, output_dir, MESSAGE_TSV)


def conform_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Add both event tables to a date-partitioned store and summarize its contents by date."""
    output_dir = _resolve_output_dir(spark, data_dir, output_dir, "events")
    schemas = {FEED: FEED_ACTIONS, MESSENGER: MESSAGE_ACTIONS}
    # Validate both tables before writing either.
    tables = {
        service: read_table(spark, data_dir, schema)
        for service, schema in schemas.items()
    }
    stores = {
        service: EventStore(spark, output_dir, schema)
        for service, schema in schemas.items()
    }
    for service, store in stores.items():
        store.add(tables[service], delivery)
    return union_with_label(
        "service", {service: store.inventory() for service, store in stores.items()}
    )


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's incomplete, mislabelled, duplicate, future-dated and late rows."""
    return audit_events(
        read_table(spark, data_dir, FEED_ACTIONS),
        read_table(spark, data_dir, MESSAGE_ACTIONS),
    )


def duplicate_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated feed and compare daily metrics before and after deduplication."""
    path = get_table_path(
        _resolve_output_dir(spark, data_dir, output_dir, "distinct-events"),
        FEED_ACTIONS,
    )
    claim_folder(spark, path, DISTINCT_EVENTS)
    table = DatePartitionedTable(
        spark, path, f"{FEED_ACTIONS.ddl}, copies bigint, date date"
    )
    feed = read_feed(spark, data_dir, need=["loaded_at"])
    with tasks_sized_for(feed):
        table.replace_days(deduplicate_events(feed))
    return compute_duplicate_impact(table.read())


def _resolve_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None, label: str
) -> str:
    """Return an output directory other than ``data_dir``, as outputs reuse input table names."""
    if output_dir and files.is_same_path(spark, output_dir, data_dir):
        raise ValueError(
            "the output folder must differ from the input, which it would replace"
        )
    return output_dir or new_scratch_path(spark, label)


def _load_export(
    spark: SparkSession, data_dir: str, output_dir: str | None, export: LineFormat
) -> DataFrame:
    loader = LineLoader(
        spark, output_dir or new_scratch_path(spark, "loaded-lines"), export
    )
    loader.load(read_table(spark, data_dir, export.lines))
    return loader.ledger().drop("loaded_at")
