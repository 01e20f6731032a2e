from contextlib import contextmanager
from datetime import date, datetime

import pytest

from daybrief.plans import queries
from daybrief.sources.events import normalize_message_events, read_feed
from daybrief.sources.schemas import SchemaError, TableSchema
from tests.support import make_feed_row, collect_tuples, write_data_dir

VISITS_SCHEMA = TableSchema("visits", {"user_id": "bigint", "seen_at": "timestamp_ntz"})


def test_schema_error_reports_all_violations(spark):
    df = spark.sql("SELECT 'u1' AS user_id, TIMESTAMP_NTZ '2024-01-01' AS time")
    with pytest.raises(SchemaError) as exc_info:
        normalize_message_events(df)
    assert str(exc_info.value) == (
        "message_actions: column 'user_id' is string, expected bigint; column 'os' is missing"
    )


def test_optional_columns_are_required_only_when_requested(spark):
    df = spark.sql(
        "SELECT 1L AS user_id, TIMESTAMP_NTZ '2024-01-01' AS time, 'iOS' AS os"
    )
    assert normalize_message_events(df).columns == ["user_id", "time", "os", "date"]
    with pytest.raises(SchemaError, match="'receiver_id' is missing"):
        normalize_message_events(df, need=["receiver_id"])


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_maps_column_names_widens_ids_and_converts_timestamps_to_utc(
    spark, settings, zone
):
    settings({"spark.sql.session.timeZone": zone})
    raw_df = spark.sql(
        "SELECT 7 `sender.id`, TIMESTAMP '2024-03-10 02:30:00Z' sent, 'iOS' OS"
    )
    events_df = normalize_message_events(
        raw_df, {"user_id": "sender.id", "time": "sent"}
    )
    assert dict(events_df.dtypes)["user_id"] == "bigint"
    assert collect_tuples(events_df) == [
        (7, datetime(2024, 3, 10, 2, 30), "iOS", date(2024, 3, 10))
    ]


def test_drops_rows_with_null_user_or_time_and_keeps_duplicates(spark, tmp_path):
    valid_row = make_feed_row(1, "2024-01-01 10:00")
    rows = [
        valid_row,
        valid_row,
        make_feed_row(None, "2024-01-01 10:00"),
        make_feed_row(2, None),
    ]
    assert read_feed(spark, write_data_dir(tmp_path, feed_actions=rows)).count() == 2


def test_event_log_accepts_custom_labels_and_reports_missing_column(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    event_rows = [
        (1, noon, 1, "shown"),
        (1, noon, 1, "shown"),
        (2, noon, 2, "view"),
        (3, noon, 3, "like"),
    ]
    data_dir = write_data_dir(tmp_path, events=event_rows)
    daily_df = queries.event_log_feed_daily(
        spark, data_dir, date(2024, 5, 2), 1, view_label="shown", like_label="view"
    )
    assert collect_tuples(daily_df) == [(date(2024, 5, 1), 3, 2, 1, 0.5)]
    with pytest.raises(SchemaError, match="'happened' is missing"):
        queries.event_log_feed_daily(spark, data_dir, time_column="happened")


@contextmanager
def jvm_zone(spark, zone: str):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(zone))
    try:
        yield
    finally:
        time_zone_class.setDefault(original_zone)
