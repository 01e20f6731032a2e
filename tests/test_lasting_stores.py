"""Check that daily jobs reusing the same directories neither lose data nor report stale data."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from daybrief.catalog import discover_queries
from daybrief.ingest.conform import EventStore
from daybrief.ingest.queries import conform_events, load_feed_lines
from daybrief.plans import queries
from daybrief.plans.morning import run_daily_pipeline
from daybrief.sources.schemas import FEED_ACTIONS
from daybrief.storage.ownership import overwrite_owned_table
from daybrief.upkeep.store import Delivery
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    list_parquet_files,
    make_feed_row,
    collect_tuples,
    write_data_dir,
)

AS_OF = date(2024, 1, 31)


def delivery(spark, name: str, *feed_rows: tuple) -> Delivery:
    tables = make_arrow_table("feed_actions", feed_rows), make_arrow_table(
        "message_actions", []
    )
    return Delivery(name, *map(spark.createDataFrame, tables))


def test_late_event_is_added_to_its_partition_and_redelivery_is_noop(spark, tmp_path):
    on_time_rows = [
        make_feed_row(user, "2024-01-30") for user in [*range(100), *[None] * 5]
    ]
    late_rows = [
        make_feed_row(user, "2024-01-30", loaded="2024-01-31") for user in (100, None)
    ]
    store_dir = str(tmp_path / "store")
    for batch_index, rows in enumerate((on_time_rows, late_rows, late_rows[::-1])):
        data_dir = write_data_dir(tmp_path / str(batch_index), feed_actions=rows)
        inventory_df = conform_events(spark, data_dir, store_dir)
    assert collect_tuples(inventory_df.select("stored", "quarantined")) == [(101, 6)]
    assert queries.feed_daily(spark, store_dir).first().dau == 101


def test_conform_events_rejects_output_table_with_different_layout(
    spark, awkward_dir, tmp_path
):
    load_feed_lines(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="holds loaded-events"):
        conform_events(spark, awkward_dir, str(tmp_path))


def test_interrupted_daily_run_must_complete_before_next_delivery(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    archive_dir = str(tmp_path / "archive")
    first_delivery = delivery(spark, "first", make_feed_row(1, "2024-01-10"))
    second_delivery = delivery(
        spark, "second", make_feed_row(1, "2024-01-30"), make_feed_row(2, "2024-01-30")
    )
    EventStore(spark, store_dir, FEED_ACTIONS).add(
        first_delivery.feed_rows, first_delivery.name
    )
    with pytest.raises(ValueError, match="it lacks first"):
        run_daily_pipeline(second_delivery, store_dir, archive_dir, AS_OF)
    assert not (tmp_path / "archive").exists()
    report_df = run_daily_pipeline(first_delivery, store_dir, archive_dir, AS_OF)
    assert report_df.filter("metric = 'new_users'").first().value == 1


def test_replaying_earlier_daily_run_is_noop(spark, tmp_path):
    output_dirs = str(tmp_path / "store"), str(tmp_path / "archive")
    first_delivery = delivery(spark, "first", make_feed_row(1, "2024-01-28"))
    published_rows = collect_tuples(
        run_daily_pipeline(first_delivery, *output_dirs, date(2024, 1, 30))
    )
    run_daily_pipeline(
        delivery(spark, "late", make_feed_row(2, "2024-01-28")), *output_dirs, AS_OF
    )
    files_before = list_parquet_files(tmp_path)
    assert (
        collect_tuples(
            run_daily_pipeline(first_delivery, *output_dirs, date(2024, 1, 30))
        )
        == published_rows
    )
    assert list_parquet_files(tmp_path) == files_before


def test_reused_delivery_name_with_different_rows_is_rejected(spark, tmp_path):
    store = EventStore(spark, str(tmp_path), FEED_ACTIONS)
    store.add(
        delivery(spark, "monday", make_feed_row(1, "2024-01-28")).feed_rows, "monday"
    )
    with pytest.raises(ValueError, match="came as monday before"):
        store.add(
            delivery(spark, "monday", make_feed_row(2, "2024-01-28")).feed_rows,
            "monday",
        )
    assert [row.user_id for row in store.events().collect()] == [1]


def test_extra_date_column_in_source_does_not_affect_metrics(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, feed_actions=[make_feed_row(1, "2024-01-30")])
    path = tmp_path / "feed_actions.parquet"
    pq.write_table(pq.read_table(path).append_column("date", [[AS_OF]]), path)
    assert collect_tuples(queries.feed_daily(spark, data_dir)) == [
        (date(2024, 1, 30), 1, 1, 0, 0.0)
    ]


@pytest.mark.parametrize(
    "name", ["heavy_account_impact", "sampled_user_panel", "user_segments"]
)
def test_writers_can_rerun_with_same_output_dir(spark, awkward_dir, tmp_path, name):
    def run_query():
        return discover_queries()[name](spark, awkward_dir, output_dir=str(tmp_path))

    expected = collect_tuples(run_query())
    assert_rows_equal(run_query(), expected)


def test_overwrite_rejects_input_path_and_unowned_table(spark, tmp_path):
    owned_path = str(tmp_path / "own")
    unowned_path = str(tmp_path / "foreign")
    with pytest.raises(ValueError, match="is an input"):
        overwrite_owned_table(
            overwrite_owned_table(spark.range(3), owned_path), owned_path
        )
    spark.range(3).write.parquet(unowned_path)
    with pytest.raises(ValueError, match="holds other data"):
        overwrite_owned_table(spark.range(1), unowned_path)
    assert spark.read.parquet(owned_path, unowned_path).count() == 6
