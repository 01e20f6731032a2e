from pyspark.sql.functions import col

from daybrief import plain_sql
from daybrief.incremental.daily_metrics import DailyMetricsTable
from daybrief.incremental.earliest import FirstSeenTable
from daybrief.incremental.queries import first_seen_upsert
from daybrief.incremental.user_days import UserDayTable
from daybrief.sources.events import (
    normalize_feed_events,
    read_feed,
    read_feed_and_messages,
    read_table,
    split_by_load_time,
)
from daybrief.sources.schemas import FEED_ACTIONS, REPORT_RUNS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_timestamp,
    list_parquet_files,
    day,
    make_feed_row,
    make_message_row,
    write_data_dir,
)


def test_first_seen_merge_backdates_keys_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_events_df(*rows):
        return normalize_feed_events(
            spark.createDataFrame(list(rows), FEED_ACTIONS.ddl)
        )

    table = FirstSeenTable(spark, str(tmp_path))
    table.merge(
        make_events_df(
            make_feed_row(1, "2024-01-01"), make_feed_row(2, "2024-01-20", source=None)
        ),
        "old",
    )
    files_before = list_parquet_files(tmp_path / "date=2024-01-01")

    late_df = make_events_df(
        make_feed_row(1, "2024-01-30"),
        make_feed_row(1, "2024-01-30", source="Ads"),
        make_feed_row(2, "2024-01-10", source=None),
    )
    expected = [
        (1, "ads", day("2024-01-01"), "kept"),
        (1, "Ads", day("2024-01-30"), "inserted"),
        (2, None, day("2024-01-10"), "moved"),
    ]
    for load_id in ("late", "late", None):
        table.merge(late_df, load_id)
        assert_rows_equal(table.changes_by("late"), expected)
    assert files_before and files_before == list_parquet_files(
        tmp_path / "date=2024-01-01"
    )


def test_second_load_begins_exactly_at_midnight(spark, tmp_path):
    rows = [
        make_feed_row(1, "2024-01-23 23:59:59.999999"),
        make_feed_row(2, "2024-01-24 00:00"),
    ]
    result_df = first_seen_upsert(spark, write_data_dir(tmp_path, feed_actions=rows))
    assert_rows_equal(
        result_df.select("user_id", "change"), [(1, "kept"), (2, "inserted")]
    )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "in",
        feed_actions=[
            make_feed_row(1, "2024-01-01"),
            make_feed_row(1, "2024-01-02", os="Android"),
        ],
        message_actions=[
            make_message_row(2, "2024-01-02", os=None, loaded="2024-01-05")
        ],
    )
    event_dfs = read_feed_and_messages(spark, data_dir)
    since = parse_timestamp("2024-01-05")
    output_dir = tmp_path / "out"
    table = UserDayTable(spark, str(output_dir))
    table.build(*(split_by_load_time(df, since)[0] for df in event_dfs))
    files_before = list_parquet_files(output_dir / "date=2024-01-01")

    for _ in range(2):
        table.refresh(*event_dfs, since)
    assert_rows_equal(
        table.read(),
        [
            (day("2024-01-01"), 1, 1, 0, "iOS", None, False),
            (day("2024-01-02"), 1, 1, 0, "Android", None, True),
            (day("2024-01-02"), 2, 0, 1, None, None, True),
        ],
    )
    assert files_before and files_before == list_parquet_files(
        output_dir / "date=2024-01-01"
    )


def test_daily_metrics_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    feed_df = read_feed(spark, awkward_dir)
    runs_df = read_table(spark, awkward_dir, REPORT_RUNS)
    table = DailyMetricsTable(spark, str(tmp_path))
    for min_run_id, max_run_id in [(600, 999), (0, 299), (200, 700), (600, 999)]:
        table.merge(
            feed_df, runs_df.filter(col("run_id").between(min_run_id, max_run_id))
        )
    assert_matches_sql(
        table.read(), awkward_dir, plain_sql.load_statement("daily_metrics_upsert")
    )
