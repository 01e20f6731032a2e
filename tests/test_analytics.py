"""Boundary tests for the analytics queries, with hand-computed expected results."""

import pytest

from daybrief.analytics import queries
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    day,
    make_feed_row,
    make_message_row,
    collect_tuples,
    write_data_dir,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("copies", [1, 10])
def test_post_first_day_window_excludes_24_hour_boundary(spark, tmp_path, copies):
    first_seen = "2024-01-01 10:20"
    in_window = "2024-01-02 10:19:59.999999"
    window_end = "2024-01-02 10:20"
    rows = [
        make_feed_row(1, first_seen, "share"),
        make_feed_row(1, in_window),
        make_feed_row(2, window_end),
    ] * copies
    posts_df = queries.post_lifecycle(
        spark, write_data_dir(tmp_path, feed_actions=rows)
    )
    assert collect_tuples(posts_df) == [
        (
            1,
            parse_timestamp(first_seen),
            parse_timestamp(window_end),
            2 * copies,
            2,
            0,
            copies,
            parse_timestamp(in_window),
        )
    ]


def test_funnel_steps_allow_ties_but_must_be_ordered_within_first_week(spark, tmp_path):
    start = "2024-01-01"
    noon = "2024-01-01 12:00"
    week_end = "2024-01-07 23:59"
    next_week = "2024-01-08"
    # One (view time, like times, message time) tuple per user.
    journeys = [
        (noon, [noon], noon),
        (noon, [start, week_end], week_end),
        (noon, [start, week_end], noon),
        (noon, [noon], next_week),
        (noon, [start, next_week], week_end),
        (next_week, [next_week], start),
    ]
    feed_rows, message_rows = [], []
    for user_id, (view_time, like_times, message_time) in enumerate(journeys):
        feed_rows += [
            make_feed_row(user_id, view_time),
            *(make_feed_row(user_id, ts, "like") for ts in like_times),
        ]
        message_rows.append(make_message_row(user_id, message_time))
    data_dir = write_data_dir(
        tmp_path, feed_actions=feed_rows, message_actions=message_rows
    )
    assert collect_tuples(queries.activation_funnel(spark, data_dir)) == [
        (day(start), 6, 5, 4, 2)
    ]


def test_zero_ctr_variance_gives_null_test_statistic(spark, tmp_path):
    rows = [
        make_feed_row(user_id, "2024-01-01", action, source=source)
        for user_id, source in enumerate(["ads"] * 23 + ["organic"] * 37)
        for action in ["like"] + ["view"] * (10 if source == "ads" else 3)
    ]
    result_df = queries.segment_ctr_comparison(
        spark, write_data_dir(tmp_path, feed_actions=rows)
    )
    assert_rows_equal(
        result_df.drop("mean_a", "mean_b"),
        [("source", 23, 37, None, None), ("os", 60, 0, None, None)],
    )


def test_heavy_accounts_are_written_to_parquet(spark, tmp_path):
    event_counts = {1: 1, 2: 2, 3: 2, 4: 3, 5: 20, 6: 21}
    rows = [
        make_feed_row(user_id, "2024-01-01")
        for user_id, count in event_counts.items()
        for _ in range(count)
    ]
    data_dir = write_data_dir(tmp_path / "in", feed_actions=rows)
    impact_df = queries.heavy_account_impact(spark, data_dir, str(tmp_path))
    assert collect_tuples(impact_df) == [(day("2024-01-01"), 2, 1, 21, 5, 28, 0, 0.0)]
    stored_df = spark.read.parquet(str(tmp_path / "heavy_accounts.parquet"))
    assert collect_tuples(stored_df) == [(day("2024-01-01"), 6, 21)]
