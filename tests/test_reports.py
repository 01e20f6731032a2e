"""Check the report tables against hand-computed results for one week of events."""

from dataclasses import replace
from datetime import date

import pytest

from daybrief.operators.acquisition import first_seen
from daybrief.plans import charts, queries, reports
from daybrief.sources.events import read_feed
from tests.support import (
    make_feed_row,
    make_message_row,
    collect_tuples,
    write_data_dir,
)

AS_OF = date(2024, 3, 8)

FEED_ROWS = [
    make_feed_row(1, "2024-02-29 23:59:59", "view", 10, "iOS", "organic"),
    make_feed_row(2, "2024-03-01 00:00:00", "view", 10, "Android", "ads"),
    make_feed_row(1, "2024-03-02 09:00:00", "view", 10, "iOS", "organic"),
    make_feed_row(3, "2024-03-04 10:00:00", "like", 11, "Android", "organic"),
    make_feed_row(1, "2024-03-06 08:00:00", "view", 10, "Android", "organic"),
    make_feed_row(1, "2024-03-06 08:01:00", "like", 10, "iOS", "organic"),
    make_feed_row(2, "2024-03-06 09:00:00", "view", 11, "Android", "organic"),
    make_feed_row(4, "2024-03-07 10:00:00", "view", 12, "Android", "ads"),
    make_feed_row(4, "2024-03-07 10:00:00", "view", 12, "Android", "ads"),
    make_feed_row(4, "2024-03-07 10:05:00", "like", 12, "Android", "organic"),
    make_feed_row(1, "2024-03-07 12:00:00", "share", 14, "iOS", "organic"),
    make_feed_row(1, "2024-03-07 23:59:59", "view", 13, "web", "organic"),
    make_feed_row(5, "2024-03-08 00:00:00", "view", 13, "iOS", "ads"),
]
MESSAGE_ROWS = [
    make_message_row(1, "2024-02-29 12:00:00", os="iOS"),
    make_message_row(9, "2024-03-01 12:00:00", os="Android"),
    make_message_row(1, "2024-03-06 12:00:00", os="iOS"),
    make_message_row(1, "2024-03-06 12:01:00", os="Android"),
    make_message_row(4, "2024-03-07 11:00:00", os="Android"),
    make_message_row(2, "2024-03-07 11:30:00", os="Android"),
    make_message_row(None, "2024-03-07 12:00:00", os="iOS"),
]


def march_date(day: int) -> date:
    return date(2024, 3, day)


@pytest.fixture(scope="module")
def week(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("week")
    return write_data_dir(
        data_dir, feed_actions=FEED_ROWS, message_actions=MESSAGE_ROWS
    )


def test_feed_daily_is_sorted_by_date_descending(spark, week):
    assert collect_tuples(queries.feed_daily(spark, week, AS_OF)) == [
        (march_date(7), 2, 3, 1, 1 / 3),
        (march_date(6), 2, 2, 1, 0.5),
        (march_date(4), 1, 0, 1, None),
        (march_date(2), 1, 1, 0, 0.0),
        (march_date(1), 1, 1, 0, 0.0),
    ]


def test_feed_report_drops_days_without_new_users(spark, week):
    assert collect_tuples(queries.feed_report(spark, week, AS_OF)) == [
        (march_date(7), 2, 3, 3, 1, 1 / 3, 0, 1, 1, 1, 1, 50, 0, 100, 100),
        (march_date(6), 2, 2, 2, 1, 0.5, 1, 1, 1, 0, 1, 50, 50, 100, 0),
        (march_date(4), 1, 1, 0, 1, None, 0, 1, 1, 0, 1, 100, 0, 100, 0),
        (march_date(1), 1, 1, 1, 0, 0.0, 0, 1, 1, 1, 0, 100, 0, 0, 100),
    ]


def test_left_join_keeps_days_without_new_users(spark, week):
    rows = collect_tuples(
        reports.build_feed_report(read_feed(spark, week), AS_OF, how="left")
    )
    assert rows[3] == (
        march_date(2),
        1,
        1,
        1,
        0,
        0.0,
        1,
        0,
        0,
        0,
        0,
        0,
        100,
        None,
        None,
    )


def test_precomputed_start_dates_replace_full_history_scan(spark, week):
    feed_df = read_feed(spark, week)
    window_df = feed_df.filter(feed_df.date >= march_date(1))
    report_df = reports.build_feed_report(
        window_df, AS_OF, start_dates=first_seen(feed_df)
    )
    assert collect_tuples(report_df) == collect_tuples(
        reports.build_feed_report(feed_df, AS_OF)
    )


def test_messenger_report(spark, week):
    assert collect_tuples(queries.messenger_report(spark, week, AS_OF)) == [
        (march_date(7), 2, 2, 0, 2, 100, 0),
        (march_date(6), 1, 2, 1, 0, 0, 100),
        (march_date(1), 1, 1, 0, 1, 100, 0),
    ]


def test_cross_service_users_requires_same_day_activity_in_both_services(spark, week):
    assert collect_tuples(queries.cross_service_users(spark, week, AS_OF)) == [
        (march_date(7), 1),
        (march_date(6), 1),
    ]


def test_window_length_is_configurable(spark, week):
    days = [
        row.date for row in queries.cross_service_users(spark, week, AS_OF, 8).collect()
    ]
    assert days == [march_date(7), march_date(6), date(2024, 2, 29)]


def test_chart_series_labels_only_bars(spark, week):
    points = queries.messenger_chart_series(spark, week, AS_OF).collect()
    assert len(points) == 3 * 4 + 2
    assert {(point.x_min, point.x_max) for point in points} == {
        (march_date(1), march_date(7))
    }
    assert all(p.label == (p.value if p.mark == charts.BAR else None) for p in points)
