"""Test edge cases of metric definitions on small datasets with hand-computed expected results.

All dates are in January 2024, which starts on a Monday.
"""

from datetime import date, datetime

import pytest

from daybrief.catalog import discover_queries
from tests.support import (
    assert_rows_equal,
    make_feed_row,
    make_message_row,
    write_data_dir,
)


def jan_date(day: int) -> date:
    return date(2024, 1, day)


def jan_timestamp(day: int, time_of_day: str = "12:00") -> datetime:
    return datetime.fromisoformat(f"{jan_date(day)} {time_of_day}")


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name: str, feed=(), messages=(), runs=()):
        tables = {
            "feed_actions": feed,
            "message_actions": messages,
            "report_runs": runs,
        }
        return discover_queries()[name](spark, write_data_dir(tmp_path, **tables))

    return run_query


def test_daily_growth_skips_gaps_but_weekly_growth_requires_exact_date(ask):
    messages = [
        make_message_row(1, jan_timestamp(day)) for day in [1] * 4 + [3] * 3 + [8] * 5
    ]
    growth_df = ask("day_over_day", messages=messages).filter("metric = 'messages'")
    assert_rows_equal(
        growth_df.drop("service", "metric"),
        [
            (jan_date(1), 4.0, None, None, None),
            (jan_date(3), 3.0, jan_date(1), -25.0, None),
            (jan_date(8), 5.0, jan_date(3), 66.67, 25.0),
        ],
    )


def test_local_days_start_at_local_midnight(ask):
    times = (
        jan_timestamp(30, "18:29:59"),
        jan_timestamp(30, "18:30"),
        jan_timestamp(31, "07:59"),
    )
    feed = [make_feed_row(user, time) for user, time in enumerate(times)]
    assert_rows_equal(
        ask("local_day_metrics", feed).select("zone", "date", "dau"),
        [
            ("Asia/Kolkata", jan_date(30), 1),
            ("UTC", jan_date(30), 2),
            ("America/Los_Angeles", jan_date(30), 3),
        ],
    )


def test_audit_counts_violations_per_rule(ask):
    feed = [
        make_feed_row(1, jan_timestamp(1), loaded=jan_timestamp(2, "11:00")),
        make_feed_row(1, jan_timestamp(1), loaded=jan_timestamp(2, "11:00:01")),
        make_feed_row(None, jan_timestamp(3), "LIKE", loaded=jan_timestamp(2)),
        make_feed_row(2, None, post=None, os=None, source="ads "),
    ]
    rules = ["null_user", "null_time", "null_post", "repeated", "future", "late"]
    rules += ["unknown_os", "unknown_action", "unknown_source"]
    audit_df = ask("event_quality_audit", feed).filter("service = 'feed'")
    assert_rows_equal(audit_df, [("feed", rule, 1, 4) for rule in rules])


def test_overlap_avoids_join_fan_out_and_reports_ties(ask):
    feed = [make_feed_row(1, jan_timestamp(1))] * 3 + [
        make_feed_row(2, jan_timestamp(1)),
        make_feed_row(3, jan_timestamp(1, "23:59:59")),
    ]
    messages = [make_message_row(1, jan_timestamp(1))] * 2
    messages += [
        make_message_row(2, jan_timestamp(1, "11:59:59")),
        make_message_row(3, jan_timestamp(2, "00:00")),
    ]
    assert_rows_equal(
        ask("same_day_overlap", feed, messages),
        [(jan_date(1), 1, 3, 2, "tie"), (jan_date(1), 2, 1, 1, "messenger")],
    )
    assert_rows_equal(
        ask("app_audience_split", feed, messages),
        [(jan_date(1), 3, 1, 0, 2, 66.67), (jan_date(2), 1, 0, 1, 0, 0.0)],
    )


def test_rolling_windows_cover_exactly_7_and_30_days(ask):
    feed = [make_feed_row(day, jan_timestamp(day)) for day in (1, 7, 8, 30, 31)]
    rolling_df = ask("rolling_active_users", feed).filter("service = 'app'")
    assert_rows_equal(
        rolling_df.select("date", "wau", "mau"),
        [
            (jan_date(1), 1, 1),
            (jan_date(7), 2, 2),
            (jan_date(8), 2, 3),
            (jan_date(30), 1, 4),
            (jan_date(31), 2, 4),
        ],
    )


def test_app_active_days_are_union_of_both_services(ask):
    feed = [make_feed_row(1, jan_timestamp(day)) for day in (23, 24, 25, 31)] + [
        make_feed_row(2, jan_timestamp(30))
    ]
    histogram_df = ask(
        "active_days_histogram",
        feed,
        [
            make_message_row(1, jan_timestamp(25)),
            make_message_row(1, jan_timestamp(26)),
        ],
    )
    assert histogram_df.count() == 21
    assert_rows_equal(
        histogram_df.filter("users > 0"),
        [
            ("feed", 1, 1, 50.0),
            ("feed", 2, 1, 50.0),
            ("messenger", 2, 1, 100.0),
            ("app", 1, 1, 50.0),
            ("app", 3, 1, 50.0),
        ],
    )


def test_period_metrics_start_weeks_on_monday_and_count_distinct_users(ask):
    feed = [
        make_feed_row(1, jan_timestamp(7)),
        make_feed_row(1, jan_timestamp(8), "like", post=2),
    ]
    assert_rows_equal(
        ask("period_metrics", feed, [make_message_row(2, jan_timestamp(8))]),
        [
            ("week", jan_date(1), 1, 1, 0, 1, 1, 1, 0, 0, 0.0, 1.0),
            ("week", jan_date(8), 1, 1, 1, 2, 1, 0, 1, 1, None, 2.0),
            ("month", jan_date(1), 2, 1, 1, 2, 2, 1, 1, 1, 1.0, 1.5),
        ],
    )


def test_user_counts_in_each_segment_but_once_per_subtotal(ask):
    feed = [
        make_feed_row(1, jan_timestamp(1)),
        make_feed_row(1, jan_timestamp(1), "like", os=None),
    ]
    expected_by_platform = [
        ("iOS", 1, 0, 0.0),
        ("other", 0, 1, None),
        ("all", 1, 1, 1.0),
    ]
    assert_rows_equal(
        ask("segment_metrics", feed),
        [
            (jan_date(1), platform, channel, 1, 1, *metrics)
            for platform, *metrics in expected_by_platform
            for channel in ("ads", "all")
        ],
    )


def test_platform_switches_use_daily_max_os_across_date_gaps(ask):
    feed = [make_feed_row(user, jan_timestamp(1), os="Android") for user in (1, 2)]
    feed += [
        make_feed_row(1, jan_timestamp(20)),
        make_feed_row(1, jan_timestamp(20), os="web"),
        make_feed_row(2, jan_timestamp(20), os="Android"),
    ]
    assert_rows_equal(
        ask("platform_switches", feed),
        [
            (jan_date(20), "Android", "other", 1, 0.5),
            (jan_date(20), "Android", "Android", 1, 0.5),
        ],
    )


def test_acquisition_channel_tie_resolves_to_ads(ask):
    feed = [
        make_feed_row(1, jan_timestamp(1), source="organic"),
        make_feed_row(1, jan_timestamp(1)),
        make_feed_row(2, jan_timestamp(5)),
    ]
    messages = [
        make_message_row(1, jan_timestamp(1)),
        make_message_row(2, jan_timestamp(2)),
        make_message_row(3, jan_timestamp(2)),
    ]
    assert_rows_equal(
        ask("app_new_users", feed, messages),
        [
            (jan_date(1), "ads", 1, 0, 1),
            (jan_date(2), "ads", 1, 1, 2),
            (jan_date(2), "none", 1, 1, 1),
        ],
    )


def test_user_returning_via_another_source_is_retained_and_starts_new_cohort(ask):
    feed = [
        make_feed_row(1, jan_timestamp(1)),
        make_feed_row(2, jan_timestamp(1)),
        make_feed_row(1, jan_timestamp(4), source="organic"),
    ]
    assert_rows_equal(
        ask("retention_by_source", feed),
        [
            ("ads", jan_date(1), 0, 2, 2, 1.0),
            ("ads", jan_date(1), 3, 2, 1, 0.5),
            ("organic", jan_date(4), 0, 1, 1, 1.0),
        ],
    )


def test_all_users_churn_in_week_without_activity(ask):
    feed = [
        make_feed_row(1, jan_timestamp(7)),
        make_feed_row(2, jan_timestamp(1)),
        make_feed_row(1, jan_timestamp(15)),
        make_feed_row(3, jan_timestamp(21)),
    ]
    assert_rows_equal(
        ask("growth_accounting", feed, [make_message_row(3, jan_timestamp(22))]),
        [
            (jan_date(1), 2, 2, 0, 0, 0),
            (jan_date(8), 0, 0, 0, 0, 2),
            (jan_date(15), 2, 1, 0, 1, 0),
            (jan_date(22), 1, 0, 1, 0, 1),
        ],
    )


def test_message_extends_activity_streak(ask):
    feed = [
        make_feed_row(1, jan_timestamp(1)),
        make_feed_row(1, jan_timestamp(3), "like", post=None),
        make_feed_row(1, jan_timestamp(5), os=None),
    ]
    messages = [
        make_message_row(1, jan_timestamp(2)),
        make_message_row(1, jan_timestamp(5), os="Android"),
    ]
    assert_rows_equal(
        ask("user_engagement_summary", feed, messages),
        [(1, jan_date(1), jan_date(5), 4, 3, 2, 1, 1, 2, "Android")],
    )


def test_gap_of_exactly_30_minutes_does_not_split_session(ask):
    first = jan_timestamp(1, "23:45")
    second = jan_timestamp(2, "00:15")
    third = jan_timestamp(2, "00:45:01")
    assert_rows_equal(
        ask(
            "app_sessions",
            [make_feed_row(1, first), make_feed_row(1, third)],
            [make_message_row(1, second)],
        ),
        [(1, first, second, 1, 1), (1, third, third, 1, 0)],
    )


def test_quantiles_use_nearest_rank_and_include_users_without_views(ask):
    feed = [
        make_feed_row(user, jan_timestamp(1)) for user in range(10) for _ in range(user)
    ]
    quantiles_df = ask(
        "activity_quantiles", [*feed, make_feed_row(0, jan_timestamp(1), "like")]
    )
    assert_rows_equal(
        quantiles_df,
        [
            (jan_date(1), "views", 10, 4.5, 4, 8, 9, 9),
            (jan_date(1), "likes", 10, 0.1, 0, 0, 1, 1),
        ],
    )


@pytest.mark.parametrize("hot_key_rows", ["1", "1000"])
def test_messages_with_same_timestamp_are_ordered_by_sender(
    ask, settings, hot_key_rows
):
    settings({"spark.daybrief.hotKeyRows": hot_key_rows})
    sender_times = [
        (2, "12:00"),
        (1, "12:00"),
        (2, "12:00"),
        (1, "13:01"),
        (1, "13:02"),
    ]
    messages = [
        make_message_row(user, jan_timestamp(1, time_of_day), receiver=3 - user)
        for user, time_of_day in sender_times
    ]
    assert_rows_equal(
        ask("reply_times", messages=messages),
        [(1, 2, 3, 2, 2, 1830.0, jan_timestamp(1, "13:02"))],
    )


def test_top_ten_posts_break_ties_by_lowest_post_id(ask):
    feed = [
        make_feed_row(1, jan_timestamp(1), post=post) for post in (*range(1, 13), 12)
    ]
    feed += [make_feed_row(2, jan_timestamp(1), "like", post=post) for post in (0, 12)]
    tied_rows = [(jan_date(1), post + 1, post, 1, 1, 0, 0.0) for post in range(1, 10)]
    assert_rows_equal(
        ask("top_posts_daily", feed), [(jan_date(1), 1, 12, 2, 1, 1, 0.5), *tied_rows]
    )


@pytest.mark.parametrize("hot_key_rows", ["1", "1000"])
def test_like_is_attributed_to_view_at_or_before_its_timestamp(
    ask, settings, hot_key_rows
):
    settings({"spark.daybrief.hotKeyRows": hot_key_rows})
    feed = [make_feed_row(1, jan_timestamp(day), "like") for day in (1, 2, 2, 3)] + [
        make_feed_row(1, jan_timestamp(2))
    ]
    assert_rows_equal(
        ask("like_attribution", feed),
        [
            (1, 1, jan_timestamp(1), 1, None, None),
            (1, 1, jan_timestamp(2), 2, jan_timestamp(2), 0),
            (1, 1, jan_timestamp(3), 1, jan_timestamp(2), 86400),
        ],
    )


def test_post_first_day_window_ends_after_exactly_24_hours(ask):
    view_times = [
        jan_timestamp(1, "12:40"),
        jan_timestamp(2, "12:29:59"),
        jan_timestamp(2, "12:30"),
        jan_timestamp(2, "12:30"),
        jan_timestamp(9),
    ]
    feed = [
        make_feed_row(1, jan_timestamp(1, "12:30"), "like"),
        make_feed_row(1, jan_timestamp(1), "like", post=2),
    ]
    feed += [make_feed_row(index % 2, time) for index, time in enumerate(view_times)]
    assert_rows_equal(
        ask("post_lifecycle", feed),
        [
            (
                1,
                jan_timestamp(1, "12:30"),
                jan_timestamp(9),
                5,
                2,
                1,
                2,
                jan_timestamp(2, "12:30"),
            ),
            (2, jan_timestamp(1), jan_timestamp(1), 0, 0, 1, 0, None),
        ],
    )


def test_intraday_comparison_aligns_on_same_15_minute_slot(ask):
    feed = [make_feed_row(user, jan_timestamp(1, "12:14:59")) for user in (1, 2)]
    feed += [
        make_feed_row(1, jan_timestamp(7, "12:15")),
        make_feed_row(1, jan_timestamp(8)),
        make_feed_row(1, jan_timestamp(8)),
    ]
    assert_rows_equal(
        ask("intraday_comparison", feed).drop("service"),
        [
            (jan_timestamp(1), 2, 2, 0, 0),
            (jan_timestamp(7, "12:15"), 1, 1, 0, 0),
            (jan_timestamp(8), 1, 2, 0, 2),
        ],
    )


def test_disappearing_segment_is_reported_as_mix_effect(ask):
    feed = [
        make_feed_row(1, jan_timestamp(1)),
        make_feed_row(1, jan_timestamp(1), "like"),
        make_feed_row(2, jan_timestamp(1), os="Android"),
    ]
    feed += [
        make_feed_row(2, jan_timestamp(3), action, os="Android")
        for action in ["view"] * 4 + ["like"]
    ]
    assert_rows_equal(
        ask("ctr_change_drivers", feed),
        [
            (jan_date(3), "iOS", "ads", jan_date(1), -0.5, 0.0),
            (jan_date(3), "Android", "ads", jan_date(1), 0.0, 0.25),
        ],
    )


def test_count_exactly_at_anomaly_threshold_is_normal(ask):
    baseline_counts = [
        (day, f"0{hour}:00", 6) for day in range(1, 8) for hour in range(1, 5)
    ]
    latest_counts = [(8, "01:00", 11), (8, "02:00", 12), (8, "03:00", 1)]
    feed = [
        make_feed_row(user, jan_timestamp(day, time_of_day))
        for day, time_of_day, n in baseline_counts + latest_counts
        for user in range(n)
    ]
    anomalies_df = ask("metric_anomalies", feed)
    assert anomalies_df.count() == 48
    assert_rows_equal(
        anomalies_df.filter("baseline > 0").select("users", "spread", "flag"),
        [(11, 0, "normal"), (12, 0, "high"), (1, 0, "normal"), (0, 0, "low")],
    )


def test_projection_applies_observed_transition_and_new_user_rates(ask):
    """Active users stay active in 7 of 8 transitions, recent users stay recent, and 1 user joins per week."""
    feed = [make_feed_row(1, jan_timestamp(day)) for day in range(23, 31)] + [
        make_feed_row(2, jan_timestamp(29))
    ]
    first_day_df = (
        ask("audience_projection", feed).filter(f"date = '{jan_date(31)}'").drop("date")
    )
    assert_rows_equal(
        first_day_df,
        [
            ("active", 7 / 8 + 1 / 7),
            ("recent", 1 + 1 / 8),
            ("lapsing", 0.0),
            ("dormant", 0.0),
        ],
    )
