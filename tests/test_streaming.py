"""Live jobs end up with the batch answer, whatever the order of arrival and wherever they die."""

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from daybrief import plain_sql
from daybrief.storage.tables import DatePartitionedTable
from daybrief.streaming import activity, daily
from daybrief.streaming.ingest import FeedIngestJob
from daybrief.streaming.live_job import read_stream
from daybrief.streaming.milestones import PostMilestonesJob
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    day,
    make_feed_row,
    make_message_row,
    count_records_read,
    sum_task_metrics,
    collect_tuples,
    write_parquet_file,
    write_data_dir,
)

JOBS = {
    "stream_feed_ingest": FeedIngestJob,
    "stream_feed_daily": daily.FeedDailyJob,
    "stream_messenger_daily": daily.MessengerDailyJob,
    "stream_cross_service_users": daily.CrossServiceUsersJob,
    "stream_new_users": daily.NewUsersJob,
    "stream_sliding_activity": activity.SlidingActivityJob,
    "stream_feed_sessions": activity.FeedSessionsJob,
    "stream_post_milestones": PostMilestonesJob,
}


def write_input_file(inbox: Path, table: str, rows) -> None:
    folder = inbox / f"{table}.parquet"
    write_parquet_file(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)


def write_view_events(
    users, inbox: str, post: str, time: str, seconds_later: str = "0"
) -> None:
    """One view for each ``id`` of ``users``. The post and the delay are SQL expressions."""
    users.selectExpr(
        *("id AS user_id", f"{post} AS post_id", "'view' AS action", "'ads' AS source"),
        f"TIMESTAMP_NTZ '{time}' + make_dt_interval(0, 0, 0, {seconds_later}) AS time",
    ).write.mode("append").parquet(f"{inbox}/feed_actions.parquet")


def collect_results_per_batch(
    spark, job_type, tmp_path, *deliveries
) -> list[list[tuple]]:
    results = []
    for rows in deliveries:
        job = job_type(spark, str(tmp_path / "job"))
        write_input_file(tmp_path / "inbox", job.inputs[0].name, rows)
        job.follow(str(tmp_path / "inbox"))
        results.append(sorted(collect_tuples(job.result())))
    return results


def crash_after(write):
    def wrapper(*arguments):
        write(*arguments)
        raise OSError("job died")

    return wrapper


@pytest.mark.parametrize(
    ("name", "options"),
    [("stream_new_users", {}), ("stream_post_milestones", {"listed_views": 6})],
)
def test_changes_that_a_crash_put_in_the_journal_twice_count_once(
    spark, tmp_path, monkeypatch, name, options
):
    rows = generate_edge_case_tables(seed=3)["feed_actions"]
    inbox = tmp_path / "inbox"
    job = JOBS[name](spark, str(tmp_path / "job"), **options)
    for part in range(3):
        write_input_file(inbox, "feed_actions", rows[part::3])
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(job, "record", crash_after(job.record))
                job.follow(str(inbox))
        job.follow(str(inbox))
    whole = write_data_dir(tmp_path / "whole", feed_actions=rows)
    assert_matches_sql(job.result(), whole, plain_sql.load_statement(name))


def test_a_settling_that_died_is_finished_before_the_next_batch(
    spark, tmp_path, monkeypatch
):
    rows = generate_edge_case_tables(seed=3)["feed_actions"]
    inbox = tmp_path / "inbox"
    job = activity.FeedSessionsJob(spark, str(tmp_path / "job"))
    monkeypatch.setattr(activity, "_SETTLING_SHARE", 1000)
    for part in range(4):
        write_input_file(inbox, "feed_actions", rows[part::4])
        job.follow(str(inbox))
        if part == 2:
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="job died"
            ):
                patch.setattr(
                    DatePartitionedTable,
                    "replace_days",
                    crash_after(DatePartitionedTable.replace_days),
                )
                job.settle()
    whole = write_data_dir(tmp_path / "whole", feed_actions=rows)
    statement = plain_sql.load_statement("stream_feed_sessions")
    assert len(job.sessions.loads()) == 2
    assert_matches_sql(job.result(), whole, statement)
    job.settle()
    assert_matches_sql(job.sessions.read().drop("date"), whole, statement)


@pytest.mark.parametrize(
    ("job_type", "rows_after"),
    [
        (daily.NewUsersJob, 2),
        (PostMilestonesJob, 1000),
        (activity.FeedSessionsJob, 1_000_000),
    ],
)
def test_scattered_late_events_cost_a_small_share_of_a_large_state(
    spark, tmp_path, job_type, rows_after
):
    """Each late event moves a user's first day, extends a session and gives a post a milestone."""
    inbox = str(tmp_path / "inbox")
    job = job_type(spark, str(tmp_path / "job"))
    write_view_events(spark.range(1_000_000), inbox, "id div 9", "2024-01-02 00:10:00")
    job.follow(inbox)
    write_view_events(
        spark.range(0, 1_000_000, 1000), inbox, "id div 9 + 1", "2024-01-01 23:50:00"
    )
    cost = sum_task_metrics(
        spark, lambda: job.follow(inbox), "inputRecords", "outputRecords"
    )
    assert 0 < min(cost) and max(cost) < 50_000
    assert job.result().count() == rows_after


def test_a_large_post_passes_a_milestone_without_reading_its_audience(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = PostMilestonesJob(spark, str(tmp_path / "job"))
    write_view_events(spark.range(99_950), inbox, "1L", "2024-01-01 00:00:00", "id")
    job.follow(inbox)
    write_view_events(
        spark.range(99_950, 100_050), inbox, "1L", "2024-01-01 00:00:00", "id"
    )
    assert 0 < count_records_read(spark, lambda: job.follow(inbox)) < 5000
    moments = [
        (1, 10**n, parse_timestamp("2024-01-01") + timedelta(seconds=10**n - 1))
        for n in range(1, 6)
    ]
    assert sorted(collect_tuples(job.result())) == moments


def test_a_journal_job_keeps_up_while_it_runs_and_stops_as_one(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    job = daily.NewUsersJob(spark, str(tmp_path / "job"))
    write_input_file(inbox, "feed_actions", [make_feed_row(1, "2024-01-15")])
    results, apply = [], job.apply

    def apply_and_deliver(batch, load: str) -> None:
        apply(batch, load)
        results.append(collect_tuples(job.result()))
        if results[-1] == [(day("2024-01-02"), 1, 1, 0)] or len(results) > 9:
            raise OSError("job died")
        write_input_file(inbox, "feed_actions", [make_feed_row(1, "2024-01-02")])

    monkeypatch.setattr(job, "apply", apply_and_deliver)
    with pytest.raises(StreamingQueryException, match="job died"):
        job.follow(str(inbox), interval="1 second")
    assert results[-1] == [(day("2024-01-02"), 1, 1, 0)] and not spark.streams.active


@pytest.mark.parametrize(
    "job_type",
    [
        PostMilestonesJob,
        daily.NewUsersJob,
        daily.FeedDailyJob,
        activity.FeedSessionsJob,
    ],
)
def test_one_late_event_reads_a_small_share_of_the_state(spark, tmp_path, job_type):
    users = 20_000
    inbox = tmp_path / "inbox"
    job = job_type(spark, str(tmp_path / "job"))
    days = [parse_timestamp("2024-01-01") + timedelta(number) for number in range(50)]
    write_input_file(
        inbox,
        "feed_actions",
        [make_feed_row(n, days[n % 50], post=n % 400) for n in range(users)],
    )
    job.follow(str(inbox))
    write_input_file(
        inbox,
        "feed_actions",
        [make_feed_row(7, "2023-12-31", post=7, loaded="2024-01-05")],
    )
    assert 0 < count_records_read(spark, lambda: job.follow(str(inbox))) < users / 8


def test_backlog_file_is_read_however_old_it_is(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = daily.NewUsersJob(spark, str(tmp_path / "job"))
    write_input_file(inbox, "feed_actions", [make_feed_row(1, "2024-01-01")])
    job.follow(str(inbox))

    write_input_file(inbox, "feed_actions", [make_feed_row(2, "2024-01-01")])
    backlog = inbox / "feed_actions.parquet" / "1.parquet"
    a_year_ago = backlog.stat().st_mtime - 365 * 86400
    os.utime(backlog, (a_year_ago, a_year_ago))
    job.follow(str(inbox))
    assert job.result().first().new_users == 2


def test_late_event_joins_two_sessions_across_midnight(spark, tmp_path):
    before = parse_timestamp("2024-01-01 23:30")
    between = parse_timestamp("2024-01-02 00:00")
    after = parse_timestamp("2024-01-02 00:30")
    deliveries = [make_feed_row(1, before), make_feed_row(1, after)], [
        make_feed_row(1, between, "like")
    ]
    assert collect_results_per_batch(
        spark, activity.FeedSessionsJob, tmp_path, *deliveries
    ) == [
        [(1, before, before, 1, 1, 0), (1, after, after, 1, 1, 0)],
        [(1, before, after, 3, 2, 1)],
    ]


def test_second_platform_moves_the_sender(spark, tmp_path):
    deliveries = (
        [make_message_row(1, "2024-01-01", os=os)] for os in ("Android", "iOS", "web")
    )
    counts = collect_results_per_batch(
        spark, daily.MessengerDailyJob, tmp_path, *deliveries
    )
    assert [rows[0][1:] for rows in counts] == [
        (1, 1, 0, 1),
        (1, 2, 1, 0),
        (1, 3, 0, 0),
    ]


def test_day_that_loses_its_only_newcomer_disappears(spark, tmp_path):
    deliveries = [make_feed_row(1, "2024-01-15")], [make_feed_row(1, "2024-01-02")]
    assert collect_results_per_batch(
        spark, daily.NewUsersJob, tmp_path, *deliveries
    ) == [
        [(day("2024-01-15"), 1, 1, 0)],
        [(day("2024-01-02"), 1, 1, 0)],
    ]


def test_day_closes_when_its_last_report_is_due(spark, tmp_path):
    rows = [
        make_feed_row(1, "2024-01-01 23:00", loaded="2024-01-08 11:00:00"),
        make_feed_row(2, "2024-01-01 23:00", loaded="2024-01-08 11:00:01"),
    ]
    assert collect_results_per_batch(spark, daily.FeedDailyJob, tmp_path, rows) == [
        [(day("2024-01-01"), 1, 1, 0, 0.0)]
    ]


@pytest.mark.parametrize("listed_views", [5, 11, 1000])
def test_late_views_bring_milestones_forward(spark, tmp_path, listed_views):
    job_type = partial(PostMilestonesJob, listed_views=listed_views)
    trickle = [make_feed_row(user, f"2024-01-15 {user:02}:00") for user in range(10)]
    earlier_view = [make_feed_row(9, "2024-01-14")]
    crowd = [make_feed_row(user, "2024-01-01") for user in range(100)]
    deliveries = trickle, earlier_view, crowd
    assert collect_results_per_batch(spark, job_type, tmp_path, *deliveries) == [
        [(1, 10, parse_timestamp("2024-01-15 09:00"))],
        [(1, 10, parse_timestamp("2024-01-15 08:00"))],
        [
            (1, 10, parse_timestamp("2024-01-01")),
            (1, 100, parse_timestamp("2024-01-01")),
        ],
    ]


def test_ordinary_posts_keep_no_state_row_per_viewer(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = PostMilestonesJob(spark, str(tmp_path / "job"))
    write_view_events(spark.range(1000), inbox, "id div 20", "2024-01-01 00:00:00")
    queries = job.start(read_stream(spark, inbox, job.inputs[0]))
    queries[-1].awaitTermination()
    batches = [batch for query in queries for batch in query.recentProgress]
    updated = sum(
        state.numRowsUpdated for batch in batches for state in batch.stateOperators
    )
    assert updated == job.result().count() == 50


def test_viewers_who_return_until_a_list_is_full_count_once(spark, tmp_path):
    job_type = partial(PostMilestonesJob, listed_views=12)
    audiences = {
        "2024-01-01": range(9),
        "2024-01-02": range(9),
        "2024-01-03": range(7, 10),
    }
    deliveries = (
        [make_feed_row(user, time) for user in users]
        for time, users in audiences.items()
    )
    results = collect_results_per_batch(spark, job_type, tmp_path, *deliveries)
    assert results == [[], [], [(1, 10, parse_timestamp("2024-01-03"))]]


def test_a_batch_is_read_once_for_both_large_and_ordinary_posts(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = PostMilestonesJob(spark, str(tmp_path / "job"), 50)
    audiences = (1, 10), (2, 99), (None, 10)
    views = [
        make_feed_row(n, "2024-01-01", post=post)
        for post, size in audiences
        for n in range(size)
    ]
    unusable = [make_feed_row(None, "2023-12-31"), make_feed_row(99, None, post=2)]
    rows = [*views, *unusable] * 2 + [make_feed_row(1, "2023-12-31", "like")] * 10_000
    write_input_file(inbox, "feed_actions", rows)
    assert count_records_read(spark, lambda: job.follow(str(inbox))) < 1.5 * len(rows)
    assert sorted(collect_tuples(job.result())) == [
        (1, 10, parse_timestamp("2024-01-01")),
        (2, 10, parse_timestamp("2024-01-01")),
    ]


def test_a_late_view_by_an_earlier_viewer_moves_no_milestone(spark, tmp_path):
    trickle = [make_feed_row(user, f"2024-01-15 {user:02}:00") for user in range(10)]
    again = [make_feed_row(0, "2024-01-15 05:00"), trickle[-1]]
    results = collect_results_per_batch(
        spark, PostMilestonesJob, tmp_path, trickle, again
    )
    assert results == [[(1, 10, parse_timestamp("2024-01-15 09:00"))]] * 2
