"""Check that approximate results stay within their stated error bounds of the exact results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from daybrief.estimates import queries
from daybrief.estimates.bootstrap import bootstrap_ctr_intervals
from daybrief.estimates.panel import sample_panel_events
from daybrief.estimates.sketches import (
    AudienceSketches,
    find_heavy_hitters,
    estimate_service_overlap,
)
from daybrief.sources.events import read_feed, read_table
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from tests.support import (
    assert_rows_equal,
    day,
    run_reference_sql,
    make_feed_row,
    sum_task_metrics,
    collect_tuples,
    write_data_dir,
)


def users(spark, start_id: int, end_id: int, date: str):
    return (
        spark.range(start_id, end_id).toDF("user_id").withColumn("date", lit(day(date)))
    )


def test_approx_active_users_within_error_bounds(spark, any_dir):
    expected = {
        row[:2]: row[2:5]
        for row in run_reference_sql(any_dir, "FROM {{rolling_active_users}}")
    }
    estimates = collect_tuples(queries.approx_active_users(spark, any_dir))
    assert sorted(row[:2] for row in estimates) == sorted(expected)
    for row in estimates:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=0.05, abs=2)


def test_sketches_estimate_large_audience_over_date_range(spark, tmp_path):
    sketches = AudienceSketches(spark, str(tmp_path))
    for date, start_id in [
        ("2024-01-01", 0),
        ("2024-01-02", 200_000),
        ("2024-01-02", 300_000),
    ]:
        sketches.update(
            users(spark, start_id, start_id + 500_000, date),
            users(spark, -100_000, 1, date),
        )
    users_by_service = dict(
        sketches.users_between(day("2024-01-01"), day("2024-01-02")).collect()
    )
    assert users_by_service == pytest.approx(
        {"feed": 800_000, "messenger": 100_000, "app": 900_000}, rel=0.03
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000


def test_approx_service_overlap_within_error_bounds(spark, any_dir):
    statement = "SELECT date, list(DISTINCT user_id) FROM {{%s_events}} GROUP BY date"
    feed_users_by_date, senders_by_date = (
        dict(run_reference_sql(any_dir, statement % name))
        for name in ("feed", "message")
    )
    estimates = collect_tuples(queries.approx_service_overlap(spark, any_dir))
    date_pairs = [
        (a, b)
        for a in feed_users_by_date
        for b in senders_by_date
        if 0 <= (b - a).days <= 7
    ]
    assert sorted(row[:2] for row in estimates) == sorted(date_pairs)
    for feed_date, message_date, shared_users in estimates:
        a, b = set(feed_users_by_date[feed_date]), set(senders_by_date[message_date])
        assert abs(shared_users - len(a & b)) <= max(2, 0.03 * len(a | b))


def test_service_overlap_when_cardinality_exceeds_sketch_size(spark):
    feed_users_df = users(spark, 0, 600_000, "2024-01-01")
    senders_df = users(spark, 400_000, 1_000_000, "2024-01-08")
    assert estimate_service_overlap(
        feed_users_df, senders_df
    ).first().shared_users == pytest.approx(2e5, abs=3e4)


def test_approx_arrival_delay_within_rank_error(spark, any_dir):
    statement = """
        SELECT service, date, list_sort(list((epoch_us(loaded_at) - epoch_us(time)) / 1e6))
        FROM {{app_events}} GROUP BY ALL
    """
    exact_delays = {row[:2]: row[2] for row in run_reference_sql(any_dir, statement)}
    estimates = collect_tuples(queries.approx_arrival_delay(spark, any_dir))
    assert sorted(row[:2] for row in estimates) == sorted(exact_delays)
    for service, date, count, *quantiles, max_delay in estimates:
        delays = exact_delays[service, date]
        assert (count, max_delay, quantiles) == (
            len(delays),
            delays[-1],
            sorted(quantiles),
        )
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_approx_heavy_hitters_within_error_bounds(spark, any_dir):
    statement = """
        SELECT kind, id, count(*)
        FROM (SELECT unnest(['user', 'post']) kind, unnest([user_id, post_id]) id
              FROM {{feed_events}})
        WHERE id IS NOT NULL GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2] for row in run_reference_sql(any_dir, statement)}
    total = sum(count for (kind, _), count in exact_counts.items() if kind == "user")
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_heavy_hitters(spark, any_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= set(heavy_hitters)
    for key, (estimate, row_count) in heavy_hitters.items():
        assert row_count == total and exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    skewed_user_id = (
        when(row_id % 200 == 0, -1).when(row_id % 260 == 1, -2).otherwise(row_id)
    )
    feed_df = spark.range(1_000_000).select(
        skewed_user_id.alias("user_id"),
        row_id.alias("post_id"),
        date_add(lit(day("2024-01-01")), (row_id / 10_000).cast("int")).alias("date"),
    )
    ((kind, user_id, estimate, _),) = collect_tuples(find_heavy_hitters(feed_df))
    assert (kind, user_id) == ("user", -1) and abs(estimate - 5000) <= 1000


def test_panel_samples_ten_percent_of_users_with_all_their_events(
    spark, any_dir, tmp_path
):
    statement = """
        SELECT user_id, count(*) FILTER (service = 'feed'), count(*) FILTER (service = 'messenger')
        FROM {{app_events}} GROUP BY ALL
    """
    all_users = run_reference_sql(any_dir, statement)
    panel = collect_tuples(queries.sampled_user_panel(spark, any_dir, str(tmp_path)))
    assert set(panel) <= set(all_users)
    assert abs(len(panel) - len(all_users) / 10) <= 1.2 * math.sqrt(len(all_users)) + 1
    for column_index, schema in enumerate((FEED_ACTIONS, MESSAGE_ACTIONS), start=1):
        stored_df = spark.read.parquet(str(tmp_path / f"{schema.name}.parquet"))
        assert stored_df.dtypes == read_table(spark, any_dir, schema).dtypes
        assert stored_df.count() == sum(row[column_index] for row in panel)


def test_panel_membership_depends_only_on_user_id(spark):
    large_panel_df = sample_panel_events(users(spark, 0, 20_000, "2024-01-01"))
    small_panel_df = sample_panel_events(
        users(spark, 0, 5000, "2024-01-01").repartition(3)
    )
    assert_rows_equal(
        small_panel_df, collect_tuples(large_panel_df.filter(col("user_id") < 5000))
    )
    assert 400 < small_panel_df.count() < 600


def assert_bootstrap_percentiles(intervals_df, data_dir: str) -> None:
    """Check the intervals against a reference bootstrap with 20,000 resamples of each day's users."""
    statement = """
        SELECT date, list([views, likes])
        FROM (SELECT date, count(*) FILTER (action = 'view') AS views,
                     count(*) FILTER (action = 'like') AS likes
              FROM {{trailing_days}} GROUP BY date, user_id)
        GROUP BY date HAVING sum(views) > 0
    """
    counts_by_date = dict(run_reference_sql(data_dir, statement))
    rows = intervals_df.collect()
    assert sorted(row.date for row in rows) == sorted(counts_by_date)
    for row in rows:
        counts = np.array(sorted(counts_by_date[row.date]))
        num_users = len(counts)
        assert (row.users, row.ctr) == (
            num_users,
            counts[:, 1].sum() / counts[:, 0].sum(),
        )
        resampled_totals = (
            np.random.default_rng(0).multinomial(
                num_users, [1 / num_users] * num_users, 20_000
            )
            @ counts
        )
        views, likes = resampled_totals[resampled_totals[:, 0] > 0].T
        bounds = np.percentile(likes / views, [0.5, 6, 94, 99.5], method="nearest")
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def test_ctr_interval_matches_reference_bootstrap(spark, any_dir):
    assert_bootstrap_percentiles(
        queries.ctr_bootstrap_interval(spark, any_dir), any_dir
    )


def test_ctr_interval_with_very_few_users(spark, tmp_path):
    rows = [
        make_feed_row(user, f"2024-01-{23 + num_users}", action)
        for num_users in range(1, 8)
        for user in range(num_users)
        for action in ["view"] * (user != 1) * (7 - user) + ["like"] * user
    ]
    data_dir = write_data_dir(tmp_path, feed_actions=rows)
    assert_bootstrap_percentiles(
        queries.ctr_bootstrap_interval(spark, data_dir), data_dir
    )


@pytest.mark.parametrize("automated_views", [0, 2800])
def test_ctr_interval_with_many_users_is_accurate_and_deterministic(
    spark, tmp_path, automated_views
):
    rng = np.random.default_rng(1)
    rows = [
        make_feed_row(
            user, "2024-01-25", "like" if rng.random() < like_probability else "view"
        )
        for user, like_probability in enumerate(rng.beta(2, 8, 5000))
        for _ in range(rng.geometric(0.2))
    ]
    rows += [make_feed_row(-1, "2024-01-25")] * automated_views
    data_dir = write_data_dir(tmp_path, feed_actions=rows)
    feed_df = read_feed(spark, data_dir)
    assert_bootstrap_percentiles(bootstrap_ctr_intervals(feed_df), data_dir)
    assert collect_tuples(
        bootstrap_ctr_intervals(feed_df.repartition(5))
    ) == collect_tuples(bootstrap_ctr_intervals(feed_df))


def test_ctr_interval_does_not_collect_draws_to_driver(spark, tmp_path):
    """This input needs over a million individual draws, which would be several MB if broadcast."""
    rows = [make_feed_row(user, f"2024-01-{24 + user % 7}") for user in range(14_000)]
    feed_df = read_feed(spark, write_data_dir(tmp_path, feed_actions=rows))
    assert (
        sum_task_metrics(spark, lambda: bootstrap_ctr_intervals(feed_df), "resultSize")[
            0
        ]
        < 2_000_000
    )
