"""Validate models against holdout days, brute-force references and synthetic ground truth."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybrief.functions.dates import start_of_day
from daybrief.models import queries, recommendations
from daybrief.models.campaign import Campaign, find_campaign
from daybrief.models.churn import churn_risk
from daybrief.models.forecast import forecast_week
from daybrief.models.likes import predict_like_probabilities
from daybrief.models.logistic import fit_logistic
from daybrief.models.recommendations import recommend_posts
from daybrief.models.segments import segment_users
from daybrief.models.smoothing import fit_prior
from daybrief.models.tastes import fit_taste_clusters
from daybrief.operators.skew import HotKeys
from daybrief.sources.events import read_feed, read_feed_and_messages
from daybrief.storage.scratch import ScratchDir
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    make_feed_row,
    make_message_row,
    sum_task_metrics,
    collect_tuples,
    write_data_dir,
)

CUTOFF = date(2024, 1, 24)

CHURN_SQL = """
    SELECT user_id, NOT bool_or(date IN {{report_days}}),
           DATE '2024-01-24' - max(date) FILTER (date < DATE '2024-01-24') AS idle
    FROM {{app_events}} GROUP BY user_id HAVING idle <= 28
"""
FIRST_VIEWS_SQL = """
    SELECT user_id, post_id, count(*) FILTER (action = 'like' AND date IN {{report_days}}) > 0
    FROM {{feed_events}} WHERE post_id IS NOT NULL GROUP BY user_id, post_id
    HAVING min(date) FILTER (action = 'view') IN {{report_days}}
"""
DAILY_METRICS_SQL = """
    SELECT unnest(['feed_dau', 'views', 'likes']), date, unnest([dau, views, likes])
    FROM {{daily_engagement}}
    UNION ALL
    SELECT unnest(['messenger_dau', 'messages']), date, unnest([dau, messages])
    FROM {{daily_senders}}
"""
POST_AUDIENCES_SQL = """
    SELECT post_id, count(*), count(*) FILTER (liked)
    FROM (SELECT post_id, bool_or(action = 'like') AS liked FROM {{feed_events}}
          WHERE post_id IS NOT NULL GROUP BY post_id, user_id HAVING bool_or(action = 'view'))
    GROUP BY post_id
"""
INTERACTIONS_SQL = """
    SELECT DISTINCT user_id, post_id, date < DATE '2024-01-30', action IS NOT DISTINCT FROM 'like'
    FROM {{feed_events}} WHERE post_id IS NOT NULL
"""


def compute_roc_auc(scores, labels) -> float:
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_scores_every_recent_user(spark, any_dir):
    rows = collect_tuples(queries.churn_prediction(spark, any_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in run_reference_sql(any_dir, CHURN_SQL)
    )
    assert all(0 < row[2] < 1 for row in rows)


def test_churn_outperforms_recency_and_constant_baselines(spark, large_sample_dir):
    users, churned, scores = zip(
        *collect_tuples(queries.churn_prediction(spark, large_sample_dir))
    )
    idle_days = {
        row[0]: row[2] for row in run_reference_sql(large_sample_dir, CHURN_SQL)
    }
    recency_auc = compute_roc_auc([idle_days[user] for user in users], churned)
    assert compute_roc_auc(scores, churned) > recency_auc
    assert np.mean((np.array(scores) - churned) ** 2) < 0.8 * np.var(churned)


def test_like_prediction_scores_every_first_view(spark, any_dir):
    rows = collect_tuples(queries.like_prediction(spark, any_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        run_reference_sql(any_dir, FIRST_VIEWS_SQL)
    )
    assert all(0 < row[3] < 1 for row in rows)


def test_like_scores_discriminate_and_are_calibrated(
    spark, sample_dir, large_sample_dir
):
    for data_dir in (sample_dir, large_sample_dir):
        _, _, liked, scores = zip(
            *collect_tuples(queries.like_prediction(spark, data_dir))
        )
        assert compute_roc_auc(scores, liked) > 0.6
        assert np.mean(scores) == pytest.approx(np.mean(liked), abs=0.03)


def test_forecast_covers_every_metric_and_day(spark, any_dir):
    actual = {row[:2]: row[2] for row in run_reference_sql(any_dir, DAILY_METRICS_SQL)}
    rows = collect_tuples(queries.metric_forecast(spark, any_dir))
    assert len(rows) == len({row[:2] for row in rows}) == 35
    assert all(
        row[2] == actual.get(row[:2], 0) and 0 <= row[3] < math.inf for row in rows
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample_dir):
    actual = {
        row[:2]: row[2]
        for row in run_reference_sql(large_sample_dir, DAILY_METRICS_SQL)
    }
    model_error, naive_error = Counter(), Counter()
    for metric, day, value, forecast in collect_tuples(
        queries.metric_forecast(spark, large_sample_dir)
    ):
        model_error[metric] += abs(forecast - value)
        naive_error[metric] += abs(actual[metric, day - timedelta(7)] - value)
    assert all(model_error[metric] < naive_error[metric] for metric in naive_error), (
        model_error,
        naive_error,
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark, tmp_path):
    def baseline_dau(day: date) -> int:
        return 60 if day.weekday() >= 5 else 40

    days = [CUTOFF + timedelta(offset) for offset in range(-28, 0)]
    dau_by_day = {day: baseline_dau(day) for day in days} | {days[-3]: 400}
    rows = [
        make_feed_row(user, start_of_day(day))
        for day, dau in dau_by_day.items()
        for user in range(dau)
    ]
    forecast_df = queries.metric_forecast(
        spark, write_data_dir(tmp_path, feed_actions=rows)
    )
    for row in forecast_df.where(col("metric") == "feed_dau").collect():
        assert row.forecast == pytest.approx(baseline_dau(row.date), rel=0.02)


@pytest.mark.parametrize(
    "model, columns",
    [
        (churn_risk, ["user_id", "probability"]),
        (forecast_week, ["metric", "date", "forecast"]),
    ],
)
def test_future_events_do_not_leak_into_predictions(spark, sample_dir, model, columns):
    event_dfs = read_feed_and_messages(spark, sample_dir)
    history_dfs = (df.where(col("date") < CUTOFF).repartition(3) for df in event_dfs)
    expected = collect_tuples(model(*event_dfs, CUTOFF).select(columns))
    assert_rows_equal(model(*history_dfs, CUTOFF).select(columns), expected)


def test_future_likes_do_not_leak_into_like_scores(spark, sample_dir):
    feed_df = read_feed(spark, sample_dir)
    no_future_likes_df = feed_df.where(
        (col("date") < CUTOFF) | (col("action") == "view")
    )
    score_dfs = (
        predict_like_probabilities(df, CUTOFF).drop("liked")
        for df in (feed_df, no_future_likes_df)
    )
    assert_rows_equal(next(score_dfs), collect_tuples(next(score_dfs)))


def test_segments_include_every_user_with_exact_counts(spark, any_dir):
    statement = """
        SELECT user_id, views, likes, messages, active_days FROM {{user_engagement_summary}}
    """
    rows = collect_tuples(queries.user_segments(spark, any_dir))
    assert sorted(row[:5] for row in rows) == sorted(
        run_reference_sql(any_dir, statement)
    )
    assert all(0 <= row[5] <= 4 for row in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_to_compact_clusters_and_write_profiles(
    spark, sample_root, tmp_path, scale
):
    table = np.array(
        collect_tuples(
            queries.user_segments(spark, str(sample_root / scale), str(tmp_path))
        )
    )
    points = np.log1p(table[:, 1:5])
    segments = table[:, 5]
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * total_sum_of_squares
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "segment_profiles.parquet")),
        [
            (segment, (segments == segment).sum(), *centroids[segment])
            for segment in range(5)
        ],
    )


@pytest.mark.parametrize("views", [(1, 1), (1, 2), (1, 2, 2, 3)])
def test_segments_handle_fewer_distinct_points_than_clusters(spark, tmp_path, views):
    rows = [
        make_feed_row(user, "2024-01-01")
        for user, count in enumerate(views)
        for _ in range(count)
    ]
    data_dir = write_data_dir(tmp_path, feed_actions=rows)
    users = sorted(queries.user_segments(spark, data_dir).collect())
    assert [user.segment for user in users] == [count - 1 for count in views]


def fit_reference_prior(posts) -> tuple[float, float]:
    """Return the beta-binomial MLE using Minka's slow but simple fixed-point iteration on exact sums."""
    viewers, likers = np.array(posts).T
    steps = np.arange(viewers.max())
    counts = likers, viewers - likers, viewers
    liked, not_liked, viewed = (
        (count[:, None] > steps).sum(axis=0) for count in counts
    )
    a = b = 1.0
    for _ in range(30_000):
        denominator = (viewed / (a + b + steps)).sum()
        a = a * (liked / (a + steps)).sum() / denominator
        b = b * (not_liked / (b + steps)).sum() / denominator
    return a, b


def test_smoothed_ctr_counts_distinct_viewers_and_likers(spark, any_dir):
    rows = collect_tuples(queries.smoothed_post_ctr(spark, any_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        run_reference_sql(any_dir, POST_AUDIENCES_SQL)
    )


def test_smoothed_ctr_scales_task_count_with_row_count(spark, settings, tmp_path):
    settings({"spark.daybrief.taskRows": "10"})
    rows = [make_feed_row(user, "2024-01-01", post=user % 2) for user in range(1500)]
    data_dir = write_data_dir(tmp_path, feed_actions=rows)

    def run_query() -> None:
        assert_rows_equal(
            queries.smoothed_post_ctr(spark, data_dir),
            [(0, 750, 0, 0.0), (1, 750, 0, 0.0)],
        )

    assert sum_task_metrics(spark, run_query, "numCompleteTasks")[0] >= 150


def test_smoothed_ctr_uses_maximum_likelihood_prior(spark, sample_dir):
    rows = collect_tuples(queries.smoothed_post_ctr(spark, sample_dir))
    a, b = fit_reference_prior([row[1:3] for row in rows])
    for _, viewers, likers, smoothed_ctr in rows:
        assert smoothed_ctr == pytest.approx((likers + a) / (viewers + a + b), rel=1e-4)


@pytest.mark.parametrize("a, b", [(0.1, 0.3), (40, 10)])
def test_prior_recovers_parameters_from_synthetic_data(spark, a, b):
    rng = np.random.default_rng(1)
    viewers = rng.geometric(0.02, 2000)
    posts = np.column_stack(
        [viewers, rng.binomial(viewers, rng.beta(a, b, 2000))]
    ).tolist()
    prior = fit_prior(spark.createDataFrame(posts, "viewers bigint, likers bigint"))
    fitted = prior.mean * prior.strength, (1 - prior.mean) * prior.strength
    assert fitted == pytest.approx(fit_reference_prior(posts), rel=1e-3)
    assert fitted == pytest.approx((a, b), rel=0.2)


@pytest.mark.parametrize(
    "posts",
    [
        [(5, 0), (9, 0)],
        [(5, 5)],
        [(10, 2), (20, 4)],
        [(1, 0), (1, 1), (1, 0)],
        [(3, 3), (8, 0)],
    ],
)
def test_prior_falls_back_to_overall_rate_without_finite_mle(spark, posts):
    prior = fit_prior(spark.createDataFrame(posts, "viewers bigint, likers bigint"))
    viewers, likers = map(sum, zip(*posts))
    assert prior.mean == likers / viewers and 0 < prior.strength < math.inf


def evaluate_recommendations(rows, data_dir: str) -> tuple[int, int]:
    """Validate recommendations by brute force; return model and popularity-baseline hit counts."""
    seen_posts = defaultdict(set)
    likers = defaultdict(set)
    holdout_likes = set()
    for user, post, is_training, liked in run_reference_sql(data_dir, INTERACTIONS_SQL):
        if is_training:
            seen_posts[user].add(post)
        if liked and is_training:
            likers[post].add(user)
        elif liked:
            holdout_likes.add((user, post))
    popular_posts = sorted(likers, key=lambda post: (-len(likers[post]), post))

    recommended = defaultdict(list)
    for user, rank, post, hit in sorted(rows):
        recommended[user].append(post)
        assert rank == len(recommended[user]) and hit == ((user, post) in holdout_likes)
        assert post in likers and post not in seen_posts[user]
    baseline_hits = 0
    for user in set().union(*likers.values()):
        unseen = [
            post
            for post in popular_posts[: len(seen_posts[user]) + 10]
            if post not in seen_posts[user]
        ][:10]
        posts = recommended.pop(user, [])
        assert len(set(posts)) == len(posts) == len(unseen)
        baseline_hits += sum((user, post) in holdout_likes for post in unseen)
    assert not recommended
    return sum(row[3] for row in rows), baseline_hits


def test_recommendations_are_complete_and_exclude_seen_posts(spark, any_dir):
    evaluate_recommendations(
        collect_tuples(queries.post_recommendations(spark, any_dir)), any_dir
    )


def test_recommendations_outperform_popularity_baseline(spark, large_sample_dir):
    rows = collect_tuples(queries.post_recommendations(spark, large_sample_dir))
    hits, baseline_hits = evaluate_recommendations(rows, large_sample_dir)
    assert hits > 10 * baseline_hits


def test_recommends_remaining_posts_when_nearly_all_are_seen(spark, tmp_path):
    rows = [make_feed_row(1, "2024-01-20", "like", post) for post in range(300)]
    rows += [make_feed_row(2, "2024-01-29", "like", post) for post in range(3, 300)]
    recommended_df = queries.post_recommendations(
        spark, write_data_dir(tmp_path, feed_actions=rows)
    )
    assert_rows_equal(
        recommended_df.select("user_id", "post_id"), [(2, 0), (2, 1), (2, 2)]
    )


def test_future_events_do_not_leak_into_recommendations(spark, awkward_dir):
    feed_df = read_feed(spark, awkward_dir)
    history_df = feed_df.where(col("date") < CUTOFF).repartition(3)
    assert_rows_equal(
        recommend_posts(history_df, CUTOFF),
        collect_tuples(recommend_posts(feed_df, CUTOFF)),
    )


def write_two_cluster_dataset(data_dir, timestamp: str) -> str:
    """Write a dataset where even user IDs like most even posts and odd IDs most odd posts."""
    rows = [
        make_feed_row(user, timestamp, "like", post)
        for user in range(120)
        for post in random.Random(user).sample(range(user % 2, 40, 2), 16)
    ]
    return write_data_dir(data_dir, feed_actions=rows)


def test_month_old_posts_are_still_ranked_by_taste_cluster(spark, tmp_path):
    recommended_df = recommend_posts(
        read_feed(spark, write_two_cluster_dataset(tmp_path, "2023-12-20")), CUTOFF, 1
    )
    assert (
        sum(row.user_id % 2 == row.post_id % 2 for row in recommended_df.collect())
        == 120
    )


def test_tighter_tolerance_barely_improves_taste_cluster_fit(spark, sample_dir):
    interactions_df = (
        read_feed(spark, sample_dir)
        .dropna(subset="post_id")
        .groupBy("user_id", "post_id")
        .agg(F.min("date").alias("date"), lit(1).alias("attention"))
    )
    with ScratchDir(spark, "tastes") as scratch:
        interactions_df = scratch.keep(interactions_df)
        hot_keys = HotKeys.find(interactions_df, "user_id"), HotKeys.find(
            interactions_df, "post_id"
        )
        reference_model = fit_taste_clusters(
            interactions_df, *hot_keys, scratch, tolerance=1e-3
        )
        assert (
            fit_taste_clusters(interactions_df, *hot_keys, scratch).fit
            > 0.93 * reference_model.fit
        )


def test_taste_clustering_does_not_shuffle_interactions_every_iteration(spark):
    interactions_df = spark.range(100_000).selectExpr(
        *("id div 100 AS user_id", "id * 7 % 401 AS post_id"),
        *("DATE '2024-01-01' AS date", "1 AS attention"),
    )
    hot_keys = HotKeys.find(interactions_df, "user_id"), HotKeys.find(
        interactions_df, "post_id"
    )
    with ScratchDir(spark, "tastes") as scratch:
        metrics = sum_task_metrics(
            spark,
            lambda: fit_taste_clusters(interactions_df, *hot_keys, scratch),
            "shuffleWriteRecords",
        )
    assert metrics[0] < 3 * interactions_df.count()


def test_recommendations_are_unchanged_when_top_candidates_are_all_seen(
    spark, tmp_path, monkeypatch
):
    feed_df = read_feed(spark, write_two_cluster_dataset(tmp_path, "2024-01-20"))
    expected = collect_tuples(recommend_posts(feed_df, CUTOFF, 2))
    monkeypatch.setattr(recommendations, "_LEADING", 1)
    assert_rows_equal(recommend_posts(feed_df, CUTOFF, 2), expected)


def test_logistic_regression_fits_small_sample_and_warns_on_single_class(spark):
    training_df = spark.range(6)
    probability = fit_logistic(training_df, [col("id")], col("id").isin(2, 4, 5))
    scores = [row[0] for row in training_df.select(probability).collect()]
    assert scores == sorted(scores) and scores[0] < 0.3 and scores[-1] > 0.7
    with pytest.warns(UserWarning, match="never occurs"):
        fit_logistic(training_df, [col("id")], lit(True))


def test_churn_trains_on_old_history(spark, tmp_path):
    """The only training signal is six months old: daily users stayed, one-time visitors churned."""
    history_start = start_of_day(CUTOFF - timedelta(182))
    last_week_start = start_of_day(CUTOFF - timedelta(7))
    rows = [
        make_feed_row(user, history_start + timedelta(day))
        for user in range(20)
        for day in range(28)
    ]
    rows += [make_feed_row(user, history_start) for user in range(20, 40)]
    rows += [make_feed_row(100, last_week_start + timedelta(day)) for day in range(7)]
    rows += [make_feed_row(101, last_week_start)]
    data_dir = write_data_dir(tmp_path, feed_actions=rows)
    daily_user, one_time_user = sorted(
        queries.churn_prediction(spark, data_dir).collect()
    )
    assert daily_user.probability < one_time_user.probability


def test_segmentation_warns_when_not_converged(spark, awkward_dir):
    with pytest.warns(UserWarning, match="may not have settled"):
        segment_users(*read_feed_and_messages(spark, awkward_dir), max_passes=1)


def write_ad_traffic_dataset(data_dir, ad_users_by_day: dict[int, int]) -> str:
    """Write growing organic traffic plus ten new ad users a day, overridden by ``ad_users_by_day``.

    Each user has two views on their first day, and every second user sends a message the next day.
    """
    feed_rows = []
    message_rows = []
    user_ids = iter(random.Random(1).sample(range(10**6), 5000))
    for day in range(1, 29):
        day_start = start_of_day(date(2024, 1, day))
        for source, count in (
            ("ads", ad_users_by_day.get(day, 10)),
            ("organic", 2 * day),
        ):
            for index, user in zip(range(count), user_ids):
                feed_rows += [make_feed_row(user, day_start, source=source)] * 2
                message_rows += [make_message_row(user, day_start + timedelta(1))] * (
                    index % 2
                )
    return write_data_dir(
        data_dir, feed_actions=feed_rows, message_actions=message_rows
    )


def test_detects_campaign_and_recovers_injected_lift(spark, tmp_path):
    rows = queries.campaign_impact(
        spark, write_ad_traffic_dataset(tmp_path, {20: 110, 21: 50})
    ).collect()
    assert {(row.campaign_start.day, row.campaign_end.day) for row in rows} == {
        (20, 21)
    }
    assert {(row.metric, row.date.day): row.added for row in rows if row.added} == {
        ("active_users", 20): 100,
        ("active_users", 21): 40 + 50,
        ("active_users", 22): 20,
        ("views", 20): 200,
        ("views", 21): 80,
        ("messages", 21): 50,
        ("messages", 22): 20,
    }
    assert all(row.actual == row.without_campaign + row.added for row in rows)
    totals = {row.metric: row.total_added for row in rows if row.date.day == 28}
    assert totals == {"active_users": 210, "views": 280, "messages": 70}


def test_baseline_ad_traffic_is_not_detected_as_campaign(spark, tmp_path, empty_dir):
    data_dir = write_ad_traffic_dataset(tmp_path, {})
    assert queries.campaign_impact(spark, data_dir).isEmpty()
    assert queries.campaign_impact(spark, empty_dir).isEmpty()
    explicit_campaign_df = queries.campaign_impact(
        spark, data_dir, Campaign(date(2024, 1, 15), date(2024, 1, 17))
    )
    assert {row.added for row in explicit_campaign_df.collect()} == {0}
    with pytest.raises(ValueError, match="days of history"):
        queries.campaign_impact(
            spark, data_dir, Campaign(date(2024, 1, 3), date(2024, 1, 3))
        )


def test_sample_campaign_lift_is_statistically_significant(spark, large_sample_dir):
    impact_df = queries.campaign_impact(spark, large_sample_dir)
    first_day_rows = impact_df.where(col("date") == col("campaign_start")).collect()
    assert len(first_day_rows) == 3 and all(
        row.added > 5 * row.standard_error for row in first_day_rows
    )


def test_weekend_peaks_at_high_volume_are_not_detected_as_campaign(spark):
    days = [date(2024, 1, day_of_month) for day_of_month in range(1, 29)]
    rows = [(day, day, 1_200_000 if day.weekday() >= 5 else 1_000_000) for day in days]
    cohorts_df = spark.createDataFrame(
        rows, "cohort date, date date, active_users bigint"
    )
    assert find_campaign(cohorts_df) is None
