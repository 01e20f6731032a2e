"""Check the physical plan properties that queries need to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from daybrief.analytics import queries as analytics
from daybrief.catalog import discover_queries
from daybrief.ingest.queries import conform_events
from daybrief.plans import queries as plans
from tests.support import (
    make_feed_row,
    make_message_row,
    count_records_read,
    write_data_dir,
)

DECLARATIVE_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[1]
    in ("plans", "operators", "analytics", "estimates")
}


@pytest.fixture(autouse=True)
def untruncated_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def parse_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, awkward_dir, name
):
    plan = get_executed_plan(DECLARATIVE_QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_feed_report_prunes_columns_and_avoids_sort_aggregate_and_expand(
    spark, sample_dir
):
    plan = get_executed_plan(plans.feed_report(spark, sample_dir))
    assert [
        columns - {"user_id", "time"} for columns in parse_scanned_columns(plan)
    ] == [
        {"action", "os"},
        {"post_id"},
        {"source"},
    ]
    assert not re.search("SortAggregate|Expand", plan)


def test_report_prunes_date_partitions_outside_window(spark, awkward_dir, tmp_path):
    conform_events(spark, awkward_dir, str(tmp_path))
    report_df = plans.feed_daily(spark, str(tmp_path))
    files_outside_window = [
        path
        for partition_dir in (tmp_path / "feed_actions.parquet").glob("date=*")
        if not "date=2024-01-24" <= partition_dir.name <= "date=2024-01-30"
        for path in partition_dir.rglob("*.parquet")
    ]
    assert files_outside_window
    for path in files_outside_window:
        path.write_text("Corrupted on purpose for this test: opening it would fail.")
    assert report_df.collect() == plans.feed_daily(spark, awkward_dir).collect()


def test_cross_service_users_plan_has_no_join(spark, sample_dir):
    assert "Join" not in get_executed_plan(plans.cross_service_users(spark, sample_dir))


def test_top_posts_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(analytics.top_posts_daily(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_like_attribution_shuffles_once_without_hot_keys(spark, sample_dir):
    assert (
        get_executed_plan(analytics.like_attribution(spark, sample_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_like_attribution_shuffles_once_for_heavy_user_with_few_events_per_post(
    spark, settings, tmp_path
):
    settings({"spark.daybrief.hotKeyRows": "50"})
    rows = [
        make_feed_row(1, "2024-01-01", ("view", "like")[n % 2], post=n // 2)
        for n in range(200)
    ]
    likes_df = analytics.like_attribution(
        spark, write_data_dir(tmp_path, feed_actions=rows)
    )
    assert get_executed_plan(likes_df).count("Exchange") == 1
    assert [row.delay_seconds for row in likes_df.collect()] == [0] * 100


@pytest.mark.parametrize(
    "query",
    [analytics.post_lifecycle, analytics.like_attribution, analytics.reply_times],
)
def test_timeline_queries_with_hot_keys_scan_raw_events_twice(
    spark, as_if_large, tmp_path, query
):
    """Most rows have a null user ID, so they count toward raw scans but not intermediate reads."""
    users = [1] * 20 + [None] * 9980
    feed_rows = [make_feed_row(user, "2024-01-01") for user in users]
    message_rows = [make_message_row(user, "2024-01-01") for user in users]
    data_dir = write_data_dir(
        tmp_path, feed_actions=feed_rows, message_actions=message_rows
    )
    assert (
        count_records_read(spark, lambda: query(spark, data_dir).collect())
        // len(users)
        == 2
    )
