"""Property-based tests of report table invariants on arbitrary events."""

from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from daybrief.plans import reports
from daybrief.sources.events import normalize_feed_events, normalize_message_events
from tests.support import make_arrow_table

AS_OF = date(2024, 1, 10)

ids = st.none() | st.integers(0, 5)
timestamp_strategy = st.datetimes(datetime(2024, 1, 1), datetime(2024, 1, 12))
os_strategy = st.sampled_from(["iOS", "Android", "web", "", None])
action_strategy = st.sampled_from(["view", "like", "View", None])
source_strategy = st.sampled_from(["ads", "organic", "referral", None])

feed_row_strategy = st.tuples(
    ids,
    ids,
    action_strategy,
    st.none() | timestamp_strategy,
    os_strategy,
    source_strategy,
    timestamp_strategy,
)
message_row_strategy = st.tuples(
    ids, ids, st.none() | timestamp_strategy, os_strategy, timestamp_strategy
)
given_event_histories = given(
    st.lists(feed_row_strategy, min_size=40),
    st.lists(message_row_strategy, min_size=40),
)
fast_settings = settings(max_examples=6, deadline=None, database=None)


def collect_report_tables(spark, feed_rows, message_rows, partitions=1) -> list[dict]:
    feed_df = normalize_feed_events(
        spark.createDataFrame(make_arrow_table("feed_actions", feed_rows))
    )
    messages_df = normalize_message_events(
        spark.createDataFrame(make_arrow_table("message_actions", message_rows))
    )
    feed_df = feed_df.repartition(partitions)
    messages_df = messages_df.repartition(partitions)
    report_dfs = (
        reports.build_feed_report(feed_df, AS_OF, how="left"),
        reports.build_messenger_report(messages_df, AS_OF),
        reports.count_cross_service_users(feed_df, messages_df, AS_OF),
    )
    return [{row.date: row for row in df.collect()} for df in report_dfs]


@fast_settings
@given_event_histories
def test_user_breakdowns_never_exceed_dau(spark, feed_rows, message_rows):
    feed, messenger, overlap = collect_report_tables(spark, feed_rows, message_rows)
    for row in [*feed.values(), *messenger.values()]:
        assert row.ios_users + row.android_users <= row.dau
    for row in feed.values():
        assert max(row.ads_traffic, row.organic_traffic) <= row.new_users <= row.dau
    for day, row in overlap.items():
        assert 0 < row.active_users <= min(feed[day].dau, messenger[day].dau)


@fast_settings
@given_event_histories
def test_reports_are_invariant_to_row_order_partitioning_and_future_events(
    spark, feed_rows, message_rows
):
    def get_reversed_history(rows, time_index):
        timestamped_rows = (row for row in reversed(rows) if row[time_index])
        return [row for row in timestamped_rows if row[time_index].date() < AS_OF]

    actual = collect_report_tables(
        spark,
        get_reversed_history(feed_rows, 3),
        get_reversed_history(message_rows, 2),
        partitions=5,
    )
    assert actual == collect_report_tables(spark, feed_rows, message_rows)
