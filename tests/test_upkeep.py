"""Expiry and erasure take out exactly what they should, wherever a run stops."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from daybrief.cli import main
from daybrief.plans.morning import run_daily_pipeline
from daybrief.sources.events import read_table
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from daybrief.storage.parts import PartitionedTable
from daybrief.upkeep.erasure import erase_users, find_lapsed_users
from daybrief.upkeep.expiry import build_daily_history, expire_events
from daybrief.upkeep.store import Delivery, PersistentStore
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    parse_timestamp,
    list_parquet_files,
    day,
    make_feed_row,
    make_message_row,
    count_records_read,
    sum_task_metrics,
    collect_tuples,
    write_data_dir,
)

AS_OF = date(2024, 1, 31)
CUTOFF = parse_timestamp("2024-01-24")
GONE, RETURNING, STAYING = 101, 102, 103


def delivery(spark, name: str, feed=(), messages=()) -> Delivery:
    tables = ((FEED_ACTIONS, feed), (MESSAGE_ACTIONS, messages))
    frames = (
        spark.createDataFrame(make_arrow_table(s.name, rows), s.ddl)
        for s, rows in tables
    )
    return Delivery(name, *frames)


def write_delivery(spark, folder, feed=(), messages=()) -> Delivery:
    inbox = write_data_dir(folder, feed_actions=feed, message_actions=messages)
    tables = (
        read_table(spark, inbox, schema) for schema in (FEED_ACTIONS, MESSAGE_ACTIONS)
    )
    return Delivery(folder.name, *tables)


def read_values_on_disk(folder, *columns: str) -> set:
    """What any Parquet file under a folder holds in these columns, whether it is live or not."""
    rows = (
        row
        for path in list_parquet_files(folder)
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    return {
        row.get(column) for row in rows if "cutoff" not in row for column in columns
    } - {None}


@pytest.fixture
def store(spark, tmp_path) -> PersistentStore:
    feed = [
        make_feed_row(GONE, "2024-01-05"),
        make_feed_row(GONE, None),
        make_feed_row(RETURNING, "2024-01-10", "like", post=2, os="Android"),
        *[make_feed_row(STAYING, "2024-01-10", os="Android")] * 2,
        make_feed_row(RETURNING, "2024-01-24"),
    ]
    messages = [
        make_message_row(STAYING, "2024-01-10", GONE),
        make_message_row(None, "2024-01-11", GONE),
        make_message_row(STAYING, "2024-01-24", RETURNING),
    ]
    store = PersistentStore(spark, str(tmp_path))
    store.receive(delivery(spark, "first", feed, messages))
    return store


def collect_daily_history(store: PersistentStore) -> dict[str, tuple]:
    return {
        str(when): tuple(counts)
        for when, *counts in collect_tuples(build_daily_history(store))
    }


def test_expiry_survives_a_stop_spares_later_days_and_absorbs_late_rows(
    spark, store, tmp_path, monkeypatch
):
    def die(*_arguments, **_options):
        raise OSError("job died")

    before = collect_daily_history(store)
    recent = list_parquet_files(tmp_path / "feed_actions.parquet/date=2024-01-24")
    assert before["2024-01-10"] == (4, 2, 2, 2, 1, 0, 2, 2, 1, 1, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="job died"):
        patch.setattr(PartitionedTable, "rewrite", die)
        expire_events(store, AS_OF)
    assert collect_daily_history(store) == before

    store.receive(
        delivery(spark, "late", [make_feed_row(STAYING, "2024-01-10", post=3)])
    )
    assert main(["expire", "--store", str(tmp_path), "--as-of", str(AS_OF)]) == 0
    assert collect_daily_history(store) == {
        "2024-01-05": (0, *before["2024-01-05"][1:]),
        "2024-01-10": (0, 2, 3, 3, 1, 1, 1, 2, 1, 1, 1),
        "2024-01-24": before["2024-01-24"],
    }
    for table in ("feed_actions", "message_actions"):
        assert read_values_on_disk(tmp_path / f"{table}.parquet", "time") == {CUTOFF}
    assert read_table(spark, str(tmp_path), FEED_ACTIONS).count() == 1

    stored = list_parquet_files(tmp_path)
    expire_events(store, AS_OF)
    assert recent <= stored == list_parquet_files(tmp_path)
    with pytest.raises(ValueError, match="now expired"):
        run_daily_pipeline(
            delivery(spark, "none"), str(tmp_path), f"{tmp_path}/out", date(2024, 1, 30)
        )


def test_nothing_expires_if_a_summary_misses_a_row(store, tmp_path, monkeypatch):
    put = store.senders.put
    raw = list_parquet_files(tmp_path)
    monkeypatch.setattr(store.senders, "put", lambda rows: put(rows.limit(0)))
    with pytest.raises(
        RuntimeError, match="does not account for the 1 rows that first brought"
    ):
        expire_events(store, AS_OF)
    assert raw <= list_parquet_files(tmp_path)


def test_erasure_leaves_no_copy_and_scrubs_later_deliveries(
    spark, store, tmp_path, monkeypatch
):
    assert collect_tuples(find_lapsed_users(store, day("2024-01-17"))) == [(GONE,)]
    users = spark.createDataFrame(
        [(GONE,), (GONE,), (RETURNING,), (None,)], "user_id long"
    )
    unaffected = list_parquet_files(tmp_path / "feed_actions.parquet/date=2024-01-24")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="erased users remain"
    ):
        patch.setattr(store.messages.table, "rewrite", lambda counts, remaining: None)
        erase_users(store, users, CUTOFF)
    erase_users(store, users, CUTOFF)
    assert unaffected <= list_parquet_files(tmp_path)

    feed = [
        make_feed_row(GONE, "2024-01-04"),
        make_feed_row(RETURNING, "2024-01-23 23:59:59"),
    ]
    store.receive(
        delivery(spark, "late", feed, [make_message_row(STAYING, None, GONE)])
    )
    assert read_values_on_disk(tmp_path, "user_id", "receiver_id") == {
        RETURNING,
        STAYING,
    }
    assert sorted(collect_tuples(store.first_seen.start_dates())) == [
        (RETURNING, "ads", day("2024-01-24")),
        (STAYING, "ads", day("2024-01-10")),
    ]
    sent = store.messages.events().orderBy("time").select("receiver_id")
    assert (
        collect_tuples(sent) == [(None,), (RETURNING,)]
        and store.messages.quarantined().count() == 2
    )


def test_erasure_reaches_the_summaries_of_expired_days(
    spark, store, tmp_path, tmp_path_factory
):
    users, metrics = (str(tmp_path_factory.mktemp("outside") / name) for name in "ab")
    spark.createDataFrame([(GONE,)], "user_id int").write.parquet(users)
    expire_events(store, AS_OF)
    assert (
        main(
            [
                "erase",
                "--store",
                str(tmp_path),
                "--users",
                users,
                "--cutoff",
                str(CUTOFF),
            ]
        )
        == 0
    )
    assert GONE not in read_values_on_disk(tmp_path, "user_id", "receiver_id")
    assert main(["history", "--store", str(tmp_path), "--output", metrics]) == 0
    audience = spark.read.parquet(metrics).select("date", "feed_dau", "new_users")
    assert sorted(collect_tuples(audience)) == [
        (day("2024-01-10"), 2, 2),
        (day("2024-01-24"), 1, 0),
    ]


def test_scrubbing_shuffles_only_rows_that_may_be_covered(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    record = PersistentStore(spark, str(tmp_path)).erasures
    record.add(spark.range(100).toDF("user_id"), CUTOFF)
    rows = spark.range(20_000).selectExpr(
        "id AS user_id",
        "19999 - id AS receiver_id",
        "TIMESTAMP_NTZ '2024-01-01' AS time",
    )

    def scrub() -> None:
        counts = record.scrub(rows).selectExpr("count(*)", "count(receiver_id)")
        assert collect_tuples(counts) == [(19_900, 19_800)]

    assert sum_task_metrics(spark, scrub, "shuffleWriteRecords")[0] < 5000


def test_erasure_and_later_deliveries_scan_their_rows_few_times(spark, tmp_path):
    size = 5000
    store = PersistentStore(spark, str(tmp_path / "store"))
    messages = [make_message_row(n % 50, "2024-01-10", n % 49) for n in range(size)]
    first, late = (
        write_delivery(spark, tmp_path / name, [], messages) for name in "ab"
    )
    store.receive(first)
    users = spark.range(1).toDF("user_id")
    assert (
        count_records_read(spark, lambda: erase_users(store, users, CUTOFF))
        < 5.5 * size
    )
    assert count_records_read(spark, lambda: store.receive(late)) < 3.5 * size
    assert store.messages.events().count() == 2 * (size - size // 50)


@pytest.mark.parametrize("is_late", [False, True])
def test_erasure_treats_null_and_repeated_rows_alike_whenever_they_come(
    spark, as_if_large, tmp_path, is_late
):
    store = PersistentStore(spark, str(tmp_path))
    people = (GONE, STAYING, None)
    times = parse_timestamp("2024-01-23 23:59:59"), CUTOFF, None
    sent = [(user, time, to) for user in people for time in times for to in people] * 2
    steps = [
        lambda: store.receive(
            delivery(spark, "odd", [], [make_message_row(*row) for row in sent])
        ),
        lambda: erase_users(
            store, spark.createDataFrame([(GONE,)], "user_id long"), CUTOFF
        ),
    ]
    for step in reversed(steps) if is_late else steps:
        step()

    left = [
        (user, time, None if to == GONE and time != CUTOFF else to)
        for user, time, to in sent
        if user != GONE or time == CUTOFF
    ]
    for table, is_event in (
        (store.messages.table, True),
        (store.messages.quarantine, False),
    ):
        stored = table.read().select("user_id", "time", "receiver_id")
        assert_rows_equal(
            stored, [row for row in left if (None not in row[:2]) == is_event]
        )


def test_first_days_are_found_anew_from_each_users_own_cutoff(spark, tmp_path):
    store = PersistentStore(spark, str(tmp_path))
    times = ("01-05", "01-10 13:00", "01-25")
    feed = [
        make_feed_row(user, f"2024-{time}")
        for user in (GONE, RETURNING)
        for time in times
    ]
    store.receive(delivery(spark, "first", feed))
    noon = parse_timestamp("2024-01-10 12:00")
    store.erasures.add(spark.createDataFrame([(RETURNING,)], "user_id long"), noon)
    erase_users(store, spark.createDataFrame([(GONE,)], "user_id long"), CUTOFF)
    expected = [(GONE, "ads", day("2024-01-25")), (RETURNING, "ads", day("2024-01-10"))]
    assert_rows_equal(store.first_seen.start_dates(), expected)


def test_a_delivery_and_the_history_scan_the_events_few_times(spark, tmp_path):
    size = 5000
    store = PersistentStore(spark, str(tmp_path / "store"))
    assert collect_daily_history(store) == {}
    feed = [
        make_feed_row(n % 10, "2024-01-10", post=None, source=None) for n in range(size)
    ]
    first = write_delivery(spark, tmp_path / "first", feed)
    assert count_records_read(spark, lambda: store.receive(first)) < 4.5 * size
    assert count_records_read(spark, lambda: collect_daily_history(store)) < 3.5 * size
    assert collect_daily_history(store) == {
        "2024-01-10": (size, 10, 0, size, 0, 10, 0, 10, 0, 0, 0)
    }


@pytest.mark.parametrize("user", [None, GONE])
def test_rows_that_are_not_stored_do_not_make_first_days_look_current(
    spark, tmp_path, user
):
    store = PersistentStore(spark, str(tmp_path))
    if user:
        store.erasures.add(spark.createDataFrame([(user,)], "user_id long"), CUTOFF)
    feed = [make_feed_row(STAYING, "2024-01-10"), make_feed_row(user, "2024-01-20")]
    store.receive(first := delivery(spark, "first", feed))
    store.first_seen.require_current(store.feed.events())
    with pytest.raises(ValueError, match="is behind"):
        store.first_seen.require_current(first.feed_rows)
