"""Test parsing and loading. All payloads, valid or corrupt, are synthetic."""

from datetime import date, datetime

import pytest

from daybrief.ingest import queries
from daybrief.ingest.loading import LineLoader
from daybrief.ingest.parsing import FEED_JSON, MESSAGE_TSV, parse_lines
from daybrief.plans.queries import feed_report
from daybrief.sources.events import read_table
from daybrief.sources.schemas import FEED_ACTIONS, FEED_LINES
from tests.support import (
    assert_rows_equal,
    make_feed_row,
    sum_task_metrics,
    collect_tuples,
    write_data_dir,
)

NOON = datetime(2024, 1, 25, 12)
TIME_JSON_FIELD = '"time": "2024-01-25 12:00:00"'

JSON_PAYLOADS_BY_STATUS = {
    "ok": [
        f'{{"user_id": {user}, {TIME_JSON_FIELD}}}'
        for user in ("1", "0", '"007"', '"\\u0031"', "9" * 18, '1, "unparsed": "x"')
    ],
    "bad_user": [
        "{}",
        f'{{"USER_ID": 1, {TIME_JSON_FIELD}}}',
        f'{{"inner": {{"user_id": 1}}, {TIME_JSON_FIELD}}}',
        *(
            f'{{"user_id": {user}, {TIME_JSON_FIELD}}}'
            for user in ("null", "-0", "-1", "1.0", "1e3", "true", "[1]", "9" * 19)
        ),
        *(
            f'{{"user_id": "{user}", {TIME_JSON_FIELD}}}'
            for user in ("", " 1", "1\\n", "+1", "١")
        ),
    ],
    "bad_time": [
        '{"user_id": 1}',
        '{"user_id": 1, "time": 1706184000}',
        *(
            f'{{"user_id": 1, "time": "{time}"}}'
            for time in (
                "2023-02-29 12:00:00",
                "2024-01-25 24:00:00",
                "2024-01-25 23:59:60",
                "0000-01-01 00:00:00",
                "2024-01-25T12:00:00",
                "2024-1-25 12:00:00",
                "2024-01-25 12:00:00\\n",
                "2024-01-25",
            )
        ),
    ],
    "malformed": [
        None,
        "",
        " ",
        "null",
        "12",
        "some words",
        f'[{{"user_id": 1, {TIME_JSON_FIELD}}}]',
        f'{{"user_id": 1, {TIME_JSON_FIELD}',
        f'{{"user_id": 1, {TIME_JSON_FIELD},}}',
        f'{{"user_id": 01, {TIME_JSON_FIELD}}}',
        f'{{"user_id": 1, {TIME_JSON_FIELD}, "extra": NaN}}',
        f'{{"user_id": 1, {TIME_JSON_FIELD}, "extra": {{"a": 1}}',
    ],
}


def lines(spark, payloads, first_id=0):
    rows = [
        (line_id, payload, NOON) for line_id, payload in enumerate(payloads, first_id)
    ]
    return spark.createDataFrame(rows, FEED_LINES.ddl)


def parse_payloads(spark, export_format, payloads):
    parsed_df = parse_lines(lines(spark, payloads), export_format).orderBy("line_id")
    return collect_tuples(parsed_df.select("status", *export_format.fields))


@pytest.mark.parametrize("status", JSON_PAYLOADS_BY_STATUS)
def test_json_parse_status(spark, status):
    payloads = JSON_PAYLOADS_BY_STATUS[status]
    statuses = [row[0] for row in parse_payloads(spark, FEED_JSON, payloads)]
    assert dict(zip(payloads, statuses, strict=True)) == dict.fromkeys(payloads, status)


def test_json_fields_are_decoded_without_truncation_or_trimming(spark):
    padding = "x" * 100_000
    payloads = [
        f'{{"trace": "{padding}", "os": " i\\u004fS", "post_id": "0", "user_id": "08", {TIME_JSON_FIELD}}}',
        f'{{"user_id": 1, "post_id": -3, "action": "", "source": "{padding}", {TIME_JSON_FIELD}}}',
        '{"user_id": 1, "post_id": 2, "action": "view", "time": "soon"}',
    ]
    assert parse_payloads(spark, FEED_JSON, payloads) == [
        ("ok", 8, 0, None, NOON, " iOS", None),
        ("ok", 1, None, "", NOON, None, padding),
        ("bad_time", None, None, None, None, None, None),
    ]


def test_tsv_fields_are_parsed_literally(spark):
    null_fields = (None, None, None, None)
    cases = {
        f'1\t2\t{NOON}\t"iOS': ("ok", 1, 2, NOON, '"iOS'),
        f"1\tgroup\t{NOON}\t": ("ok", 1, None, NOON, ""),
        f"01\t\\N\t{NOON}\t\\N": ("ok", 1, None, NOON, None),
        f"1\t2\t{NOON}\t\\N\n": ("ok", 1, 2, NOON, "\\N\n"),
        "user_id\treceiver_id\ttime\tos": ("bad_user", *null_fields),
        "1\t2\t\\N\tiOS": ("bad_time", *null_fields),
        f"1\t2\t{NOON}": ("malformed", *null_fields),
        f"1\t2\t{NOON}\tiOS\t": ("malformed", *null_fields),
        None: ("malformed", *null_fields),
    }
    assert parse_payloads(spark, MESSAGE_TSV, cases) == list(cases.values())


def test_overlapping_loads_are_deduplicated_by_line_id(spark, tmp_path):
    valid_payload = JSON_PAYLOADS_BY_STATUS["ok"][0]
    loader = LineLoader(spark, str(tmp_path), FEED_JSON)
    first_df = lines(spark, [valid_payload, "junk", valid_payload])
    for batch_df in (
        first_df.union(first_df),
        first_df,
        lines(spark, ["junk", valid_payload, valid_payload, None], first_id=1),
    ):
        loader.load(batch_df)

    assert sorted(row.line_id for row in loader.events.read().collect()) == [0, 2, 3]
    assert_rows_equal(
        loader.rejected(),
        [(1, "malformed", "junk", NOON), (4, "malformed", None, NOON)],
    )
    assert (tmp_path / "feed_actions.parquet" / "date=2024-01-25").is_dir()


def test_retry_completes_load_that_failed_between_writes(spark, tmp_path, monkeypatch):
    loader = LineLoader(spark, str(tmp_path), FEED_JSON)
    batch_df = lines(spark, [JSON_PAYLOADS_BY_STATUS["ok"][0], "junk"])
    original_append = loader.events.append

    def append_then_fail(df):
        original_append(df)
        raise OSError("job died")

    with monkeypatch.context() as patch:
        patch.setattr(loader.events, "append", append_then_fail)
        with pytest.raises(OSError, match="job died"):
            loader.load(batch_df)
    loader.load(batch_df)
    assert_rows_equal(
        loader.ledger().select("line_id", "status"), [(0, "ok"), (1, "malformed")]
    )


def test_conform_events_is_idempotent_and_preserves_report(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    inventory = collect_tuples(queries.conform_events(spark, awkward_dir, output_dir))
    assert_rows_equal(queries.conform_events(spark, awkward_dir, output_dir), inventory)
    assert collect_tuples(feed_report(spark, output_dir)) == collect_tuples(
        feed_report(spark, awkward_dir)
    )

    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/feed_actions.parquet")
    assert {row.reason for row in quarantine_df.collect()} == {"null_user", "null_time"}
    written_df = read_table(spark, output_dir, FEED_ACTIONS).union(
        FEED_ACTIONS.conform(quarantine_df)
    )
    assert_rows_equal(
        written_df, collect_tuples(read_table(spark, awkward_dir, FEED_ACTIONS))
    )


def test_deduplication_keeps_earliest_load_time(spark, tmp_path):
    rows = [
        make_feed_row(1, NOON, os=None, loaded=f"2024-01-{day}") for day in (28, 26, 27)
    ]
    data_dir = write_data_dir(tmp_path / "in", feed_actions=rows)
    queries.duplicate_impact(spark, data_dir, str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out" / "feed_actions.parquet"))
    assert collect_tuples(stored_df) == [(*rows[1], 3, date(2024, 1, 25))]


def test_deduplication_task_count_scales_with_row_count(spark, settings, tmp_path):
    settings({"spark.daybrief.taskRows": "10"})
    data_dir = write_data_dir(
        tmp_path, feed_actions=[make_feed_row(n % 900, NOON) for n in range(1500)]
    )

    def run_query() -> None:
        impact_df = queries.duplicate_impact(spark, data_dir)
        assert collect_tuples(impact_df.select("removed", "unique_views")) == [
            (600, 900)
        ]

    assert sum_task_metrics(spark, run_query, "numCompleteTasks")[0] >= 150
