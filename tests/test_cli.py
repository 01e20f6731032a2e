import pytest

from daybrief import plain_sql
from daybrief.cli import main
from daybrief.incremental.daily_metrics import DailyMetricsTable
from tests.support import (
    assert_matches_sql,
    run_reference_sql,
    make_feed_row,
    write_parquet_file,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, input_path, output_path, *options: str) -> None:
    assert (
        main(
            [
                *command.split(),
                "--input",
                str(input_path),
                "--output",
                str(output_path),
                *options,
            ]
        )
        == 0
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100 and all(line.endswith(".") for line in lines)


def test_report_from_incremental_tables_matches_report_from_raw_data(
    awkward_dir, tmp_path, capsys
):
    events_dir = tmp_path / "events"
    first_seen_dir = tmp_path / "first_seen"
    run("conform", awkward_dir, events_dir)
    run("first-seen", events_dir, first_seen_dir, "--since", "2024-01-20T00:00")
    run("first-seen", events_dir, first_seen_dir)
    capsys.readouterr()

    as_of_args = ("--as-of", "2024-01-27")
    run(
        "app-report",
        events_dir,
        tmp_path / "reports",
        *as_of_args,
        "--first-seen",
        str(first_seen_dir),
    )
    incremental_output = capsys.readouterr().out
    run("app-report", awkward_dir, tmp_path / "reports", *as_of_args)
    assert (
        incremental_output.startswith("Feed on 2024-01-26")
        and incremental_output == capsys.readouterr().out
    )


def test_morning_and_resumable_commands_print_the_same_digests(
    awkward_dir, tmp_path, capsys
):
    as_of_args = ("--as-of", "2024-01-27")
    store_args = ("--store", str(tmp_path / "store"))
    run(
        "morning",
        awkward_dir,
        tmp_path / "reports",
        *as_of_args,
        *store_args,
        "--delivery",
        "first",
    )
    morning_output = capsys.readouterr().out
    run("app-report", awkward_dir, tmp_path / "reports", *as_of_args, "--resumable")
    assert (
        morning_output.startswith("Feed on 2024-01-26")
        and morning_output == capsys.readouterr().out
    )


def test_table_commands(spark, awkward_dir, tmp_path):
    run("daily-metrics", awkward_dir, tmp_path / "metrics")
    metrics_df = DailyMetricsTable(spark, str(tmp_path / "metrics")).read()
    assert_matches_sql(
        metrics_df, awkward_dir, plain_sql.load_statement("daily_metrics_upsert")
    )

    run("user-days", awkward_dir, tmp_path / "days")
    run("user-days", awkward_dir, tmp_path / "days", "--since", "2024-02-01")
    run("backfill", awkward_dir, tmp_path / "missed")
    run("load messenger", awkward_dir, tmp_path)
    run("query daily_posts", awkward_dir, tmp_path / "posts")
    sql_by_table = {
        "days": "FROM {{user_day_refresh}}",
        "missed": "FROM {{report_backfill}}",
        "message_actions.parquet": "FROM {{load_message_lines}} WHERE status = 'ok'",
        "posts": "FROM {{daily_posts}}",
    }
    for table, sql in sql_by_table.items():
        stored_df = spark.read.parquet(str(tmp_path / table))
        assert stored_df.count() == len(run_reference_sql(awkward_dir, sql))


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    for user_id in (1, 2):
        path = tmp_path / "inbox" / "feed_actions.parquet" / f"{user_id}.parquet"
        write_parquet_file(path, "feed_actions", [make_feed_row(user_id, "2024-01-01")])
        run("stream feed-daily", tmp_path / "inbox", tmp_path / "live")
    (row,) = spark.read.parquet(str(tmp_path / "live" / "summary")).collect()
    assert (row.dau, row.views) == (2, 2)


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("feed-report --input {tmp}/none --output {tmp}/out", "does not exist"),
        ("feed-report --input {data} --output {tmp}/out --days 0", "at least one day"),
        (
            "app-report --input {data} --output {tmp}/out --first-seen {tmp}/none",
            "no first-seen",
        ),
        ("conform --input {data} --output file:{data}/", "must differ from the input"),
        ("query daily_posts --input {data} --as-of 2024-01-01", "takes no --as-of"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    empty_dir, tmp_path, capsys, command, complaint
):
    assert main(command.format(tmp=tmp_path, data=empty_dir).split()) == 1
    assert complaint in capsys.readouterr().err
