"""Test helpers for building small data directories and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from daybrief import plain_sql

# Spark settings that force small inputs through the code paths used for large, skewed data.
LARGE_DATA_CONF = {
    "spark.daybrief.hotKeyRows": "5",
    "spark.daybrief.broadcastRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LINE_COLUMN_TYPES = {"line_id": _ID, "payload": _TEXT, "loaded_at": _TIME}

TABLE_SCHEMAS = {
    "feed_actions": {
        "user_id": _ID,
        "post_id": _ID,
        "action": _TEXT,
        "time": _TIME,
        "os": _TEXT,
        "source": _TEXT,
        "loaded_at": _TIME,
    },
    "message_actions": {
        "user_id": _ID,
        "receiver_id": _ID,
        "time": _TIME,
        "os": _TEXT,
        "loaded_at": _TIME,
    },
    "feed_lines": _LINE_COLUMN_TYPES,
    "message_lines": _LINE_COLUMN_TYPES,
    "report_runs": {
        "run_id": _ID,
        "report": _TEXT,
        "as_of": pa.date32(),
        "attempt": pa.int32(),
        "started_at": _TIME,
        "outcome": _TEXT,
    },
    "events": {"event_id": _ID, "ts": _TIME, "user_id": _ID, "event_type": _TEXT},
}


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_feed_row(
    user_id, time, action="view", post=1, os="iOS", source="ads", loaded=None
) -> tuple:
    return (
        user_id,
        post,
        action,
        parse_timestamp(time),
        os,
        source,
        parse_timestamp(loaded or time or "2024-01-01"),
    )


def make_message_row(user_id, time, receiver=0, os="iOS", loaded=None) -> tuple:
    return (
        user_id,
        receiver,
        parse_timestamp(time),
        os,
        parse_timestamp(loaded or time or "2024-01-01"),
    )


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = TABLE_SCHEMAS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to a data directory and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            data_dir / f"{table_name}.parquet", table_name, tables.pop(table_name, [])
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark's file names are unique, so any rewrite is detectable."""
    return {path for path in directory.rglob("*.parquet") if path.is_file()}


def sum_task_metrics(spark, action: Callable[[], object], *metrics: str) -> list[int]:
    """Run ``action`` and sum the given task metrics, such as ``inputRecords``, over all its jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return [sum(getattr(stage, metric)() for stage in stages) for metric in metrics]


def count_records_read(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of records its jobs read from files."""
    return sum_task_metrics(spark, action, "inputRecords")[0]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a query and return its rows, expanding ``{{name}}`` to the library's SQL of that name."""
    return collect_tuples(run_sql(data_dir, plain_sql.expand_placeholders(sql)))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    if isinstance(result, DataFrame):
        return [tuple(row) for row in result.collect()]
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual_rows = _sort_rows(collect_tuples(actual))
    expected_rows = _sort_rows(map(tuple, expected))
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or _rows_approx_equal(
            left, right
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_tuples(expected))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        a == b
        or (
            isinstance(a, float) and b is not None and math.isclose(a, b, abs_tol=1e-12)
        )
        for a, b in zip(left, right, strict=True)
    )
