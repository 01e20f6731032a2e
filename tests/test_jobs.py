"""Test publishing, backfilling and restarting reports."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from daybrief.plans import queries
from tests.support import assert_rows_equal, collect_tuples

AS_OF = date(2024, 1, 31)


def test_backfill_is_idempotent_and_preserves_other_partitions(
    spark, awkward_dir, tmp_path
):
    other_partition = tmp_path / "report=feed" / "as_of=2020-01-01"
    other_partition.mkdir(parents=True)
    expected = collect_tuples(
        queries.report_backfill(spark, awkward_dir, output_dir=str(tmp_path))
    )
    rerun_df = queries.report_backfill(spark, awkward_dir, output_dir=str(tmp_path))
    assert expected and other_partition.exists()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select(*rerun_df.columns), expected
    )


class FlakyStage:
    """A stage that fails a given number of times before succeeding."""

    def __init__(self, compute, failures):
        self.compute = compute
        self.failures = failures
        self.calls = 0

    def __call__(self):
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError("stage failed")
        return self.compute()
