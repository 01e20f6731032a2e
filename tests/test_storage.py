from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybrief.storage import files
from daybrief.storage.keyed_log import KeyedLog
from daybrief.storage.scratch import (
    ScratchDir,
    enclosure,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from daybrief.storage.tables import DatePartitionedTable
from tests.support import assert_rows_equal, list_parquet_files

TABLE_DDL = "key string, amount bigint, date date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


@pytest.fixture
def table(spark, tmp_path) -> DatePartitionedTable:
    table = DatePartitionedTable(spark, str(tmp_path), TABLE_DDL)
    rows = [("a", 1, MONDAY), (None, 2, TUESDAY), ("c", 3, FRIDAY)]
    table.append(spark.createDataFrame(rows, TABLE_DDL))
    return table


def add_ten_to_amounts(table: DatePartitionedTable, load_id: str) -> None:
    table.rewrite_once(
        load_id, lambda _: table.read().withColumn("amount", col("amount") + 10)
    )


def read_amounts(table: DatePartitionedTable) -> list[int]:
    return sorted(row.amount for row in table.read().collect())


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "new"), TABLE_DDL)
    assert table.read().columns == ["key", "amount", "date"]
    assert table.read().isEmpty() and table.read([MONDAY]).isEmpty()


def test_rewrite_is_idempotent_per_load(table):
    for load_id in ("first", "second", "first"):
        add_ten_to_amounts(table, load_id)
    assert read_amounts(table) == [21, 22, 23]


def test_upsert_matches_null_keys_moves_rows_and_skips_unaffected_partitions(
    spark, table, tmp_path
):
    original_files = list_parquet_files(tmp_path / f"date={FRIDAY}")
    rows = [("a", 1, MONDAY, True), ("a", 5, TUESDAY, False), (None, 7, TUESDAY, False)]
    changes_df = spark.createDataFrame(rows, f"{TABLE_DDL}, removed boolean")
    table.upsert_once("move", ["key"], lambda _: changes_df)
    assert_rows_equal(
        table.read(), [("a", 5, TUESDAY), (None, 7, TUESDAY), ("c", 3, FRIDAY)]
    )
    assert original_files == list_parquet_files(tmp_path / f"date={FRIDAY}")


@pytest.mark.parametrize("later_loads", [["first", "second"], ["second", "first"]])
def test_interrupted_partition_overwrite_resumes_without_reapplying_load(
    table, monkeypatch, later_loads
):
    replace_days = table.replace_days

    def fail_after_first_partition(df):
        replace_days(df.filter(col("date") == MONDAY))
        raise OSError("job died")

    with monkeypatch.context() as patch:
        patch.setattr(table, "replace_days", fail_after_first_partition)
        with pytest.raises(OSError, match="job died"):
            add_ten_to_amounts(table, "first")
    assert read_amounts(table) == [2, 3, 11]

    for load_id in later_loads:
        add_ten_to_amounts(table, load_id)
    assert read_amounts(table) == [21, 22, 23]


def test_rejects_path_traversal_in_load_name(table):
    with pytest.raises(ValueError, match="load name"):
        add_ten_to_amounts(table, "../elsewhere")


def test_keyed_log_compacts_and_recovers_from_failure_before_each_commit(
    spark, tmp_path, monkeypatch
):
    def sum_amounts_by_id(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    def fail_commit(_spark, _path):
        raise OSError("job died")

    log = KeyedLog(
        spark,
        str(tmp_path),
        "id bigint, amount bigint",
        col("id") % 100,
        sum_amounts_by_id,
    )
    batch_sizes = [300, 5, 5, 0, 40, 200]
    for index, size in enumerate(batch_sizes):
        batch_df = spark.range(size).withColumn("amount", lit(1).cast("long"))
        with monkeypatch.context() as patch, pytest.raises(OSError, match="job died"):
            patch.setattr(files, "mark", fail_commit)
            log.add(f"load-{index}", batch_df)
        log.add(f"load-{index}", batch_df)
        log.add(f"load-{index}", batch_df)

    expected = [(key, sum(key < size for size in batch_sizes)) for key in range(300)]
    assert_rows_equal(log.read(), expected)
    assert_rows_equal(log.lookup(spark.range(0, 400, 2), ["id"]), expected[::2])
    assert len(list(tmp_path.iterdir())) < len(batch_sizes)


def test_scratch_dir_deletes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with ScratchDir(spark, "work", parent=str(tmp_path)) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub session, since a running one cannot change its master or checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_enclosure_deletes_all_scratch_data_on_failure(spark):
    with pytest.raises(OSError, match="job died"), enclosure(spark, "job"):
        with ScratchDir(spark, "inner") as scratch:
            df = scratch.keep(spark.range(3))
        result_df = materialize(df, new_scratch_path(spark, "result"))
        written_files = [*df.inputFiles(), *result_df.inputFiles()]
        raise OSError("job died")
    assert written_files and not any(
        files.exists(spark, path) for path in written_files
    )
    assert new_scratch_path(spark, "later").rpartition("/")[0] == get_shared_dir(spark)


def test_scratch_paths_use_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "work").startswith("hdfs:///shared/work-")


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    local_session = make_fake_session("local[2]", {})
    assert Path(get_shared_dir(local_session)).is_dir() and get_shared_dir(
        local_session
    ) == get_shared_dir(local_session)
