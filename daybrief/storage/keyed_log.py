"""LSM-style state store for streaming jobs, with cheap appends and key lookups.

Each load writes a sorted run of partial rows, merging in the preceding runs as long as they are not
much larger. Both the number of times a row is rewritten and the number of live runs are therefore
logarithmic. Runs are sorted by a bucket derived from the key (the ``cell`` column) and written in
small pages, so a lookup can use Parquet's page index to skip buckets that it does not need.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count, pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from daybrief.storage import files
from daybrief.storage.tables import validate_name, create_empty_df

_PAGE_ROW_LIMIT = 128
_MAX_BUCKET_RANGES = 32


class _CommittedRun(NamedTuple):
    """Metadata of a committed run, encoded in the name of an empty marker file in its folder."""

    sequence: int
    slot: int
    below: int
    rows: int
    load: str


class KeyedLog:
    """A log of rows with schema ``ddl``, which ``combine`` merges into one row per key.

    Supports a single writer at a time. Each run is written to a folder that no live run uses and
    becomes visible only once its commit marker exists. Loads are therefore atomic: a job that
    fails at any point leaves the log as it was either before or after the load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        cell: Column,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{ddl}, cell bigint")
        self._cell = cell.cast("bigint")
        self._combine = combine

    def ends_with(self, load_name: str) -> bool:
        """Return whether ``load_name`` is the most recently committed load."""
        return any(run.load == load_name for run in self._live_runs()[:1])

    def read(self) -> DataFrame:
        return self._combine(self._read(self._live_runs()).drop("cell"))

    def lookup(self, keys_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the merged rows that match ``keys_df`` on ``key_columns``.

        ``keys_df`` is evaluated twice.
        """
        runs = self._live_runs()
        candidates = self._read(runs).filter(
            build_bucket_filter(keys_df, self._cell) if runs else lit(False)
        )
        return self._combine(
            candidates.drop("cell").join(keys_df, list(key_columns), "left_semi")
        )

    def add(self, load_name: str, df: DataFrame) -> None:
        """Append partial rows, skipping a retry of the last load. ``df`` is evaluated repeatedly."""
        if self.ends_with(validate_name(load_name, "load")):
            return
        live_runs = self._live_runs()
        row_count = df.count()
        num_merged = 0
        while (
            num_merged < len(live_runs) and live_runs[num_merged].rows <= 2 * row_count
        ):
            row_count = row_count + live_runs[num_merged].rows
            num_merged = num_merged + 1
        if num_merged:
            df = self._combine(
                self._read(live_runs[:num_merged]).drop("cell").unionByName(df)
            )

        slot = next(
            slot for slot in count() if all(run.slot != slot for run in live_runs)
        )
        writer = create_bucket_sorted_writer(df, self._cell, self._schema.names[0])
        writer.mode("overwrite").parquet(self._folder(slot))

        sequences = [*(run.sequence for run in live_runs), 0]
        run = _CommittedRun(
            sequences[0] + 1, slot, sequences[num_merged], row_count, load_name
        )
        files.mark(self._spark, f"{self._folder(slot)}/_run-{'-'.join(map(str, run))}")

    def _live_runs(self) -> list[_CommittedRun]:
        """Return the latest run and its chain of predecessors, newest first."""
        runs_by_sequence = {}
        for marker_name in files.glob_file_names(
            self._spark, self._path, "run*/_run-*"
        ):
            _, *numeric_fields, load_name = marker_name.split(
                "-", len(_CommittedRun._fields)
            )
            runs_by_sequence[int(numeric_fields[0])] = _CommittedRun(
                *map(int, numeric_fields), load_name
            )
        live_runs = []
        sequence = max(runs_by_sequence, default=0)
        while sequence:
            live_runs.append(runs_by_sequence[sequence])
            sequence = live_runs[-1].below
        return live_runs

    def _read(self, runs: Sequence[_CommittedRun]) -> DataFrame:
        if not runs:
            return create_empty_df(self._spark, self._schema)
        folders = (self._folder(run.slot) for run in runs)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _folder(self, slot: int) -> str:
        return f"{self._path}/run{slot}"


def create_bucket_sorted_writer(
    df: DataFrame, cell: Column, *secondary_sort_columns: str
) -> DataFrameWriter:
    """Return a small-page writer for ``df`` sorted by the bucket expression ``cell``.

    ``secondary_sort_columns`` spread a skewed bucket across tasks.
    """
    return create_small_page_writer(
        df.withColumn("cell", cell).orderBy("cell", *secondary_sort_columns)
    )


def create_small_page_writer(sorted_df: DataFrame) -> DataFrameWriter:
    """Return a writer with small Parquet pages. Each partition must already be sorted by ``cell``."""
    return sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROW_LIMIT)


def build_bucket_filter(keys_df: DataFrame, cell: Column) -> Column:
    """Build a pushdown filter for the buckets in ``keys_df``; it may also match some in between."""
    buckets = sorted(keys_df.select(cell).distinct().toArrow()[0].to_pylist())
    range_filters = (
        col("cell").between(*bounds) for bounds in _compute_covering_ranges(buckets)
    )
    return reduce(or_, range_filters, lit(False))


def _compute_covering_ranges(buckets: Sequence[int]) -> list[tuple[int, int]]:
    """Cover sorted buckets with few enough ranges to push down, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1] - buckets[i]
    )
    split_points = sorted({0, *indices_by_gap[: _MAX_BUCKET_RANGES - 1], len(buckets)})
    return [(buckets[start], buckets[end - 1]) for start, end in pairwise(split_points)]
