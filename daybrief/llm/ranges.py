"""Range partitioning by sampled boundaries, and running totals across the ranges.

Unlike ``repartitionByRange``, this stores each row's range in a column, so windows can run within
each range without a second shuffle, and re-evaluating a plan yields the same ranges.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from daybrief.llm.columns import constant_array, let
from daybrief.storage.scratch import ScratchDir

_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted boundary keys (integers or plain strings) that split a table into similar-sized ranges."""

    keys: Sequence[int | str]
    key_type: str

    @classmethod
    def sample(cls, df: DataFrame, key: Column, row_count: int) -> Self:
        """Sample boundaries, targeting one range per shuffle partition.

        ``row_count`` may be an estimate.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = min(num_partitions * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
        sample_df = df.sample(min(1.0, sample_size / max(row_count, 1)), seed=1).select(
            key
        )
        keys = sorted(row[0] for row in sample_df.collect())
        num_ranges = min(
            num_partitions, math.ceil(row_count / _SAMPLES_PER_RANGE), len(keys)
        )
        boundaries = {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)}
        return cls(sorted(boundaries), sample_df.dtypes[0][1])

    def range_of(self, key: Column) -> Column:
        """Return the range index of ``key`` (the number of boundaries <= it) by binary search."""
        boundaries = constant_array(self.keys, self.key_type)
        steps = [1 << bit for bit in reversed(range(len(self.keys).bit_length()))]

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return index + when(
                    get(boundaries, index + step - 1) <= target, step
                ).otherwise(0)

            return aggregate(constant_array(steps, "int"), lit(0), advance)

        return let(key, binary_search)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition so that each value of the ``range`` column has its own partition."""
        return df.repartitionById(len(self.keys) + 1, "range")


def with_running_total(
    df: DataFrame,
    key_col: str,
    value_col: str,
    row_count: int,
    restart: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``total``, the inclusive running sum of ``value_col`` ordered by ``key_col``.

    The sum resets for each value of the ``restart`` columns, which must follow the key's sort
    order. The ``ties`` columns break ties between equal keys, keeping task retries deterministic.
    """
    boundaries = RangeBoundaries.sample(df, col(key_col), row_count)
    df = df.withColumn("range", boundaries.range_of(col(key_col)))
    partition_cols = ["range", *restart]

    # The offsets have one row per range plus one per restart, regardless of table size.
    offset_window = Window.partitionBy(*restart or [lit(0)]).orderBy("range")
    offsets_df = (
        df.groupBy(*partition_cols)
        .agg(F.sum(value_col).alias("own"))
        .select(
            *partition_cols,
            (F.sum("own").over(offset_window) - col("own")).alias("carry"),
        )
    )
    ordered_window = Window.partitionBy(*partition_cols).orderBy(key_col, *ties)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        boundaries.deal(df)
        .withColumn("total", F.sum(value_col).over(running_window))
        .join(broadcast(offsets_df), partition_cols)
        .withColumn("total", col("total") + col("carry"))
        .drop("range", "carry")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    order_cols: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each row's group.

    ``group_col`` must be non-null. Any group size and number of groups is supported. Ties in
    ``order_cols`` preserve input order. The result reads from ``scratch``.
    """
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = scratch.keep(df.withColumn("tie", monotonically_increasing_id()))
    partitioned_df = df.repartitionByRange(num_ranges, group_col, *order_cols, "tie")
    partitioned_df = scratch.keep(
        partitioned_df.withColumn("range", spark_partition_id())
    )

    # Only a range's first and last groups can span ranges, so broadcast at most two rows per range.
    edge_groups = (
        agg_fn(group_col).over(Window.partitionBy("range")) for agg_fn in (F.min, F.max)
    )
    offset_window = Window.partitionBy(group_col).orderBy("range")
    offsets_df = (
        partitioned_df.groupBy("range", group_col)
        .agg(F.sum(value).alias("own"))
        .withColumn("at_edge", col(group_col).isin(*edge_groups))
        .filter("at_edge")
        .select(
            "range",
            group_col,
            (F.sum("own").over(offset_window) - col("own")).alias("carry"),
        )
    )
    ordered_window = Window.partitionBy("range", group_col).orderBy(*order_cols, "tie")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned_df.repartitionById(num_ranges, "range")
        .withColumn(output_col, F.sum(value).over(running_window) - value)
        .join(broadcast(offsets_df), ["range", group_col], "left")
        .withColumn(output_col, col(output_col) + zeroifnull("carry"))
        .drop("range", "tie", "carry")
    )
