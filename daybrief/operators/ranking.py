"""Distributed ranking for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    floor,
    getbit,
    lit,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
)

from daybrief.functions import bits
from daybrief.functions.rows import explode_records, record
from daybrief.storage.scratch import ScratchDir

_BLOCK_BITS = 64


def with_position(
    df: DataFrame, group_col: str, order_by: Sequence[Column], scratch: ScratchDir
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, for a few very large groups.

    Rows are range-partitioned, numbered per partition, and offset by the sizes of earlier ones.
    The partitions are materialized first, as Spark may pick different bounds on each evaluation.
    """
    partitioned = scratch.keep(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("range")) - col(
        "count"
    )
    # The broadcast holds at most one row per shuffle partition, plus one per group.
    offsets = (
        partitioned.groupBy(group_col, "range")
        .count()
        .select(group_col, "range", offset.alias("start"))
    )
    local_rank = row_number().over(
        Window.partitionBy(group_col, "range").orderBy(*order_by)
    )
    return (
        partitioned.join(broadcast(offsets), [group_col, "range"])
        .withColumn("position", col("start") + local_rank - 1)
        .drop("range", "start")
    )


def first_free_positions(
    occupied: DataFrame, group_cols: Sequence[str], count: int
) -> DataFrame:
    """Return each group's ``count`` smallest positions not in ``occupied``, with their ``rank``.

    Occupied positions are packed into 64-bit blocks. Results can only fall in the first block, a
    block with an occupied position or the one after it, so the cost scales with the input rather
    than with groups times positions, and no group's rows all have to be shuffled to one task.
    """
    if not 1 <= count <= _BLOCK_BITS:
        raise ValueError(f"count must lie between 1 and {_BLOCK_BITS}, got {count}")
    position = col("position")
    block = col("block")
    mask = col("mask")
    candidate_blocks = explode_records(
        record(block=block, mask=mask),
        record(block=block + 1, mask=0),
        record(block=0, mask=0),
    )
    blocks = (
        occupied.withColumn("block", floor(position / _BLOCK_BITS))
        .withColumn("mask", bits.bit_mask(position % _BLOCK_BITS))
        .select(*group_cols, candidate_blocks)
        .groupBy(*group_cols, "block")
        .agg(bit_or(mask).alias("mask"))
        .withColumn("free", _BLOCK_BITS - bit_count(mask))
        .filter(col("free") > 0)
    )
    # Spark applies this top-k within each task before it shuffles by group.
    window = Window.partitionBy(*group_cols).orderBy("block")
    first_blocks = blocks.withColumn("nth", row_number().over(window)).filter(
        col("nth") <= count
    )
    offsets = sequence(lit(0), lit(_BLOCK_BITS - 1))
    free_bits = F.filter(offsets, lambda offset: getbit(mask, offset) == 0)
    return (
        first_blocks.withColumn("found", F.sum("free").over(window) - col("free"))
        .filter(col("found") < count)
        .select(
            *group_cols, "block", "found", posexplode(free_bits).alias("index", "bit")
        )
        .select(
            *group_cols,
            (col("found") + col("index") + 1).cast("int").alias("rank"),
            (block * _BLOCK_BITS + col("bit")).alias("position"),
        )
        .filter(col("rank") <= count)
    )
