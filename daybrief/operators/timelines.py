"""Order-dependent calculations over per-key timelines, which may be too large for one task.

Non-hot keys need one shuffle and a window function. Hot keys are partitioned into hourly slots:
each slot is processed independently, and state from earlier slots is joined in from a summary table
with one row per key and hour.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from daybrief.functions.dates import slot_start
from daybrief.operators.daily import sum_columns
from daybrief.operators.sizing import task_count
from daybrief.operators.skew import HOT_KEY_ROWS_CONF, SALT_COUNT_COLUMN, HotKeys
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

_SLOT_MINUTES = 60

# Timeline sizes are counted per hash bucket, which is much cheaper than counting per key.
_HASH_BUCKETS = 1 << 18


def running_count(
    events: DataFrame, key: str, condition: Column, hot_keys: HotKeys
) -> DataFrame:
    """Compute a per-key running count of the events matching ``condition``.

    Each output row is one event, or several with the same ``time``. ``count`` covers that row,
    ``running`` is cumulative through it, and ``total`` covers the key's entire timeline, which
    starts at ``first_time``.
    """
    counts = events.select(key, "time", condition.cast("long").alias("count"))
    if not hot_keys:
        return counts.withColumns(_running_columns(key))

    non_hot_df, hot_df = _split_hot_keys(hot_keys.with_salts(counts, key))
    slot_offsets = (
        hot_df.groupBy(key, "slot")
        .agg(F.min("time").alias("time"), *sum_columns("count"))
        .withColumns(_running_columns(key))
        .withColumn("running", col("running") - col("count"))
        .drop("time", "count")
    )
    running_in_slot = F.sum("count").over(
        Window.partitionBy(key, "slot").orderBy("time")
    )
    hot_timelines = (
        hot_df.groupBy(key, "slot", "time")
        .agg(*sum_columns("count"))
        .join(slot_offsets, [key, "slot"])
        .withColumn("running", col("running") + running_in_slot)
    )
    return non_hot_df.withColumns(_running_columns(key)).unionByName(
        hot_timelines.drop("slot")
    )


def summarize_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak_col: str,
    value: Column,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``previous``, the last preceding non-null ``value`` per key, then apply ``summarize``.

    Rows are ordered by ``time`` and then ``tiebreak_col``, and ``value`` must be non-decreasing in
    that order. Duplicate rows may be collapsed into the first; ``copies`` is the number of input
    rows that each represents. The source of ``df`` is read twice, with or without hot keys.
    """
    spark = df.sparkSession
    order_cols = ["time", tiebreak_col]
    slot_keys = [*keys, "slot"]
    non_hot_exprs = {
        "copies": lit(1).cast("long"),
        "previous": _max_over_preceding(value, keys, order_cols),
    }
    keyed = df.withColumn("_timeline", pmod(xxhash64(*keys), lit(_HASH_BUCKETS)))
    with ScratchDir(spark, "timelines") as scratch:
        bucket_sizes = scratch.keep(keyed.groupBy("_timeline").count())
        hot_keys = HotKeys.above(
            bucket_sizes, "_timeline", "count", int(spark.conf.get(*HOT_KEY_ROWS_CONF))
        )
        num_tasks = task_count(spark, bucket_sizes.agg(F.sum("count")).first()[0] or 0)
        if not hot_keys:
            return summarize(
                df.repartition(num_tasks, *keys).withColumns(non_hot_exprs)
            )

        salted = scratch.keep(hot_keys.with_salts(keyed, "_timeline").drop("_timeline"))
        non_hot_df, hot_df = _split_hot_keys(salted)
        non_hot_df = non_hot_df.repartition(num_tasks, *keys)
        carried_forward = (
            hot_df.groupBy(*slot_keys)
            .agg(F.max(value).alias("last"))
            .select(
                *slot_keys,
                _max_over_preceding(col("last"), keys, ["slot"]).alias("carried")
            )
        )
        hot_timelines = (
            hot_df.groupBy(*hot_df.columns)
            .agg(count("*").alias("copies"))
            .join(carried_forward, slot_keys)
            .withColumn(
                "previous",
                coalesce(_max_over_preceding(value, slot_keys, order_cols), "carried"),
            )
            .drop("slot", "carried")
        )
        summary = summarize(
            non_hot_df.withColumns(non_hot_exprs).unionByName(hot_timelines)
        )
        return materialize(summary, new_scratch_path(spark, "timeline-summary"))


def with_time_slot(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", slot_start("time", _SLOT_MINUTES))


def _split_hot_keys(salted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into non-hot and hot-key rows, adding the time ``slot`` to the latter."""
    is_hot = col(SALT_COUNT_COLUMN) > 1
    return salted.filter(~is_hot).drop(SALT_COUNT_COLUMN), with_time_slot(
        salted.filter(is_hot).drop(SALT_COUNT_COLUMN)
    )


def _running_columns(key: str) -> dict[str, Column]:
    window = Window.partitionBy(key).orderBy("time")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "running": F.sum("count").over(running_window),
        "total": F.sum("count").over(full_window),
        "first_time": F.min("time").over(full_window),
    }


def _max_over_preceding(
    value: Column, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(value).over(preceding_window)
