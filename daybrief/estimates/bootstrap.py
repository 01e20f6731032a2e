"""Bootstrap confidence intervals for click-through rate (CTR).

A user's events are correlated, so each replicate samples n of a day's n users with replacement.
The sampling is exact and has two stages. First, each user gets a Poisson weight with a rate just
under one, which gives a uniform sample of random size that is aggregated before any shuffle. The
remaining draws needed to reach n, on the order of sqrt(n), are then sampled individually.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    when,
)

from daybrief.functions.hashing import uniform_hash
from daybrief.functions.numbers import safe_divide
from daybrief.operators.daily import sum_columns
from daybrief.operators.ranking import with_position
from daybrief.operators.user_days import aggregate_feed_user_days
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

NUM_REPLICATES = 1000

# The Poisson stage targets a sample size this many standard deviations below n. A replicate that
# still exceeds n is discarded, which keeps the others exact.
_POISSON_MARGIN = 4

# The probability that a Poisson(1) count exceeds this is below double precision.
_MAX_POISSON_WEIGHT = 17


def bootstrap_ctr_intervals(
    feed_df: DataFrame,
    confidence: float = 0.95,
    num_replicates: int = NUM_REPLICATES,
    seed: int = 1,
) -> DataFrame:
    """Return the exact daily CTR with a percentile interval, excluding days without views."""
    spark = feed_df.sparkSession
    tail_prob = (1 - confidence) / 2
    with ScratchDir(spark, "bootstrap") as scratch:
        user_days_df = aggregate_feed_user_days(feed_df).select(
            "date", "user_id", "views", "likes"
        )
        user_days_df = with_position(user_days_df, "date", [asc("user_id")], scratch)
        daily_df = scratch.keep(
            user_days_df.groupBy("date")
            .agg(
                count("*").alias("users"),
                safe_divide(F.sum("likes"), F.sum("views")).alias("ctr"),
            )
            .filter(col("ctr").isNotNull())
        )
        poisson_df = scratch.keep(
            _draw_poisson_samples(user_days_df, daily_df, num_replicates, seed)
        )
        intervals_df = (
            poisson_df.drop("missing")
            .unionByName(_draw_remaining_samples(user_days_df, poisson_df, seed))
            .groupBy("date", "users", "replicate")
            .agg(safe_divide(F.sum("likes"), F.sum("views")).alias("resampled"))
            .groupBy("date")
            .agg(
                percentile_approx("resampled", tail_prob).alias("ci_low"),
                percentile_approx("resampled", 1 - tail_prob).alias("ci_high"),
            )
        )
        return materialize(
            daily_df.join(intervals_df, "date"),
            new_scratch_path(spark, "ctr-intervals"),
        )


def _draw_poisson_samples(
    user_days_df: DataFrame, daily_df: DataFrame, num_replicates: int, seed: int
) -> DataFrame:
    """Return each replicate's Poisson-weighted views and likes, and its ``missing`` draw count."""
    rate = greatest(1 - _POISSON_MARGIN / sqrt("users"), lit(0.0))
    pmf = (exp(-rate) * rate**k / math.factorial(k) for k in range(_MAX_POISSON_WEIGHT))
    cdf_columns = {
        f"up_to_{k}": probability for k, probability in enumerate(accumulate(pmf))
    }
    weight_cases = (
        when(col("draw") < col(name), k) for k, name in enumerate(cdf_columns)
    )
    weight = col("weight")
    # Each row explodes into many draws, so even a small table benefits from full parallelism.
    num_partitions = int(
        user_days_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The broadcast table has only one row per calendar day.
    return (
        user_days_df.repartition(num_partitions, "user_id")
        .join(broadcast(daily_df.withColumns(cdf_columns)), "date")
        .withColumn("replicate", explode(sequence(lit(1), lit(num_replicates))))
        .withColumn("draw", uniform_hash(seed, "date", "user_id", "replicate"))
        .withColumn("weight", coalesce(*weight_cases, lit(_MAX_POISSON_WEIGHT)))
        .groupBy("date", "users", "replicate")
        .agg(
            F.sum(weight * col("views")).alias("views"),
            F.sum(weight * col("likes")).alias("likes"),
            (col("users") - F.sum(weight)).alias("missing"),
        )
        .filter(col("missing") >= 0)
    )


def _draw_remaining_samples(
    user_days_df: DataFrame, poisson_df: DataFrame, seed: int
) -> DataFrame:
    position = floor(uniform_hash(seed, "date", "replicate", "draw") * col("users"))
    num_partitions = int(
        user_days_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    return (
        poisson_df.filter(col("missing") > 0)
        .repartition(num_partitions, "date", "replicate")
        .withColumn("draw", explode(sequence(lit(1), "missing")))
        .select("date", "users", "replicate", position.alias("position"))
        .hint("merge")
        .join(user_days_df, ["date", "position"])
        .groupBy("date", "users", "replicate")
        .agg(*sum_columns("views", "likes"))
    )
