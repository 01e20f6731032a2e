"""Predict user churn, defined as a full week of inactivity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    date_add,
    datediff,
    every,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from daybrief.functions import bits
from daybrief.models.logistic import fit_logistic
from daybrief.operators.user_days import union_activity
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

HORIZON_DAYS = 7
LOOKBACK_DAYS = 28

# The model trains on all earlier weeks, with sample weights that decay at this half-life.
_HALF_LIFE_WEEKS = 2


def churn_risk(feed: DataFrame, messages: DataFrame, cutoff: date) -> DataFrame:
    """Predict churn in the week starting on ``cutoff`` for users active in the prior four weeks.

    ``probability`` uses only events before the cutoff; ``churned`` is the observed outcome.
    """
    spark = feed.sparkSession
    weeks_ago = col("weeks_ago")
    with ScratchDir(spark, "user-histories") as scratch:
        snapshots = scratch.keep(
            _build_weekly_snapshots(union_activity(feed, messages), cutoff)
        )
        weight = F.pow(0.5, (weeks_ago - 1) / _HALF_LIFE_WEEKS)
        train_df = snapshots.filter(weeks_ago > 0)
        scoring_df = snapshots.filter(weeks_ago == 0)
        probability = fit_logistic(train_df, _feature_columns(), col("churned"), weight)
        predictions = scoring_df.select(
            "user_id", "churned", probability.alias("probability")
        )
        return materialize(predictions, new_scratch_path(spark, "churn-risks"))


def _build_weekly_snapshots(events: DataFrame, cutoff: date) -> DataFrame:
    """Build snapshots of recently active users as of the cutoff and each whole week before it.

    ``recent`` is a bitmask of active lookback days; ``churned`` is the label for the next week.
    """
    age = datediff(lit(cutoff), "date") - 1
    user_weeks = (
        events.filter(col("date") < date_add(lit(cutoff), HORIZON_DAYS))
        .groupBy("user_id", floor(age / HORIZON_DAYS).alias("week"))
        .agg(
            bit_or(bits.bit_mask(pmod(age, lit(HORIZON_DAYS)))).alias("days"),
            F.max(age + 1).alias("oldest"),
        )
        .withColumn("days_known", F.max("oldest").over(Window.partitionBy("user_id")))
    )
    # Each week provides the label for one snapshot (lag -1) and features for the next few.
    lag = col("lag")
    lags = list(range(-1, LOOKBACK_DAYS // HORIZON_DAYS))
    tenure = col("days_known") - col("weeks_ago") * HORIZON_DAYS
    return (
        user_weeks.withColumn("lag", explode(lit(lags)))
        .groupBy("user_id", "days_known", (col("week") - lag).alias("weeks_ago"))
        .agg(
            F.sum(
                when(lag >= 0, col("days") * bits.bit_mask(lag * HORIZON_DAYS))
            ).alias("recent"),
            every(lag >= 0).alias("churned"),
        )
        .filter(col("recent").isNotNull() & (col("weeks_ago") >= 0))
        .withColumn("tenure", least(tenure, lit(LOOKBACK_DAYS)))
    )


def _feature_columns() -> list[Column]:
    activity_mask = col("recent")
    tenure = col("tenure")
    idle_days = bits.lowest(activity_mask)
    active_days = bit_count(activity_mask)
    # The same idle period is a stronger churn signal for a user who used to be active daily.
    missed_visits = idle_days * active_days / (tenure - idle_days + 2)
    return [
        idle_days,
        log1p(idle_days),
        log(active_days),
        bit_count(bits.below(activity_mask, 7)),
        bit_count(bits.below(activity_mask, 14)),
        log(tenure),
        log1p(missed_visits),
    ]
