"""Project audience size with a Markov chain over user inactivity states."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    datediff,
    explode,
    least,
    lit,
    sequence,
    when,
)

from daybrief.functions import bits
from daybrief.operators.user_days import union_activity

# Minimum number of days since a user's latest event for each state.
STATE_MIN_IDLE_DAYS = {"active": 0, "recent": 1, "lapsing": 7, "dormant": 30}

OBSERVED_DAYS = 7
PROJECTED_DAYS = 28


def count_state_transitions(
    feed: DataFrame, messages: DataFrame, as_of: date
) -> DataFrame:
    """Count the day-to-day state transitions that ended in the week before ``as_of``.

    ``origin`` is null on a user's first day. ``latest`` counts only transitions into the last day.
    A user's states depend only on their active days in the week and their last one before it, so
    users are grouped by that pattern (a few thousand exist) and states are computed per pattern.
    """
    age = datediff(lit(as_of), "date") - 1
    max_age = lit(OBSERVED_DAYS + max(STATE_MIN_IDLE_DAYS.values()))
    activity_patterns = (
        union_activity(feed, messages)
        .filter(col("date") < as_of)
        .groupBy("user_id")
        .agg(
            bit_or(when(age < OBSERVED_DAYS, bits.bit_mask(age))).alias("week"),
            F.min(when(age >= OBSERVED_DAYS, least(age, max_age))).alias("before"),
        )
        .groupBy("week", "before")
        .count()
    )
    days_ago = col("day")
    return (
        activity_patterns.withColumn(
            "day", explode(sequence(lit(0), lit(OBSERVED_DAYS - 1)))
        )
        .groupBy(
            _activity_state(days_ago + 1).alias("origin"),
            _activity_state(days_ago).alias("target"),
        )
        .agg(
            F.sum("count").alias("moves"),
            F.sum(when(days_ago == 0, col("count")).otherwise(0)).alias("latest"),
        )
        .filter(col("target").isNotNull())
    )


def project_audience(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    horizon_days: int = PROJECTED_DAYS,
) -> DataFrame:
    """Project users per state from ``as_of`` using last week's transition and new-user rates."""
    state_index = {state: i for i, state in enumerate(STATE_MIN_IDLE_DAYS)}
    transition_counts = np.zeros((len(STATE_MIN_IDLE_DAYS), len(STATE_MIN_IDLE_DAYS)))
    user_counts, daily_new_users = np.zeros(len(STATE_MIN_IDLE_DAYS)), np.zeros(
        len(STATE_MIN_IDLE_DAYS)
    )
    # Safe to collect: there is at most one row per pair of states.
    for row in count_state_transitions(feed, messages, as_of).collect():
        user_counts[state_index[row.target]] += row.latest
        if row.origin is None:
            daily_new_users[state_index[row.target]] = row.moves / OBSERVED_DAYS
        else:
            transition_counts[state_index[row.origin], state_index[row.target]] = (
                row.moves
            )

    # Treat a state with no observed transitions from it as absorbing.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    projection = []
    for days_ahead in range(horizon_days):
        user_counts = user_counts @ transition_matrix + daily_new_users
        projection += [
            {
                "date": as_of + timedelta(days_ahead),
                "state": state,
                "users": user_counts[i],
            }
            for state, i in state_index.items()
        ]
    return feed.sparkSession.createDataFrame(pa.Table.from_pylist(projection))


def _activity_state(days_ago: Column) -> Column:
    """Return a pattern's state ``days_ago`` days before the last observed day.

    The state is null before the pattern's first event.
    """
    idle_days = coalesce(
        bits.lowest(bits.shift_right("week", days_ago)), col("before") - days_ago
    )
    return coalesce(
        *(
            when(idle_days >= min_days, state)
            for state, min_days in reversed(STATE_MIN_IDLE_DAYS.items())
        )
    )
