"""PageRank over the contact graph, weighted by message count.

Teleportation and the score of dangling nodes (users who never send) are both distributed
uniformly, so they only scale the result. It is enough to solve
``mass = 1 + damping * inflow(mass)`` and normalise once at the end, which avoids a global sum in
every iteration.

Tables with one row per user compress so well that Spark would broadcast them again in every
iteration. The joins force a shuffle to prevent that.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, zeroifnull

from daybrief.functions.rows import explode_records, record
from daybrief.operators.daily import sum_columns
from daybrief.operators.skew import HotKeys, SaltedRows
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

DAMPING_FACTOR = 0.85
TOLERANCE = 0.001

_STEPS_PER_PASS = 8


def compute_pagerank(
    edges: DataFrame, damping: float = DAMPING_FACTOR, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each user's received message count and PageRank score.

    Scores average 1, and each is within a relative error of ``tolerance`` of its converged value.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-9):
        raise ValueError(
            "damping must lie in [0, 1) and tolerance must be at least 1e-9"
        )
    spark = edges.sparkSession
    with ScratchDir(spark, "influence") as scratch:
        edges = scratch.keep(edges)
        hot_keys = HotKeys.find(edges, "src")
        nodes = scratch.keep(_count_messages_per_node(edges))
        senders = nodes.select(col("node").alias("src"), "sent")
        share = (damping * col("weight") / col("sent")).alias("share")
        transitions = (
            hot_keys.spread(edges, "src")
            .shuffled()
            .join(senders)
            .select("src", "dst", share)
        )
        salted_transitions = (
            hot_keys.spread(transitions, "src").bucketed(scratch).shuffled()
        )

        state = nodes.select("node", lit(1.0).alias("mass"), lit(1.0).alias("gain"))
        error = math.inf
        while error > tolerance / (1 + tolerance):
            state = scratch.keep(_propagate_mass(state, salted_transitions))
            error, mean_mass = state.agg(_error_bound(damping), avg("mass")).first()

        scores = nodes.join(state.hint("merge"), "node").select(
            col("node").alias("user_id"),
            "received",
            (col("mass") / mean_mass).alias("score"),
        )
        return materialize(scores, new_scratch_path(spark, "influence"))


def _propagate_mass(state: DataFrame, transitions: SaltedRows) -> DataFrame:
    """Run one pass and return each node's new mass and its gain in this and the previous pass."""
    base_mass = state.select(col("node").alias("src"), lit(1.0).alias("mass"))
    contribution_columns = (
        col("dst").alias("src"),
        (col("mass") * col("share")).alias("mass"),
    )
    masses = state.select(col("node").alias("src"), "mass")
    for _ in range(_STEPS_PER_PASS):
        inflow = transitions.join(masses).select(*contribution_columns)
        masses = inflow.unionByName(base_mass).groupBy("src").agg(*sum_columns("mass"))
    return (
        state.hint("merge")
        .join(masses.toDF("node", "new_mass"), "node")
        .select(
            "node",
            col("new_mass").alias("mass"),
            (col("new_mass") - col("mass")).alias("gain"),
            col("gain").alias("earlier_gain"),
        )
    )


def _error_bound(damping: float) -> Column:
    """Return an upper bound on the relative error of any node's mass.

    Propagation is monotonic. So if each node's gain is at most ``decay`` times its previous gain
    plus some ``slack``, the same holds in every later pass, and the sum of that series bounds the
    remaining gain. Unlike a threshold on the gains themselves, this does not require more
    iterations just because the graph has larger hubs.
    """
    decay = damping**_STEPS_PER_PASS
    expected_gain = decay * col("earlier_gain")
    gain = col("gain")
    slack = greatest(F.max(gain - expected_gain), lit(0.0))
    tail_bound = F.max((expected_gain / (1 - decay) - gain) / col("mass"))
    return zeroifnull(tail_bound + slack / (1 - decay))


def _count_messages_per_node(edges: DataFrame) -> DataFrame:
    weight = col("weight")
    endpoints = explode_records(
        record(node=col("src"), sent=weight, received=0),
        record(node=col("dst"), sent=0, received=weight),
    )
    return edges.select(endpoints).groupBy("node").agg(*sum_columns("sent", "received"))
