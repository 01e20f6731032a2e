"""Louvain community detection by parallel modularity optimisation (Blondel et al., 2008).

In each sweep, nodes move to the neighbouring community with which they exchange the most messages
in excess of the number expected by chance. This correction stops high-degree accounts from
absorbing the graph. Once the sweeps converge, each community is contracted to a single node so
that communities can merge at the next level.
"""

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pmod, struct, when, xxhash64

from daybrief.functions.hashing import uniform_hash
from daybrief.graph.contacts import (
    symmetrize_edges,
    contract_nodes,
    label_groups,
    remap_groups,
)
from daybrief.operators.sizing import task_count
from daybrief.operators.skew import SALT_COUNT_COLUMN, HotKeys, SaltedRows, lookup
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

# Minimum modularity gain per sweep or level required to keep iterating.
TOLERANCE = 0.001

# Only a fraction of nodes may move per sweep; otherwise neighbours would keep swapping groups.
_MOVE_FRACTION = 0.6

# In a very small graph a sweep can stall by chance, so a level stops only after this many stalls.
_MAX_STALLED_SWEEPS = 3

# Gains are summed as decimals so that summation order cannot affect when a level terminates.
_DECIMAL_TYPE = "decimal(28,6)"


def detect_communities(edges_df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each user's community with their total and intra-community sent message counts."""
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    spark = edges_df.sparkSession
    seeds = count()
    with ScratchDir(spark, "communities") as scratch:
        edges_df = scratch.keep(edges_df)
        graph_df, members_df, gain = symmetrize_edges(edges_df), None, math.inf
        while gain >= tolerance:
            graph_df = scratch.keep(graph_df)
            hot_keys = HotKeys.find(graph_df, "src")
            groups_df, gain = _optimise_modularity(
                graph_df, hot_keys, seeds, tolerance, scratch
            )
            members_df = (
                groups_df
                if members_df is None
                else scratch.keep(remap_groups(members_df, groups_df))
            )
            graph_df = contract_nodes(graph_df, groups_df, hot_keys)

        users_df = label_groups(members_df, "community").join(
            _count_sent_messages(edges_df, members_df), "user_id", "left"
        )
        return materialize(users_df.fillna(0), new_scratch_path(spark, "communities"))


def _optimise_modularity(
    graph_df: DataFrame,
    hot_keys: HotKeys,
    seeds: Iterator[int],
    tolerance: float,
    scratch: ScratchDir,
) -> tuple[DataFrame, float]:
    """Start from singleton groups and return the best assignment found and its modularity gain."""
    nodes_df = graph_df.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    groups_df = scratch.keep(nodes_df.withColumn("group", col("node")))
    total_weight = groups_df.agg(F.sum("strength")).first()[0] or 1

    # A zero-weight self-loop makes each node's current group one of its candidates.
    strengths_df = groups_df.select(col("node").alias("src"), "strength")
    self_loops_df = strengths_df.withColumns({"dst": col("src"), "weight": lit(0)})
    non_loop_edges_df = graph_df.filter(col("src") != col("dst"))
    edges_df = hot_keys.join(non_loop_edges_df, strengths_df, "src").unionByName(
        self_loops_df
    )
    salted_edges = hot_keys.spread(edges_df, "dst").bucketed(scratch)
    num_partitions = task_count(graph_df.sparkSession, salted_edges.rows.count())

    best_groups_df = groups_df
    scores = []
    num_stalls = 0
    while num_stalls < _MAX_STALLED_SWEEPS:
        moved_df = scratch.keep(
            _run_local_moves(
                salted_edges, groups_df, num_partitions, total_weight, next(seeds)
            )
        )
        # The normalised sum of ``staying`` gains is the modularity of ``groups_df``, up to a constant.
        gain_sums_df = moved_df.agg(
            *(F.sum(col(name).cast(_DECIMAL_TYPE)) for name in ("staying", "moving"))
        )
        score, potential_score = (
            float(value or 0) / total_weight for value in gain_sums_df.first()
        )
        best_score = max(scores, default=-math.inf)
        best_groups_df = groups_df if score > best_score else best_groups_df
        scores.append(score)
        if 2 * (potential_score - score) < tolerance:
            break
        groups_df = moved_df
        num_stalls = num_stalls + (score < best_score + tolerance)
    return best_groups_df, max(scores) - scores[0]


def _run_local_moves(
    salted_edges: SaltedRows,
    groups_df: DataFrame,
    num_partitions: int,
    total_weight: int,
    seed: int,
) -> DataFrame:
    """Move a sample of nodes to the group with the highest modularity gain; ties keep the current one.

    Also returns each node's gain for its current group (``staying``) and best candidate (``moving``).
    Edges are joined to the group of ``dst`` within their existing buckets, then shuffled once by
    ``src``. Edges of hot keys are salted by group to spread them across tasks.
    """
    volumes_df = groups_df.groupBy("group").agg(F.sum("strength").alias("volume"))
    neighbours_df = lookup(
        groups_df.select(col("node").alias("dst"), "group"), volumes_df, "group"
    )
    candidates_df = (
        salted_edges.hot.with_salts(salted_edges.shuffled().join(neighbours_df), "src")
        .withColumn("salt", pmod(xxhash64("group"), SALT_COUNT_COLUMN))
        .withColumn("own", col("src") == col("dst"))
        .repartition(num_partitions, "src", "salt")
        .groupBy(col("src").alias("node"), "salt", "strength", "group", "volume")
        .agg(F.sum("weight").alias("weight"), bool_or("own").alias("own"))
    )
    is_current_group = col("own")
    strength = col("strength")
    volume_without_node = col("volume") - when(is_current_group, strength).otherwise(0)
    gain = col("weight") - strength / total_weight * volume_without_node
    is_eligible = is_current_group | (uniform_hash(seed, "node") < _MOVE_FRACTION)
    return candidates_df.groupBy("node", "strength").agg(
        F.max(when(is_eligible, struct(gain, is_current_group, "group")))[
            "group"
        ].alias("group"),
        F.max(when(is_current_group, gain)).alias("staying"),
        F.max(gain).alias("moving"),
    )


def _count_sent_messages(edges_df: DataFrame, members_df: DataFrame) -> DataFrame:
    labelled_df = edges_df
    for endpoint in ("src", "dst"):
        groups_df = members_df.select(
            col("node").alias(endpoint), col("group").alias(f"{endpoint}_group")
        )
        labelled_df = HotKeys.find(edges_df, endpoint).join(
            labelled_df, groups_df, endpoint
        )
    intra_group_weight = when(col("src_group") == col("dst_group"), col("weight"))
    return labelled_df.groupBy(col("src").alias("user_id")).agg(
        F.sum("weight").alias("sent"), F.sum(intra_group_weight).alias("sent_inside")
    )
