"""Connected components by randomised contraction, after Bögeholz, Brand and Todor (ICDE 2020).

In each iteration, every node points to its lowest-ranked neighbour under a new random ordering.
Nodes whose pointers lead to the same representative form a group, and the graph is contracted to
the edges between groups. Each iteration removes a fraction of the nodes regardless of topology,
so even a long path converges in a few iterations, and a star in one.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from daybrief.graph.contacts import (
    symmetrize_edges,
    contract_nodes,
    label_groups,
    remap_groups,
)
from daybrief.operators.skew import HotKeys
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each user's component ID (its smallest user ID) and component size."""
    spark = edges_df.sparkSession
    with ScratchDir(spark, "components") as scratch:
        members_df = label_groups(assign_components(edges_df, scratch), "component")
        return materialize(members_df, new_scratch_path(spark, "components"))


def assign_components(edges_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Assign each ``node`` a ``group`` that identifies its connected component."""
    edges_df = scratch.keep(symmetrize_edges(edges_df))
    level_dfs = []
    for seed in count():
        hot_keys = HotKeys.find(edges_df, "src")
        level_dfs.append(scratch.keep(_assign_local_groups(edges_df, hot_keys, seed)))
        contracted_df = contract_nodes(edges_df, level_dfs[-1], hot_keys)
        edges_df = scratch.keep(contracted_df.filter(col("src") != col("dst")))
        if edges_df.isEmpty():
            break

    # Resolve from the coarsest level to the finest so that the full node table is joined only once.
    groups_df = level_dfs.pop()
    for level_df in reversed(level_dfs):
        groups_df = scratch.keep(remap_groups(level_df, groups_df))
    return groups_df


def _assign_local_groups(
    edges_df: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    """Assign each node to the lower-ranked of its one-hop and two-hop pointer targets."""

    def hash_rank(node_column: str) -> Column:
        return xxhash64(lit(seed), node_column)

    pointers_df = edges_df.groupBy("src").agg(min_by("dst", hash_rank("dst")))
    paths_df = hot_keys.join(
        pointers_df.toDF("node", "near"), pointers_df.toDF("near", "far"), "near"
    )
    group = when(hash_rank("near") < hash_rank("far"), col("near")).otherwise(
        col("far")
    )
    return paths_df.select("node", group.alias("group"))
