"""Build and transform weighted edge lists for the messenger contact graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from daybrief.functions.rows import explode_records, record
from daybrief.operators.interactions import filter_direct_messages
from daybrief.operators.skew import HotKeys, lookup


def build_contact_edges(messages_df: DataFrame) -> DataFrame:
    """Return one edge per sender (``src``) and recipient (``dst``), weighted by message count."""
    return (
        filter_direct_messages(messages_df)
        .groupBy(col("user_id").alias("src"), col("receiver_id").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with the weights of both directions summed."""
    src, dst = col("src"), col("dst")
    endpoints = explode_records(record(src=src, dst=dst), record(src=dst, dst=src))
    return _sum_edge_weights(edges_df.select(endpoints, "weight"))


def contract_nodes(
    edges_df: DataFrame, groups_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Contract each group in ``groups_df`` (node, group) to one node; its inner edges become a self-loop."""
    for endpoint in ("src", "dst"):
        mapping_df = groups_df.select(
            col("node").alias(endpoint), col("group").alias(f"{endpoint}_group")
        )
        edges_df = hot_keys.join(edges_df, mapping_df, endpoint)
    endpoints = (
        col(f"{endpoint}_group").alias(endpoint) for endpoint in ("src", "dst")
    )
    return _sum_edge_weights(edges_df.select(*endpoints, "weight"))


def remap_groups(groups_df: DataFrame, parent_groups_df: DataFrame) -> DataFrame:
    """Reassign each node to the parent group that its group was merged into, if any."""
    mapping_df = parent_groups_df.select(
        col("node").alias("group"), col("group").alias("merged")
    )
    joined_df = lookup(groups_df.select("node", "group"), mapping_df, "group", "left")
    return joined_df.select("node", coalesce("merged", "group").alias("group"))


def label_groups(groups_df: DataFrame, prefix: str) -> DataFrame:
    """Label each user with ``<prefix>_id`` (their group's smallest user ID) and ``<prefix>_size``."""
    labels_df = groups_df.groupBy("group").agg(
        F.min("node").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    members_df = lookup(groups_df, labels_df, "group")
    return members_df.select(
        col("node").alias("user_id"), f"{prefix}_id", f"{prefix}_size"
    )


def _sum_edge_weights(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
