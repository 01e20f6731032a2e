"""Named queries on the contact graph of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.graph.communities import detect_communities
from daybrief.graph.components import find_connected_components
from daybrief.graph.contacts import build_contact_edges
from daybrief.graph.influence import compute_pagerank
from daybrief.sources.events import read_messages


def messenger_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component in the contact graph."""
    return find_connected_components(_read_contact_edges(spark, data_dir))


def messenger_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank, with edges directed from sender to recipient."""
    return compute_pagerank(_read_contact_edges(spark, data_dir))


def messenger_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community and how much of their messaging stays within it."""
    return detect_communities(_read_contact_edges(spark, data_dir))


def _read_contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_contact_edges(read_messages(spark, data_dir, need=["receiver_id"]))
