"""Cluster 64-bit fingerprints by Hamming distance, using the pigeonring principle.

Split a fingerprint into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d``
bits, the ring has a start position from which every chain of ``n`` segments differs in at most
``n * d / (d + 1)`` bits (Qin and Xiao, VLDB 2018). The first segment of that chain must therefore
match and serves as the bucket key. Longer chains prune candidate pairs before the full comparison.

Only connectivity matters, so fingerprints already known to be connected are never compared. An
oversized bucket first gets a cheap sorted-neighbourhood pass, and each connected component found
is contracted to one *label*. Then:

- A bucket with a single label needs no more work. This is typical for a near-duplicate cluster.
- If few entries lack the most common label, only those are compared with the rest, in tiles.
- Otherwise the remaining bits form a new ring, and the bucket is split recursively.

No task ever holds a large bucket in memory, and connectivity is preserved exactly.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from daybrief.graph.components import assign_components
from daybrief.llm.workers import ship_library
from daybrief.operators.skew import salted_join
from daybrief.storage.scratch import ScratchDir

FINGERPRINT_BITS = 64

# Number of following entries each entry is compared with in the sorted-neighbourhood pass.
MAX_NEIGHBOURS = 32

_EDGE_SCHEMA = "src long, dst long"
_BUCKET_SORT_COLUMNS = ("bucket", "rest")


def cluster_fingerprints(
    fingerprints: DataFrame, scratch: ScratchDir, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` within ``max_distance`` of another, with its ``group``."""
    edges = find_similarity_edges(fingerprints, scratch, max_distance, bucket_limit)
    return _find_components(edges, scratch).withColumnRenamed("node", "fingerprint")


def find_similarity_edges(
    fingerprints: DataFrame, scratch: ScratchDir, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) giving the same components as all pairs within the distance."""
    entries, edge_dfs = reduce_candidates(
        fingerprints, scratch, max_distance, bucket_limit
    )
    by_bucket = (
        entries.drop("width")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "label")
    )
    remaining_edges = by_bucket.mapInArrow(
        partial(_link_buckets, max_distance), _EDGE_SCHEMA
    )
    return reduce(DataFrame.union, edge_dfs, remaining_edges)


def reduce_candidates(
    fingerprints: DataFrame, scratch: ScratchDir, max_distance: int, bucket_limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the entries still to be compared, in small buckets, and the edges found so far."""
    if not 1 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance is from 1 to {FINGERPRINT_BITS - 1}, got {max_distance}"
        )
    ship_library(fingerprints.sparkSession)
    num_segments = max_distance + 1
    fingerprint = col("fingerprint")
    entries = fingerprints.select(fingerprint).withColumns(
        {
            "label": fingerprint,
            "bucket": lit(0),
            "rest": fingerprint,
            "width": lit(FINGERPRINT_BITS),
        }
    )
    candidate_dfs, edge_dfs = [], []
    while True:
        entries = _split_buckets(entries, num_segments)
        bucket_sizes = (
            entries.filter(col("width") >= num_segments).groupBy("bucket").count()
        )
        oversized = scratch.keep(
            bucket_sizes.filter(col("count") > bucket_limit).select("bucket")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, candidate_dfs, entries), edge_dfs
        candidate_dfs.append(entries.join(oversized, "bucket", "left_anti"))
        entries = scratch.keep(entries.join(oversized, "bucket", "left_semi"))

        sorted_entries = entries.repartitionByRange(
            *_BUCKET_SORT_COLUMNS
        ).sortWithinPartitions(*_BUCKET_SORT_COLUMNS)
        edges = sorted_entries.mapInArrow(
            partial(_link_neighbours, max_distance), _EDGE_SCHEMA
        )
        edge_dfs.append(scratch.keep(edges))
        if not edge_dfs[-1].isEmpty():
            entries = scratch.keep(_contract_edges(entries, edge_dfs[-1], scratch))
        entries = scratch.keep(_filter_mixed_label_buckets(entries))
        candidate_dfs.append(
            _tile_buckets(
                entries.filter(col("outsiders") <= bucket_limit), bucket_limit
            )
        )
        entries = entries.filter(col("outsiders") > bucket_limit)


def _find_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    return assign_components(edges.withColumn("weight", lit(1)), scratch)


def _contract_edges(
    entries: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Replace connected labels with one representative, itself a fingerprint in the component."""
    components = _find_components(edges, scratch).withColumnRenamed("node", "label")
    joined = salted_join(entries, components, "label", by="fingerprint", how="left")
    return joined.withColumn("label", coalesce("group", "label")).drop("group")


def _filter_mixed_label_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with multiple labels, adding the ``commonest`` label and entry counts.

    ``members`` counts the entries with that label, and ``outsiders`` counts the rest.
    """
    label_counts = entries.groupBy("bucket", "label").count()
    bucket_stats = label_counts.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("commonest"),
        F.max("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return salted_join(
        entries, bucket_stats.filter("outsiders > 0"), "bucket", by="fingerprint"
    )


def _tile_buckets(entries: DataFrame, bucket_limit: int) -> DataFrame:
    """Hash entries with the most common label into tiles, and replicate the rest to every tile."""
    num_tiles = ceil(col("members") / bucket_limit)
    hashed_tile = array(pmod(xxhash64("bucket", "fingerprint"), num_tiles))
    all_tiles = sequence(lit(0), num_tiles - 1)
    tile = explode(
        when(col("label") == col("commonest"), hashed_tile).otherwise(all_tiles)
    )
    tiled = entries.withColumn("tile", tile).withColumn(
        "bucket", xxhash64("bucket", "tile")
    )
    return tiled.drop("tile", "commonest", "members", "outsiders")


def _split_buckets(entries: DataFrame, num_segments: int) -> DataFrame:
    """Explode each entry into one bucket per start position of its ring of ``width`` bits.

    The starting segment is hashed into the bucket key. The other bits stay in ``rest``, rotated so
    that the chain begins at the least significant bit.
    """

    def shift_right(bits: Column, shift: Column) -> Column:
        return when(
            shift < FINGERPRINT_BITS, call_function("shiftrightunsigned", bits, shift)
        ).otherwise(0)

    def shift_left(bits: Column, shift: Column) -> Column:
        return call_function("shiftleft", bits.cast("long"), shift)

    def low_bits(bits: Column, count: Column) -> Column:
        return bits.bitwiseAND(bitwise_not(shift_left(lit(-1), count)))

    rest = col("rest")
    ring_width = col("width")
    start = col("start")
    begin, end = (
        (boundary * ring_width / num_segments).cast("int")
        for boundary in (start, start + 1)
    )
    return entries.withColumn("start", explode(lit(list(range(num_segments))))).select(
        "fingerprint",
        "label",
        xxhash64(
            "bucket", start, low_bits(shift_right(rest, begin), end - begin)
        ).alias("bucket"),
        shift_right(rest, end)
        .bitwiseOR(shift_left(low_bits(rest, begin), ring_width - end))
        .alias("rest"),
        (ring_width - (end - begin)).alias("width"),
        ring_width.alias("ring"),
        "start",
    )


def _link_neighbours(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _build_spanning_edges(entries, max_distance, MAX_NEIGHBOURS)
        for entries in batches
    )


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find edges within each bucket of a sorted partition, buffering buckets that span batches."""
    carryover = []
    for batch in batches:
        entries = pa.concat_batches([*carryover, batch])
        buckets = entries["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        carryover = [entries[last_bucket_start:]]
        yield _build_spanning_edges(
            entries[:last_bucket_start], max_distance, last_bucket_start
        )
    for entries in carryover:
        yield _build_spanning_edges(entries, max_distance, len(entries))


def _build_spanning_edges(
    entries: pa.RecordBatch, max_distance: int, max_neighbours: int
) -> pa.RecordBatch:
    """Emit an edge from each label to its local component's root, rather than one per pair.

    Each entry is compared with up to ``max_neighbours`` entries in its bucket, starting after its
    own run of equal labels.
    """
    columns = ("fingerprint", "label", "bucket", "rest", "ring", "start")
    fingerprints, labels, buckets, rest, ring_width, start = (
        entries[name].to_numpy() for name in columns
    )
    num_segments = max_distance + 1
    chain_filters = []
    for length in range(2, num_segments):
        num_bits = (start + length) * ring_width // num_segments - (
            start + 1
        ) * ring_width // num_segments
        chain_filters.append(
            (~(-1 << num_bits.astype(np.int64)), length * max_distance // num_segments)
        )

    nodes, node_indices = np.unique(labels, return_inverse=True)
    roots = np.arange(len(nodes))
    neighbours = _find_run_ends(labels)
    neighbour_counts = np.minimum(_find_run_ends(buckets) - neighbours, max_neighbours)
    active = np.arange(len(buckets))
    for step in range(neighbour_counts.max(initial=0)):
        left = active = active[neighbour_counts[active] > step]
        for masks, threshold in chain_filters:
            left = left[
                _popcount((rest[left] ^ rest[neighbours[left]]) & masks[left])
                <= threshold
            ]
        left = left[
            _popcount(fingerprints[left] ^ fingerprints[neighbours[left]])
            <= max_distance
        ]
        roots = _union_sets(roots, node_indices[left], node_indices[neighbours[left]])
        neighbours[active] += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"src": nodes[non_roots], "dst": nodes[roots[non_roots]]})


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the exclusive end index of its run of equal values."""
    ends = np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, len(values))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find sets. ``roots`` is fully path-compressed before and after."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        roots[np.maximum(left_roots, right_roots)] = np.minimum(left_roots, right_roots)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
