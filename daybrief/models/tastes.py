"""Taste clusters: groups of users who engage with the same posts.

Clusters are initialised randomly, then two steps alternate: compute each post's appeal to each
cluster (observed over expected attention), and reassign each user to the cluster that best explains
their posts. Both steps aggregate the user-post table; there is no pairwise comparison of users.

As in blocked matrix factorisation, users and posts are hashed into blocks, which partitions that
table into *tiles*. Tiles are written once, bucketed by user block. An iteration shuffles no pairs,
only two compressed count matrices per tile: its partial counts per post, and those posts' totals.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    unix_date,
)

from daybrief.functions.hashing import hashed_choice
from daybrief.functions.rows import union_all
from daybrief.llm.workers import ship_library
from daybrief.operators.sizing import task_count
from daybrief.operators.skew import SALT_COUNT_COLUMN, HotKeys
from daybrief.storage.scratch import ScratchDir

NUM_CLUSTERS = 12

# Convergence threshold: iteration continues while the relative improvement in fit exceeds this.
TOLERANCE = 0.02

# Pseudo-count of attention added for every cluster and post, to smooth small counts.
_PRIOR_STRENGTH = 2.0

# Scores are summed as fixed-point integers, so results do not depend on summation order.
_FIXED_POINT_SCALE = 1e6

_TILE_SCHEMA = (
    "user_block bigint, post_block bigint, height bigint, width bigint, numbers binary"
)


class TasteClusters(NamedTuple):
    """Fitted model: ``users`` with their ``taste``, ``posts`` with a per-cluster ``appeal`` array.

    An appeal of 1 is neutral. ``fit`` is the attention-weighted mean log appeal of users' posts.
    """

    users: DataFrame
    posts: DataFrame
    fit: float


class _DailyBaseline(NamedTuple):
    """Each cluster's share of the attention to each day's posts, with ``days`` sorted ascending.

    Without a per-day baseline, the clusters would capture when users were active rather than what
    they like.
    """

    days: np.ndarray
    shares: np.ndarray

    def appeal(
        self, days: np.ndarray, totals: np.ndarray, excluded: np.ndarray | int
    ) -> np.ndarray:
        expected = self.shares[:, np.searchsorted(self.days, days)] * totals.sum(axis=0)
        return (totals - excluded + _PRIOR_STRENGTH) / (expected + _PRIOR_STRENGTH)


def fit_taste_clusters(
    pairs: DataFrame,
    hot_users: HotKeys,
    hot_posts: HotKeys,
    scratch: ScratchDir,
    tolerance: float = TOLERANCE,
) -> TasteClusters:
    """Fit clusters to user-post ``pairs``, each with a ``date`` and an integer ``attention``."""
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    ship_library(pairs.sparkSession)
    num_pairs, total_attention = pairs.agg(count("*"), F.sum("attention")).first()
    num_blocks = task_count(pairs.sparkSession, num_pairs)
    tiles = scratch.keep_bucketed(
        _build_tiles(pairs, hot_users, hot_posts, num_blocks), ["user_block"]
    )

    def assign_user_blocks(users: DataFrame) -> DataFrame:
        salt = explode(sequence(lit(0), least(SALT_COUNT_COLUMN, lit(num_blocks)) - 1))
        replicated = hot_users.with_salts(users, "user_id").withColumn("salt", salt)
        return replicated.select(
            _user_block(col("salt"), num_blocks), "user_id", "taste"
        )

    def apply_by_user_block(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = tiles.groupBy("user_block").cogroup(df.groupBy("user_block"))
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)

    def apply_by_post_block(
        members: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        counts = apply_by_user_block(members, _count_by_post, _TILE_SCHEMA).groupBy(
            "post_block"
        )
        return counts.applyInArrow(lambda table: func(table), schema)

    def compute_baseline(members: DataFrame) -> _DailyBaseline:
        partial_sums = apply_by_user_block(
            members, _count_by_day, "day bigint, got array<bigint>"
        )
        # Only one row per calendar day is collected to the driver.
        daily_rows = sorted(
            partial_sums.groupBy("day").agg(_sum_by_cluster("got")).collect()
        )
        totals = np.array([row.got for row in daily_rows]).reshape(-1, NUM_CLUSTERS).T
        return _DailyBaseline(
            np.array([row.day for row in daily_rows]), totals / totals.sum(axis=0)
        )

    users = pairs.select("user_id").distinct()
    users = scratch.keep(
        users.withColumn("taste", hashed_choice(NUM_CLUSTERS, 1, "user_id"))
    )
    members, fit_history = assign_user_blocks(users), []
    # Early gains from a random initialisation are tiny, so the tolerance is relative to the fit.
    while len(fit_history) < 2 or fit_history[-1] - fit_history[-2] > tolerance * abs(
        fit_history[-1]
    ):
        scoring_input = union_all(
            members, apply_by_post_block(members, _compute_tile_totals, _TILE_SCHEMA)
        )
        score_users = partial(_score_user_clusters, compute_baseline(members))
        scores = apply_by_user_block(
            scoring_input, score_users, "user_id bigint, scores array<bigint>"
        )
        users = scratch.keep(_assign_best_clusters(scores))
        evidence = (
            users.agg(F.sum(col("evidence").cast("decimal(38,0)"))).first()[0] or 0
        )
        fit_history.append(
            float(evidence) / _FIXED_POINT_SCALE / (total_attention or 1)
        )
        members = assign_user_blocks(users)

    score_posts = partial(_score_posts, compute_baseline(members))
    posts = scratch.keep(
        apply_by_post_block(
            members, score_posts, "post_id bigint, appeal array<double>"
        )
    )
    return TasteClusters(users.drop("evidence"), posts, fit_history[-1])


def _build_tiles(
    pairs: DataFrame, hot_users: HotKeys, hot_posts: HotKeys, num_blocks: int
) -> DataFrame:
    """Partition pairs into tiles, adding each post's first ``day`` and salting hot users."""
    first_days = pairs.groupBy("post_id").agg(unix_date(F.min("date")).alias("day"))
    salted_pairs = hot_posts.spread(
        pairs.select("user_id", "post_id", "attention"), "post_id"
    )
    dated_pairs = hot_users.with_salts(
        salted_pairs.shuffled().join(first_days), "user_id"
    )
    blocked_pairs = dated_pairs.select(
        _user_block(hashed_choice(col(SALT_COUNT_COLUMN), 2, "post_id"), num_blocks),
        hashed_choice(num_blocks, 3, "post_id").alias("post_block"),
        *("post_id", "day", "user_id", "attention"),
    )
    by_block = blocked_pairs.repartition(4 * num_blocks, "user_block").groupBy(
        "user_block"
    )
    return by_block.applyInArrow(_split_into_tiles, _TILE_SCHEMA)


def _user_block(salt: Column, num_blocks: int) -> Column:
    base_block = hashed_choice(num_blocks, 4, col("user_id").cast("bigint"))
    return ((base_block + salt) % num_blocks).cast("bigint").alias("user_block")


def _sum_by_cluster(column: str) -> Column:
    return array(
        *(F.sum(col(column)[cluster]) for cluster in range(NUM_CLUSTERS))
    ).alias(column)


def _assign_best_clusters(partial_scores: DataFrame) -> DataFrame:
    scores = partial_scores.groupBy("user_id").agg(_sum_by_cluster("scores"))
    best_score = array_max("scores")
    cluster = array_position("scores", best_score).cast("int") - 1
    return scores.select(
        "user_id", cluster.alias("taste"), best_score.alias("evidence")
    )


def _split_into_tiles(pairs: pa.Table) -> pa.Table:
    """Split a user block into tiles whose matrix rows are post, day, user and attention."""
    pairs = pairs.sort_by([("post_block", "ascending"), ("post_id", "ascending")])
    columns = ("post_id", "day", "user_id", "attention")
    matrix = np.array([pairs[column].to_numpy() for column in columns], np.int64)
    tile_starts = np.unique(pairs["post_block"].to_numpy(), return_index=True)[1]
    return _serialize_tiles(
        pairs.take(tile_starts), np.split(matrix, tile_starts[1:], axis=1)
    )


def _count_by_day(tiles: pa.Table, members: pa.Table) -> pa.Table:
    member_ids, clusters = _membership_arrays(members)
    _, days, users, attention = np.hstack(
        [np.empty((4, 0), np.int64), *_deserialize_tiles(tiles)]
    )
    days, day_idx = np.unique(days, return_inverse=True)
    totals = _sum_attention(
        clusters[np.searchsorted(member_ids, users)], day_idx, attention, len(days)
    )
    return pa.table({"day": days, "got": _to_list_array(totals)})


def _count_by_post(tiles: pa.Table, members: pa.Table) -> pa.Table:
    """Return each tile's sorted post IDs, their days and their attention per cluster."""
    (member_ids, clusters), counts = _membership_arrays(members), []
    for posts, days, users, attention in _deserialize_tiles(tiles):
        posts, first_idx, post_idx = np.unique(
            posts, return_index=True, return_inverse=True
        )
        totals = _sum_attention(
            clusters[np.searchsorted(member_ids, users)],
            post_idx,
            attention,
            len(posts),
        )
        counts.append(np.vstack([posts, days[first_idx], totals]))
    return _serialize_tiles(tiles, counts)


def _compute_tile_totals(counts: pa.Table) -> pa.Table:
    """For each tile in a post block, return its posts' attention summed over all tiles."""
    _, _, totals, tile_indices = _sum_tiles(counts)
    return _serialize_tiles(counts, [totals[:, indices] for indices in tile_indices])


def _score_posts(chance: _DailyBaseline, counts: pa.Table) -> pa.Table:
    posts, days, totals, _ = _sum_tiles(counts)
    return pa.table(
        {"post_id": posts, "appeal": _to_list_array(chance.appeal(days, totals, 0))}
    )


def _score_user_clusters(
    chance: _DailyBaseline, tiles: pa.Table, given: pa.Table
) -> pa.Table:
    """Score each user for each cluster. ``given`` is the union of memberships and tile totals."""
    member_ids, clusters = _membership_arrays(given.filter(given["numbers"].is_null()))
    tile_totals = given.filter(given["numbers"].is_valid())
    scores = np.zeros((NUM_CLUSTERS, len(member_ids)), np.int64)
    matched = zip(
        *(
            _deserialize_tiles(table.sort_by("post_block"))
            for table in (tiles, tile_totals)
        ),
        strict=True,
    )
    for (posts, days, users, attention), totals in matched:
        user_idx = np.searchsorted(member_ids, users)
        post_idx = np.unique(posts, return_inverse=True)[1]
        # Exclude each user's own attention, or users would stay in their random initial cluster.
        own_attention = attention * (
            clusters[user_idx] == np.arange(NUM_CLUSTERS)[:, None]
        )
        evidence = (
            attention
            * np.log(chance.appeal(days, totals[:, post_idx], own_attention))
            * _FIXED_POINT_SCALE
        )
        for cluster_scores, terms in zip(
            scores, evidence.astype(np.int64), strict=True
        ):
            np.add.at(cluster_scores, user_idx, terms)
    return pa.table({"user_id": member_ids, "scores": _to_list_array(scores)})


def _sum_tiles(
    counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a block's post IDs, days and attention totals, and each tile's indices into them."""
    tiles = _deserialize_tiles(counts)
    posts, days = np.hstack([tile[:2] for tile in tiles])
    posts, first_idx, post_idx = np.unique(
        posts, return_index=True, return_inverse=True
    )
    bounds = np.cumsum([0, *(tile.shape[1] for tile in tiles)])
    post_idx = [post_idx[start:end] for start, end in pairwise(bounds)]
    totals = np.zeros((NUM_CLUSTERS, len(posts)), np.int64)
    for indices, tile in zip(post_idx, tiles, strict=True):
        totals[:, indices] += tile[2:]
    return posts, days[first_idx], totals, post_idx


def _membership_arrays(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    members = members.sort_by("user_id")
    return members["user_id"].to_numpy(), members["taste"].to_numpy()


def _sum_attention(
    clusters: np.ndarray, indices: np.ndarray, attention: np.ndarray, size: int
) -> np.ndarray:
    totals = np.zeros(NUM_CLUSTERS * size, np.int64)
    np.add.at(totals, clusters.astype(np.int64) * size + indices, attention)
    return totals.reshape(NUM_CLUSTERS, size)


def _to_list_array(by_cluster: np.ndarray) -> pa.Array:
    offsets = np.arange(0, by_cluster.size + 1, NUM_CLUSTERS, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, by_cluster.T.ravel())


def _serialize_tiles(tiles: pa.Table, matrices: list[np.ndarray]) -> pa.Table:
    """Serialize one matrix per tile, byte-shuffled so that small counts compress to a few bits."""
    byte_planes = (
        matrix.astype("<i8").ravel().view(np.uint8).reshape(-1, 8).T
        for matrix in matrices
    )
    compressed = [
        pa.compress(planes.tobytes(), "zstd", asbytes=True) for planes in byte_planes
    ]
    heights, widths = (
        np.array([matrix.shape for matrix in matrices], np.int64).reshape(-1, 2).T
    )
    block_ids = {
        column: tiles[column].cast(pa.int64())
        for column in ("user_block", "post_block")
    }
    payloads = pa.array(compressed, pa.binary())
    return pa.table(
        {**block_ids, "height": heights, "width": widths, "numbers": payloads}
    )


def _deserialize_tiles(tiles: pa.Table) -> list[np.ndarray]:
    def decode_matrix(height: int, width: int, numbers: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.decompress(numbers, 8 * height * width, "zstd"), np.uint8
        )
        return (
            np.stack(byte_planes.reshape(8, -1), axis=1)
            .view("<i8")
            .reshape(height, width)
        )

    return [
        decode_matrix(**tile)
        for tile in tiles.select(["height", "width", "numbers"]).to_pylist()
    ]
