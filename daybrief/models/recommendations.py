"""Recommend trending posts, weighted by their appeal to the user's taste cluster.

All users in a cluster share one ranking of every candidate post, and each user receives the top
posts they have not interacted with. No candidates are pruned up front, yet the cost scales with
the number of events rather than with users times posts.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    exp,
    lit,
    log,
    map_from_entries,
    posexplode,
    struct,
    unix_date,
    when,
)

from daybrief.functions.dates import at_hour, seconds_between
from daybrief.functions.labels import is_like
from daybrief.models.tastes import fit_taste_clusters
from daybrief.operators.interactions import filter_post_events
from daybrief.operators.ranking import first_free_positions, with_position
from daybrief.operators.sizing import tasks_sized_for
from daybrief.operators.skew import SALT_COUNT_COLUMN, HotKeys, lookup
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

NUM_RECOMMENDATIONS = 10

# Half-life of a post's momentum (time-decayed popularity). Momentum is summed as fixed-point
# integers, so that summation order cannot change a ranking.
_HALF_LIFE_SECONDS = 8 * 3600
_FIXED_POINT_SCALE = 1e6

# Momentum weight of a user who liked a post, relative to one who only viewed it.
_LIKE_WEIGHT = 5

# Most users are served from this many top-ranked posts. Affects performance only, not results.
_LEADING = 2048


def recommend_posts(
    feed: DataFrame, cutoff: date, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return ranked recommendations for each user with a like, using events before ``cutoff``.

    A user's candidates are the posts with at least one like that they have not interacted with.
    """
    spark = feed.sparkSession
    with ScratchDir(spark, "recommendations") as scratch:
        with tasks_sized_for(feed):
            pairs = scratch.keep(_first_interactions(feed, cutoff))
        hot_users = HotKeys.find(pairs, "user_id")
        hot_posts = HotKeys.find(pairs, "post_id")
        user_clusters, appeal, _ = fit_taste_clusters(
            pairs, hot_users, hot_posts, scratch
        )
        rankings = scratch.keep(_rank_candidates(pairs, appeal, scratch))

        # For a user who has seen n posts, the top n + ``top_k`` contain enough unseen posts.
        search_depth = when(bool_or("liked"), count("*") + top_k).alias("reach")
        likers = pairs.groupBy("user_id").agg(search_depth).dropna()
        likers = scratch.keep(likers.join(user_clusters.hint("merge"), "user_id"))
        seen_positions = _find_seen_positions(
            pairs, likers, rankings, hot_users, hot_posts
        )
        unseen_positions = scratch.keep(
            first_free_positions(seen_positions, ["user_id", "taste"], top_k)
        )

        posts_by_position = rankings.groupBy("position").agg(
            _collect_by_cluster("post_id").alias("posts")
        )
        recommendations = lookup(
            unseen_positions, posts_by_position, "position"
        ).select("user_id", "rank", col("posts")[col("taste")].alias("post_id"))
        return materialize(recommendations, new_scratch_path(spark, "recommendations"))


def with_hits(recommendations: DataFrame, feed: DataFrame, cutoff: date) -> DataFrame:
    """Add ``hit``: whether the user liked the recommended post on or after ``cutoff``."""
    join_keys = ["user_id", "post_id"]
    likes = (
        feed.filter(is_like() & (col("date") >= cutoff)).select(*join_keys).distinct()
    )
    return recommendations.join(
        likes.withColumn("liked", lit(True)), join_keys, "left"
    ).select("user_id", "rank", "post_id", col("liked").isNotNull().alias("hit"))


def _first_interactions(feed: DataFrame, cutoff: date) -> DataFrame:
    """Return each user-post pair's first interaction, with its momentum at the end of that day."""
    liked = bool_or(is_like())
    age_seconds = seconds_between(F.min("time"), at_hour(F.min("date"), 24)).cast(
        "double"
    )
    momentum = when(liked, _LIKE_WEIGHT).otherwise(1) * F.pow(
        0.5, age_seconds / _HALF_LIFE_SECONDS
    )
    return (
        filter_post_events(feed)
        .filter(col("date") < cutoff)
        .groupBy("user_id", "post_id")
        .agg(
            F.min("date").alias("date"),
            liked.alias("liked"),
            (1 + liked.cast("int")).alias("attention"),
            (momentum * _FIXED_POINT_SCALE).cast("long").alias("momentum"),
        )
    )


def _rank_candidates(
    pairs: DataFrame, appeal: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Rank the candidate posts within each taste cluster by momentum and appeal.

    Momentum is summed as of each post's latest day, then decayed in log space to avoid underflow.
    """
    daily_decay = math.log(2) * 86400 / _HALF_LIFE_SECONDS
    decayed_momentum = col("momentum") * exp(-daily_decay * datediff("newest", "date"))
    log_momentum = log(F.sum(decayed_momentum.cast("long"))) + daily_decay * unix_date(
        F.max("date")
    )
    scored_posts = (
        pairs.groupBy("post_id", "date")
        .agg(count_if("liked").alias("likers"), F.sum("momentum").alias("momentum"))
        .withColumn("newest", F.max("date").over(Window.partitionBy("post_id")))
        .groupBy("post_id")
        .agg(F.sum("likers").alias("likers"), log_momentum.alias("pace"))
        .filter(col("likers") > 0)
        .join(appeal, "post_id")
        .select(
            "post_id", "likers", "pace", posexplode("appeal").alias("taste", "factor")
        )
        .select(
            "taste", "post_id", "likers", (col("pace") + log("factor")).alias("score")
        )
    )
    sort_order = [desc("score"), desc("likers"), asc("post_id")]
    return with_position(scored_posts, "taste", sort_order, scratch).drop(
        "likers", "score"
    )


def _find_seen_positions(
    pairs: DataFrame,
    likers: DataFrame,
    rankings: DataFrame,
    hot_users: HotKeys,
    hot_posts: HotKeys,
) -> DataFrame:
    """Return each liker's seen ranking positions below ``reach``, plus ``reach`` as a sentinel.

    Only pairs that can fall within ``reach`` are shuffled: those with a top-ranked post, and those
    of a user whose ``reach`` extends past the top-ranked posts.
    """
    # The broadcast is bounded to a fixed number of posts per taste cluster.
    top_posts = rankings.filter(col("position") < _LEADING).groupBy("post_id").count()
    relevant_pairs = (
        HotKeys.above(likers, "user_id", "reach", _LEADING)
        .with_salts(pairs, "user_id")
        .join(broadcast(top_posts), "post_id", "left")
        .filter(col("count").isNotNull() | (col(SALT_COUNT_COLUMN) > 1))
        .select("user_id", "post_id")
    )
    seen_pairs = hot_users.spread(relevant_pairs, "user_id").shuffled().join(likers)
    positions_by_post = rankings.groupBy("post_id").agg(
        _collect_by_cluster("position").alias("places")
    )
    return (
        hot_posts.spread(seen_pairs, "post_id")
        .shuffled()
        .join(positions_by_post)
        .withColumn("position", col("places")[col("taste")])
        .filter(col("position") < col("reach"))
        .select("user_id", "taste", "position")
        .union(likers.select("user_id", "taste", "reach"))
    )


def _collect_by_cluster(column: str) -> Column:
    """Collect ``column`` into a map keyed by taste cluster, given one row per cluster."""
    return map_from_entries(collect_list(struct("taste", column)))
