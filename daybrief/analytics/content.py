"""Post analytics: daily top posts, post lifecycle and like attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    row_number,
    when,
    zeroifnull,
)

from daybrief.functions.dates import duration, seconds_between
from daybrief.functions.labels import ACTIONS, is_like, is_view
from daybrief.functions.numbers import nearest_rank
from daybrief.operators.daily import action_counts, sum_columns, with_ctr
from daybrief.operators.interactions import filter_post_events
from daybrief.operators.timelines import with_time_slot, summarize_with_previous
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

TOP_POSTS_LIMIT = 10

_BOUNDARY_HOUR_COLUMNS = ("half_slot", "short_of_half", "deadline_slot", "deadline")


def get_top_posts(feed: DataFrame) -> DataFrame:
    """Return the ten most viewed posts per day, breaking ties by the smaller id.

    Counting distinct viewers is expensive, so it is done only for the top posts.
    """
    events = filter_post_events(feed)
    # Spark applies the top-N limit within each task before shuffling for this ranking.
    rank_window = Window.partitionBy("date").orderBy(desc("views"), "post_id")
    top_posts = (
        events.groupBy("date", "post_id")
        .agg(*action_counts())
        .filter(col("views") > 0)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= TOP_POSTS_LIMIT)
    )
    # Safe to broadcast: at most ten rows per calendar day.
    reach = (
        events.filter(is_view())
        .join(broadcast(top_posts), ["date", "post_id"])
        .groupBy("date", "rank", "post_id", "views", "likes")
        .agg(count_distinct("user_id").alias("viewers"))
    )
    return with_ctr(
        reach.select("date", "rank", "post_id", "views", "viewers", "likes")
    )


def post_lifecycle(feed: DataFrame) -> DataFrame:
    """Compute each post's totals, views in the first 24 hours and time it reached half its views.

    The first scan aggregates the feed by post and hour. The second examines only two boundary
    hours per post, those containing its median view and its 24-hour cutoff, which avoids sorting
    all of a post's events.
    """
    spark = feed.sparkSession
    events = with_time_slot(filter_post_events(feed))
    with ScratchDir(spark, "lifecycles") as scratch:
        posts = scratch.keep(_compute_hourly_lifecycles(events))
        slots = array_distinct(array("half_slot", "deadline_slot"))
        boundary_hours = posts.select(
            "post_id", explode(slots).alias("slot"), *_BOUNDARY_HOUR_COLUMNS
        )

        slot, time = col("slot"), col("time")
        running_views = F.sum("count").over(
            Window.partitionBy("post_id", slot).orderBy(time)
        )
        is_before_deadline = (slot == col("deadline_slot")) & (time < col("deadline"))
        has_half_views = (slot == col("half_slot")) & (
            col("running") >= col("short_of_half")
        )
        boundary_stats = (
            events.filter(is_view())
            .groupBy("post_id", slot, time)
            .count()
            .join(boundary_hours, ["post_id", "slot"])
            .withColumn("running", running_views)
            .groupBy("post_id")
            .agg(
                F.sum(when(is_before_deadline, col("count"))).alias("last_hour_views"),
                F.min(when(has_half_views, time)).alias("half_views_time"),
            )
        )
        first_day_views = col("whole_hours_views") + zeroifnull("last_hour_views")
        lifecycles = posts.join(boundary_stats, "post_id", "left").select(
            *("post_id", "first_time", "last_time", "views", "viewers", "likes"),
            first_day_views.alias("first_day_views"),
            "half_views_time",
        )
        return materialize(lifecycles, new_scratch_path(spark, "lifecycles"))


def attribute_likes(feed: DataFrame) -> DataFrame:
    """Attribute each like to the same user's latest view of the post at or before it, if any.

    Views and likes are ordered on a single timeline, which avoids a many-to-many join.
    """
    events = (
        filter_post_events(feed)
        .filter(col("action").isin(*ACTIONS))
        .select("user_id", "post_id", "time", is_like().alias("is_like"))
    )

    def aggregate_likes(timelines: DataFrame) -> DataFrame:
        return (
            timelines.filter("is_like")
            .groupBy("user_id", "post_id", col("time").alias("like_time"))
            .agg(*sum_columns("copies"), F.max("previous").alias("view_time"))
            .withColumn(
                "delay_seconds", seconds_between("view_time", "like_time").cast("long")
            )
        )

    view_time = when(~col("is_like"), col("time"))
    return summarize_with_previous(
        events, ["user_id", "post_id"], "is_like", view_time, aggregate_likes
    )


def _compute_hourly_lifecycles(events: DataFrame) -> DataFrame:
    """Compute each post's totals and locate its 24-hour cutoff and median view to the hour."""
    slot = col("slot")
    views = col("views")
    running_views = col("running")
    time_bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    # Grouping sets count each post's distinct viewers in the same scan, in a row with a null slot.
    hourly = (
        events.withColumns({"first_time": col("time"), "last_time": col("time")})
        .groupingSets(
            [("post_id", "slot"), ("post_id", "user_id")], "post_id", "slot", "user_id"
        )
        .agg(*time_bounds, *action_counts())
        .groupBy("post_id", slot)
        .agg(
            *time_bounds,
            *sum_columns("views", "likes"),
            count_if(views > 0).alias("viewers"),
        )
    )
    post_window = Window.partitionBy("post_id").orderBy(asc_nulls_first(slot))
    median_rank = nearest_rank(first(views).over(post_window), 50)
    is_median_slot = (running_views >= col("half")) & (
        running_views - views < col("half")
    )
    count_cols = ("views", "viewers", "likes")
    return (
        hourly.withColumns(
            {
                "running": F.sum(when(slot.isNotNull(), views)).over(post_window),
                "half": median_rank,
                "deadline_slot": F.min(slot).over(post_window) + duration(hours=24),
            }
        )
        .groupBy("post_id")
        .agg(
            F.max(when(is_median_slot, slot)).alias("half_slot"),
            F.max(when(is_median_slot, col("half") - running_views + views)).alias(
                "short_of_half"
            ),
            F.sum(when(slot < col("deadline_slot"), views)).alias("whole_hours_views"),
            F.max("deadline_slot").alias("deadline_slot"),
            *time_bounds,
            *(F.max(when(slot.isNull(), col(name))).alias(name) for name in count_cols),
        )
        .withColumn("deadline", col("first_time") + duration(hours=24))
    )
