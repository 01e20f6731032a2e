"""Streaming job that detects when a post's distinct viewer count reaches each power of ten."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybrief.functions.dates import seconds_between, timestamp_ntz_literal
from daybrief.functions.hashing import hashed_choice
from daybrief.functions.labels import is_view
from daybrief.functions.rows import record, union_all
from daybrief.operators.interactions import filter_post_events
from daybrief.operators.sizing import task_count
from daybrief.operators.skew import HOT_KEY_ROWS_CONF, HotKeys, lookup
from daybrief.operators.timelines import running_count
from daybrief.sources.events import normalize_feed_events, get_table_path
from daybrief.sources.schemas import FEED_ACTIONS, TableSchema
from daybrief.storage.keyed_log import (
    KeyedLog,
    build_bucket_filter,
    create_small_page_writer,
    create_bucket_sorted_writer,
)
from daybrief.storage.ownership import claim_folder
from daybrief.storage.scratch import ScratchDir, cached_on_disk
from daybrief.storage.tables import read_or_empty
from daybrief.streaming.journal import (
    EarliestEventWriter,
    JournalJob,
    JournalWriter,
    batch_stamp_expr,
)
from daybrief.streaming.live_job import read_stream

# Every power of ten that fits in a bigint, starting at 10.
_MILESTONES = [10**power for power in range(1, 19)]

_VIEWER_KEY = ("post_id", "user_id")
_NUM_POST_BUCKETS = 1 << 16
_MILESTONE_SCHEMA = "post_id bigint, milestone bigint, reached_at timestamp_ntz"
_VIEW_COLUMN_TYPES = {**dict.fromkeys(_VIEWER_KEY, "bigint"), "time": "timestamp_ntz"}
_FIRST_VIEWS_SCHEMA = TableSchema(
    "first_views", {**_VIEW_COLUMN_TYPES, "cell": "bigint"}
)
_LARGE_VIEWS_SCHEMA = TableSchema("large_views", _VIEW_COLUMN_TYPES)
_LARGE_FIRST_VIEWS_SCHEMA = TableSchema(
    "large_first_views",
    {**_VIEW_COLUMN_TYPES, "cell": "bigint", "second": "bigint", "is_new": "boolean"},
)


def compute_milestones(latest_views: DataFrame, viewer_counts: DataFrame) -> DataFrame:
    """Return when each post got its 10th, 100th, ... viewer, counting back from total ``viewers``.

    ``latest_views`` must have one row per post and viewer, covering every viewer whose first view
    is after some point in time.
    """
    hot_keys = HotKeys.find(latest_views, "post_id")
    running_counts = running_count(latest_views, "post_id", lit(True), hot_keys)
    viewers_after = col("viewers") - col("total") + col("running")
    milestone = explode(
        _milestones_crossed(viewers_after - col("count"), viewers_after)
    ).alias("milestone")
    reached_at = col("time").alias("reached_at")
    return hot_keys.join(running_counts, viewer_counts, "post_id").select(
        "post_id", milestone, reached_at
    )


class PostMilestonesJob(JournalJob):
    """Tracks each user's first view of each post and derives viewer milestones from them.

    A post's state holds a list of its first views, so computing its milestones takes one lookup.
    Only milestones at or after the post's earliest view in the batch are written, since no others
    can have changed. They are merged by key: a milestone's timestamp can only move earlier.

    Each batch appends every viewer's first view in that batch to the list, until it holds about
    ``listed_views`` entries. The post is then considered *large*: all its views are routed to state
    keyed by post and viewer, which is far more expensive than a list entry, and its viewers are
    only counted. If it crosses a milestone, or a late view precedes its latest milestone, its first
    views are reread starting from the earliest one that changed.
    """

    inputs = (FEED_ACTIONS,)
    key = _VIEWER_KEY
    journal = _FIRST_VIEWS_SCHEMA

    def __init__(self, spark: SparkSession, base_dir: str, listed_views: int = 2000):
        super().__init__(spark, base_dir)
        self._listed_views = listed_views
        self._full_lists = f"{base_dir}/full_lists"
        self._unlisted = f"{base_dir}/unlisted"
        self._large_views = get_table_path(base_dir, _LARGE_VIEWS_SCHEMA)
        self._large_journal = get_table_path(base_dir, _LARGE_FIRST_VIEWS_SCHEMA)
        self.milestones = KeyedLog(
            spark,
            f"{base_dir}/milestones",
            _MILESTONE_SCHEMA,
            _cell(),
            _merge_milestones,
        )
        # A large post has one row per milestone, plus a null-milestone row for its viewer count.
        ddl = f"{_MILESTONE_SCHEMA}, viewers bigint"
        self.large_posts = KeyedLog(
            spark,
            f"{base_dir}/large_posts",
            ddl,
            _cell(),
            _merge_milestones_with_counts,
        )

    def sightings(self, df: DataFrame) -> DataFrame:
        return (
            filter_post_events(normalize_feed_events(df))
            .filter(is_view())
            .select(*_VIEWER_KEY, "time")
        )

    def start_recording(
        self, views: DataFrame, interval: str | None
    ) -> list[StreamingQuery]:
        spark, base_dir = self.spark, self.folder
        claim_folder(spark, f"{base_dir}/earliest", "large-post-viewers")
        claim_folder(spark, self._large_views, "journal")
        router = JournalWriter(spark, f"{base_dir}/arrivals", self.record)
        counter = EarliestEventWriter(
            spark, f"{base_dir}/earliest", self._count_large, self.key
        )
        return [
            *router.start(views, interval=interval),
            *counter.start(
                read_stream(spark, base_dir, _LARGE_VIEWS_SCHEMA), interval=interval
            ),
        ]

    def record(self, views: DataFrame, load_id: str) -> None:
        """Route large posts' views to their own stream and journal the other posts' first views."""
        with ScratchDir(self.spark, load_id) as scratch, cached_on_disk(views):
            view_counts = scratch.keep(views.groupBy("post_id").count())
            large_posts = scratch.keep(self._large_among(view_counts))
            if not large_posts.isEmpty():
                hot_key_threshold = int(self.spark.conf.get(*HOT_KEY_ROWS_CONF))
                hot_keys = HotKeys.above(
                    large_posts, "post_id", "count", hot_key_threshold
                )
                views = hot_keys.join(views, large_posts, "post_id", "left")
                is_small_post = col("was_large").isNull()
                self._pass_on(
                    views.filter(~is_small_post), large_posts.filter("NOT was_large")
                )
                views = views.filter(is_small_post)
            num_partitions = task_count(
                self.spark, view_counts.agg(F.sum("count")).first()[0] or 0
            )
            first_views = (
                views.withColumn("cell", _cell())
                .repartition(num_partitions, "cell")
                .groupBy("cell", *_VIEWER_KEY)
                .agg(F.min("time").alias("time"))
                .sortWithinPartitions("cell")
            )
            create_small_page_writer(first_views).mode("append").parquet(
                self.journal_path
            )

    def prepare(self, changes: DataFrame) -> DataFrame:
        views = sort_array(collect_list(struct("user_id", "time", "batch")))
        batch_views = F.filter("views", lambda view: view["batch"] == col("batch"))
        milestones = _milestones_from_times("views")
        changed_milestones = F.filter(
            milestones, lambda milestone: milestone["reached_at"] >= col("since")
        )
        return (
            changes.withColumn("batch", batch_stamp_expr())
            .groupBy("post_id")
            .agg(views.alias("views"))
            .withColumns(
                {
                    "batch": batch_stamp_expr(),
                    "is_full": size("views") >= self._listed_views,
                }
            )
            .withColumns(
                {
                    "since": array_min(batch_views["time"]),
                    "views": _first_view_times("views"),
                }
            )
            .select("post_id", "is_full", changed_milestones.alias("changed"))
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        with ScratchDir(self.spark, load_id) as scratch:
            # Consuming the batch commits the state, so even a retried batch must be read.
            posts = scratch.keep(batch_df)
            if not (
                full_posts := posts.filter("is_full").select("post_id", "is_full")
            ).isEmpty():
                full_posts.write.mode("append").parquet(self._full_lists)
            self.milestones.add(load_id, posts.select("post_id", inline("changed")))

    def result(self) -> DataFrame:
        large_post_milestones = self.large_posts.read().drop("viewers").dropna()
        return _merge_milestones(self.milestones.read().union(large_post_milestones))

    def _large_among(self, view_counts: DataFrame) -> DataFrame:
        """Return the posts that have outgrown list state; ``was_large`` marks those already promoted."""
        full_posts = self._read(
            self._full_lists, "post_id bigint, is_full boolean"
        ).distinct()
        promoted_posts = self._read(
            self._unlisted, "post_id bigint, was_large boolean"
        ).distinct()
        return (
            view_counts.join(full_posts, "post_id", "left")
            .join(promoted_posts, "post_id", "left")
            .filter(
                (col("count") > self._listed_views) | col("is_full") | col("was_large")
            )
            .select("post_id", "count", col("was_large").isNotNull().alias("was_large"))
        )

    def _pass_on(self, views: DataFrame, new_large_posts: DataFrame) -> None:
        """Append views to the large-post stream and backfill newly large posts from the journal.

        A post is marked as large only after its backfill has been written.
        """
        views.select(*_VIEW_COLUMN_TYPES).write.mode("append").parquet(
            self._large_views
        )
        if new_large_posts.isEmpty():
            return
        bucket_views = self._read(self.journal_path, self.journal.ddl).filter(
            build_bucket_filter(new_large_posts, _cell())
        )
        backfill_views = bucket_views.join(new_large_posts, "post_id", "left_semi")
        backfill_views.select(*_VIEW_COLUMN_TYPES).write.mode("append").parquet(
            self._large_views
        )
        promoted_posts = new_large_posts.select("post_id", lit(True).alias("was_large"))
        promoted_posts.write.mode("append").parquet(self._unlisted)

    def _count_large(self, changes: DataFrame, load_id: str) -> None:
        with ScratchDir(self.spark, load_id) as scratch:
            changes = scratch.keep(changes)
            large_posts = scratch.keep(self._large_posts_in(changes))
            if not (self.large_posts.ends_with(load_id) or large_posts.isEmpty()):
                self.large_posts.add(
                    load_id, scratch.keep(self._recount(large_posts, changes, scratch))
                )
            views = changes.withColumn("second", _to_epoch_seconds("time"))
            writer = create_bucket_sorted_writer(
                views, _cell(), "is_new", "second", "user_id"
            )
            writer.mode("append").parquet(self._large_journal)

    def _large_posts_in(self, changes: DataFrame) -> DataFrame:
        """Return each changed post's updated ``viewers`` (null if newly large) and recount flag."""
        deltas = changes.groupBy("post_id").agg(
            count_if("is_new").alias("gained"), F.min("time").alias("since")
        )
        previous_aggs = F.max("viewers").alias("before"), F.max("reached_at").alias(
            "last_reached"
        )
        previous_state = self.large_posts.read().groupBy("post_id").agg(*previous_aggs)
        before = col("before")
        after = col("before") + col("gained")
        needs_recount = (size(_milestones_crossed(before, after)) > 0) | (
            col("since") < col("last_reached")
        )
        return deltas.join(previous_state, "post_id", "left").select(
            "post_id", "since", after.alias("viewers"), needs_recount.alias("is_due")
        )

    def _recount(
        self, large_posts: DataFrame, changes: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Return the rows to add to ``self.large_posts``. Newly large posts are counted in full."""
        is_newly_large = col("viewers").isNull()
        since_seconds = (
            large_posts.filter("is_due")
            .agg(F.min(_to_epoch_seconds("since")))
            .first()[0]
            or 0
        )
        # Read all corrections: they are few, and any of them may have moved a recent view earlier.
        is_needed = (col("second") >= since_seconds) | ~col("is_new")
        journal_filter = (
            build_bucket_filter(large_posts.filter("is_due"), _cell()) & is_needed
        )
        stored_views = self._read(
            self._large_journal, _LARGE_FIRST_VIEWS_SCHEMA.ddl
        ).filter(journal_filter)

        posts_to_recount = large_posts.filter(col("is_due") | is_newly_large).select(
            "post_id", "viewers"
        )
        views = scratch.keep(
            lookup(union_all(stored_views, changes), posts_to_recount, "post_id")
            .groupBy(*_VIEWER_KEY, "viewers")
            .agg(F.min("time").alias("time"))
            .filter((_to_epoch_seconds("time") >= since_seconds) | is_newly_large)
        )
        new_post_counts = (
            views.filter(is_newly_large)
            .groupBy("post_id")
            .agg(count("*").alias("viewers"))
        )
        viewer_counts = new_post_counts.union(
            large_posts.filter(~is_newly_large).select("post_id", "viewers")
        )
        return union_all(compute_milestones(views, viewer_counts), viewer_counts)

    def _read(self, path: str, ddl: str) -> DataFrame:
        return read_or_empty(self.spark, path, StructType.fromDDL(ddl))


def _cell() -> Column:
    return hashed_choice(_NUM_POST_BUCKETS, 0, "post_id").cast("bigint")


def _to_epoch_seconds(time_col: str) -> Column:
    """Convert to epoch seconds, since Spark can skip Parquet pages on bigint but not timestamp_ntz."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), time_col).cast(
        "bigint"
    )


def _milestones_crossed(before: Column, after: Column) -> Column:
    return F.filter(
        lit(_MILESTONES), lambda milestone: milestone.between(before + 1, after)
    )


def _first_view_times(views: str) -> Column:
    """Return the sorted first-view times from an array of views ordered by viewer and time."""

    def is_first_view(view: Column, index: Column) -> Column:
        return ~get(views, index - 1)["user_id"].eqNullSafe(view["user_id"])

    return sort_array(F.filter(views, is_first_view)["time"])


def _milestones_from_times(times_col: str) -> Column:
    def to_milestone_struct(milestone: Column) -> Column:
        return record(
            milestone=milestone, reached_at=element_at(times_col, milestone.cast("int"))
        )

    return transform(_milestones_crossed(lit(0), size(times_col)), to_milestone_struct)


def _merge_milestones(versions: DataFrame, *more: Column) -> DataFrame:
    earliest = F.min("reached_at").alias("reached_at")
    return versions.groupBy("post_id", "milestone").agg(earliest, *more)


def _merge_milestones_with_counts(versions: DataFrame) -> DataFrame:
    return _merge_milestones(versions, F.max("viewers").alias("viewers"))
