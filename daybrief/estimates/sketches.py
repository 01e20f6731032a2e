"""Approximate metrics from sketches whose size is independent of the number of events.

Each task builds partial sketches during the scan, so only the sketches are shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
    when,
)

from daybrief.defaults import ROLLING_WINDOW_DAYS
from daybrief.functions.dates import seconds_between
from daybrief.functions.labels import APP
from daybrief.functions.rows import explode_records, record
from daybrief.operators.user_days import union_activity
from daybrief.storage.tables import DatePartitionedTable

# Log2 sketch sizes. The HLL sketch takes 8 KiB for a 0.8% standard error on distinct counts;
# the Theta sketch takes 256 KiB for an intersection error of 0.6% of the union.
_DISTINCT_LG_K = 14
_OVERLAP_LG_K = 15

# The relative rank error of the delay quantiles is at most 1 / accuracy.
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
_DELAY_ACCURACY = 5000

# With this many counters, the frequent-items sketch error is below 0.05% of the total row count.
_MAX_TRACKED_IDS = 6000
_NUM_MERGE_GROUPS = 32


class AudienceSketches:
    """A table of HyperLogLog sketches of distinct users per service and date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(
            spark, path, "service string, users binary, date date"
        )

    def update(self, feed_df: DataFrame, messages_df: DataFrame) -> None:
        """Overwrite the sketches for the dates in the input, which must contain complete days."""
        sketch = hll_sketch_agg("user_id", _DISTINCT_LG_K).alias("users")
        self._table.replace_days(
            union_activity(feed_df, messages_df).groupBy("service", "date").agg(sketch)
        )

    def users_between(self, start_date: date, end_date: date) -> DataFrame:
        """Estimate distinct users per service over an inclusive date range."""
        sketches_df = self._by_service().filter(
            col("date").between(start_date, end_date)
        )
        return sketches_df.groupBy("service").agg(
            _estimate_union_size(col("users")).alias("users")
        )

    def rolling(self) -> DataFrame:
        """Estimate rolling 1-, 7- and 30-day active users per service and date with events."""
        age = col("age")
        day_offsets = sequence(lit(0), lit(max(ROLLING_WINDOW_DAYS.values()) - 1))
        active_user_aggs = (
            _estimate_union_size(when(age < window_days, col("users"))).alias(name)
            for name, window_days in ROLLING_WINDOW_DAYS.items()
        )
        return (
            self._by_service()
            .withColumn("age", explode(day_offsets))
            .groupBy("service", date_add("date", age).alias("date"))
            .agg(*active_user_aggs)
            .filter(col("dau") > 0)
        )

    def _by_service(self) -> DataFrame:
        return self._table.read().withColumn(
            "service", explode(array("service", lit(APP)))
        )


def estimate_service_overlap(
    feed_df: DataFrame, messages_df: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Estimate how many of each day's feed users sent a message 0 to ``max_lag_days`` days later."""
    user_sketch = theta_sketch_agg("user_id", _OVERLAP_LG_K)
    readers_df = feed_df.groupBy(col("date").alias("feed_date")).agg(
        user_sketch.alias("readers")
    )
    senders_df = messages_df.groupBy(col("date").alias("message_date")).agg(
        user_sketch.alias("senders")
    )
    message_dates = sequence("feed_date", date_add("feed_date", max_lag_days))
    overlap = theta_sketch_estimate(theta_intersection("readers", "senders"))
    return (
        readers_df.withColumn("message_date", explode(message_dates))
        .join(senders_df, "message_date")
        .select("feed_date", "message_date", overlap.alias("shared_users"))
    )


def estimate_arrival_delay(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from event time to load time, per service and date."""
    delay = seconds_between("time", "loaded_at").cast("double")
    quantiles = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _DELAY_ACCURACY
    )
    return (
        union_activity(feed_df, messages_df)
        .groupBy("service", "date")
        .agg(
            count("*").alias("events"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
            F.max(delay).alias("max_seconds"),
        )
    )


def find_heavy_hitters(feed_df: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the users and posts whose estimated share of feed events is at least ``min_share``.

    The default threshold includes every ID with a true share of 0.5% or more and none below 0.4%.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.001 and 1, got {min_share}")
    ids = explode_records(
        *(record(kind=kind, id=col(f"{kind}_id")) for kind in ("user", "post"))
    )
    max_tracked = lit(_MAX_TRACKED_IDS)
    k = lit(int(2 / min_share))
    # Aggregate in two stages so that no single task has to merge all the partial sketches.
    partial_df = (
        feed_df.select(
            pmod(unix_date("date"), lit(_NUM_MERGE_GROUPS)).alias("group"), ids
        )
        .groupBy("kind", "group")
        .agg(
            call_function("approx_top_k_accumulate", col("id"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged_df = partial_df.groupBy("kind").agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        merged_df.select(
            "kind", inline(top_k).alias("id", "estimated_rows"), "total_rows"
        )
        .filter(col("id").isNotNull())
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


def _estimate_union_size(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, True))
