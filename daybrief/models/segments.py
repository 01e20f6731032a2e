"""Segment users with k-means on their views, likes, messages and active days."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, lit, log1p

from daybrief.operators.daily import sum_columns
from daybrief.operators.user_days import aggregate_app_user_days
from daybrief.storage.scratch import materialize, new_scratch_path

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("views", "likes", "messages", "active_days")


def segment_users(
    feed: DataFrame,
    messages: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 1,
    max_passes: int = 1000,
) -> DataFrame:
    """Return each user's activity counts and segment, numbered from least to most active.

    Counts are transformed with ln(1 + count) so that a few outliers do not dominate the clusters.
    """
    user_totals = (
        aggregate_app_user_days(feed, messages)
        .groupBy("user_id")
        .agg(
            *sum_columns("views", "likes", "messages"), count("*").alias("active_days")
        )
    )
    user_totals = materialize(
        user_totals, new_scratch_path(feed.sparkSession, "user-totals")
    )
    if user_totals.isEmpty():
        return user_totals.withColumn("segment", lit(0))

    features_df = user_totals.withColumn(
        "features", array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    )
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=max_passes, tol=0.005, solver="row"
    ).fit(features_df)
    if model.summary.numIter >= max_passes:
        warnings.warn(
            f"the segments may not have settled in {max_passes} passes", stacklevel=2
        )
    cluster_activity = [center.sum() for center in model.clusterCenters()]
    cluster_order = sorted(
        range(len(cluster_activity)), key=cluster_activity.__getitem__
    )
    segment = array_position(lit(cluster_order), col("prediction")) - 1
    return model.transform(features_df).select(
        *user_totals.columns, segment.cast("int").alias("segment")
    )


def segment_profiles(segmented_users: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, on the log scale used for clustering."""
    means = (
        avg(log1p(feature)).alias(f"mean_log_{feature}") for feature in _FEATURE_COLUMNS
    )
    return segmented_users.groupBy("segment").agg(count("*").alias("users"), *means)
