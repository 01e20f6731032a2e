"""Exact quantiles of counts, computed from a histogram instead of a full sort.

Counts that sum to N have at most about sqrt(2N) distinct values, so a group's histogram stays small
regardless of how many users or events the group contains.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from daybrief.functions.numbers import nearest_rank


def with_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    frequency_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add each group's percentiles to its histogram rows, named by the keys of ``percentiles``.

    Uses the nearest-rank method, so every percentile is an observed value.
    """
    group_window = Window.partitionBy(*group_cols)
    ranked = histogram.withColumns(
        {
            "_rank": F.sum(frequency_col).over(group_window.orderBy(value_col)),
            "_size": F.sum(frequency_col).over(group_window),
        }
    )
    quantiles = {
        name: F.min(
            when(col("_rank") >= nearest_rank("_size", percentile), col(value_col))
        ).over(group_window)
        for name, percentile in percentiles.items()
    }
    return ranked.withColumns(quantiles).drop("_rank", "_size")
