"""Per-day aggregates of events, and operations on the resulting daily tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, when

from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.dates import in_window
from daybrief.functions.labels import LIKE, VIEW, matches_label
from daybrief.functions.numbers import percent, safe_divide


def filter_trailing_days(
    df: DataFrame, as_of: date, days: int = WINDOW_DAYS, column: str = "date"
) -> DataFrame:
    """Filter to the ``days`` full days before ``as_of``."""
    return df.filter(in_window(as_of, days, column))


def label_counts(column: str, labels: Mapping[str, str]) -> list[Column]:
    """Build a conditional count for each entry of ``labels``, which maps output names to labels."""
    return [
        count_if(matches_label(column, label)).alias(name)
        for name, label in labels.items()
    ]


def action_counts() -> list[Column]:
    return label_counts("action", {"views": VIEW, "likes": LIKE})


def sum_columns(*columns: str) -> list[Column]:
    """Build sums aliased to their input column names, for rolling counts up to a coarser grain."""
    return [F.sum(column).alias(column) for column in columns]


def first_event_time(condition: Column) -> Column:
    """Return the earliest time of a group's events matching ``condition``, or null if none do."""
    return F.min(when(condition, col("time")))


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add the unrounded click-through rate (likes per view), which is null with no views."""
    return counts.withColumn("ctr", safe_divide("likes", "views"))


def with_shares(
    counts: DataFrame, part_cols: Sequence[str], total_col: str
) -> DataFrame:
    """Add ``<part>_p`` for each of ``part_cols``: its rounded percentage of ``total_col``."""
    return counts.withColumns(
        {f"{part}_p": percent(part, total_col) for part in part_cols}
    )


def count_daily_distinct(events: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the exact count of distinct non-null values of ``column`` per day."""
    return events.groupBy("date").agg(count_distinct(column).alias(output_col))


def daily_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy("date").agg(count("*").alias("messages"))


def aggregate_engagement(feed: DataFrame, by: Sequence[str] = ("date",)) -> DataFrame:
    """Compute active users, views, likes and click-through rate per group.

    With a single distinct count, Spark partially aggregates each user's rows before the shuffle
    and partitions each group by user, so neither a busy day nor a busy account causes skew.
    """
    dau = count_distinct("user_id").alias("dau")
    return with_ctr(feed.groupBy(*by).agg(dau, *action_counts()))


def join_daily(*tables: DataFrame, how: str = "inner") -> DataFrame:
    """Join daily tables on ``date``. An inner join drops dates missing from any table."""
    return reduce(lambda left, right: left.join(right, "date", how), tables)


def sort_by_date_desc(daily: DataFrame) -> DataFrame:
    return daily.orderBy(desc("date"))


def latest(daily: DataFrame, days: int = 1) -> DataFrame:
    """Return the latest ``days`` rows of a daily table, regardless of gaps between dates."""
    return sort_by_date_desc(daily).limit(days)
