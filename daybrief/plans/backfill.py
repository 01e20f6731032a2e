"""Backfill all missed reports in a single run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.dates import window_dates
from daybrief.operators.daily import daily_messages, aggregate_engagement, join_daily
from daybrief.plans.runs import APP_REPORT, missed_reports
from daybrief.storage.ownership import claim_folder
from daybrief.storage.scratch import materialize, new_scratch_path
from daybrief.storage.tables import collect_distinct_dates, overwrite_partitions


def build_missed_reports(
    feed: DataFrame, messages: DataFrame, runs: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Build the daily table for each missed report.

    Only dates covered by a missed report are read, and each date is aggregated once even when
    report windows overlap.
    """
    report_dates = missed_reports(runs).withColumn(
        "date", explode(window_dates("as_of", days))
    )
    date_filter = col("date").isin(collect_distinct_dates(report_dates))
    daily = join_daily(
        aggregate_engagement(feed.filter(date_filter)),
        daily_messages(messages.filter(date_filter)),
        how="left",
    )
    message_count = when(col("report") == APP_REPORT, coalesce("messages", lit(0)))
    return report_dates.join(daily, "date").select(
        "report",
        "as_of",
        "date",
        "dau",
        "views",
        "likes",
        "ctr",
        message_count.alias("messages"),
    )


def backfill(
    feed: DataFrame,
    messages: DataFrame,
    runs: DataFrame,
    output_dir: str,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Write missed reports, partitioned by ``report`` and ``as_of``, and return the rows written.

    ``output_dir`` must not contain other data, especially an archive, which has the same layout.
    """
    claim_folder(feed.sparkSession, output_dir, "backfilled-tables")
    reports_df = build_missed_reports(feed, messages, runs, days)
    reports_df = materialize(
        reports_df, new_scratch_path(feed.sparkSession, "missed-reports")
    )
    overwrite_partitions(reports_df, output_dir, "report", "as_of")
    return reports_df
