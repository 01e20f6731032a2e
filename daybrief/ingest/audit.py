"""Data quality checks that count rows which would distort reports. A row can fail several rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from daybrief.functions.dates import event_date, report_deadline
from daybrief.functions.labels import ACTIONS, FEED, MESSENGER, PLATFORMS, SOURCES
from daybrief.functions.rows import explode_records, record
from daybrief.ingest.duplicates import get_event_key_columns


def audit_events(raw_feed: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Return the failed and total raw row counts for each service and rule."""
    common_rules = {
        "null_user": col("user_id").isNull(),
        "null_time": col("time").isNull(),
        "unknown_os": _is_unknown("os", PLATFORMS),
    }
    feed_rules = {
        "null_post": col("post_id").isNull(),
        "unknown_action": _is_unknown("action", ACTIONS),
        "unknown_source": _is_unknown("source", SOURCES),
    }
    return _audit_service(raw_feed, FEED, common_rules | feed_rules).unionByName(
        _audit_service(raw_messages, MESSENGER, common_rules)
    )


def _is_unknown(column: str, allowed_values: Sequence[str]) -> Column:
    return col(column).isNull() | ~col(column).isin(*allowed_values)


def _audit_service(
    df: DataFrame, service: str, content_rules: Mapping[str, Column]
) -> DataFrame:
    # Detecting duplicates already requires grouping by event key, so all rules share that pass.
    events = df.groupBy(*get_event_key_columns(df)).agg(
        count("*").alias("copies"),
        count_if(col("time") > col("loaded_at")).alias("future"),
        count_if(col("loaded_at") > report_deadline(event_date(), 1)).alias("late"),
    )
    failures = {
        rule: when(is_violated, col("copies"))
        for rule, is_violated in content_rules.items()
    }
    failures |= {
        "repeated": col("copies") - 1,
        "future": col("future"),
        "late": col("late"),
    }
    count_exprs = {**failures, "total": col("copies")}
    counts = events.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )
    rule_results = (
        record(service=service, rule=rule, failed=col(rule)) for rule in failures
    )
    return counts.select(explode_records(*rule_results), "total")
