"""The daily pipeline: ingest a delivery into a persistent store, then publish the report."""

from datetime import date

from pyspark.sql import DataFrame

from daybrief.defaults import WINDOW_DAYS
from daybrief.functions.dates import today, window_bounds
from daybrief.plans.jobs import bundle_archive, publish_app_report
from daybrief.plans.runs import APP_REPORT
from daybrief.storage import files
from daybrief.upkeep.store import Delivery, PersistentStore


def run_daily_pipeline(
    delivery: Delivery,
    store_dir: str,
    archive_dir: str,
    as_of: date | None = None,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Ingest a delivery, update first-seen dates and publish the app report for ``as_of``.

    Reads only the delivery and the report window, never the full history. Repeating a published
    run changes nothing, so late-arriving rows never enter its report. If an earlier run was
    interrupted, this fails until that run has been retried.
    """
    spark = delivery.feed_rows.sparkSession
    as_of = as_of or today()
    store = PersistentStore(spark, store_dir)
    store.receive(delivery)
    success_marker = f"{archive_dir}/_mornings/{as_of}/{delivery.name}"
    if files.exists(spark, success_marker):
        return bundle_archive(spark, archive_dir).read(APP_REPORT, as_of)

    store.require_first_seen()
    if window_bounds(as_of, days)[0] < store.horizon():
        raise ValueError(
            f"the report needs events from before {store.horizon()}, now expired"
        )
    events = store.feed.events(), store.messages.events()
    report = publish_app_report(*events, archive_dir, as_of, days, store.first_seen)
    files.mark(spark, success_marker)
    return report
