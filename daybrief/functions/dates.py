"""Report window and timestamp arithmetic helpers.

Event timestamps are timezone-naive and represent UTC. Several Spark functions (``date_trunc``,
``unix_timestamp``, ``timestamp_diff``) convert such values through the session time zone, which
shifts them around daylight saving transitions. These helpers avoid that conversion.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    date_sub,
    lit,
    make_dt_interval,
    sequence,
    window,
)

from daybrief.defaults import REPORT_HOUR, WINDOW_DAYS
from daybrief.functions.numbers import as_column


def today() -> date:
    return datetime.now(UTC).date()


def window_bounds(as_of: date, days: int = WINDOW_DAYS) -> tuple[date, date]:
    """Return the inclusive start and end dates of the ``days`` full days before ``as_of``."""
    if days < 1:
        raise ValueError(f"a report window needs at least one day, got {days}")
    return as_of - timedelta(days), as_of - timedelta(1)


def in_window(
    as_of: date, days: int = WINDOW_DAYS, column: Column | str = "date"
) -> Column:
    return as_column(column).between(*window_bounds(as_of, days))


def window_dates(as_of: Column | str, days: int = WINDOW_DAYS) -> Column:
    """Return an ascending array of the dates in the report window for ``as_of``."""
    return sequence(date_sub(as_of, days), date_sub(as_of, 1))


def event_date(moment: Column | str = "time") -> Column:
    return as_column(moment).cast("date")


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def report_due_time(as_of: date) -> datetime:
    """Return the time at which the report for ``as_of`` is due."""
    return datetime.combine(as_of, time(REPORT_HOUR))


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat(" ")).cast("timestamp_ntz")


def local_midnight(day: date, time_zone: str) -> Column:
    """Return the UTC timestamp at which ``day`` starts in ``time_zone``."""
    return convert_timezone(
        lit(time_zone), lit("UTC"), timestamp_ntz_literal(start_of_day(day))
    )


def duration(*, hours: int = 0, minutes: int = 0) -> Column:
    return make_dt_interval(hours=lit(hours), mins=lit(minutes))


def at_hour(day: Column | str, hour: Column | int) -> Column:
    return as_column(day).cast("timestamp_ntz") + make_dt_interval(hours=lit(hour))


def report_deadline(day: Column | str, offset_days: int) -> Column:
    """Return the due time of the report dated ``offset_days`` days after ``day``."""
    return at_hour(date_add(day, offset_days), REPORT_HOUR)


def slot_start(moment: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window containing ``moment``. Drops rows where it is null."""
    return window(moment, f"{minutes} minutes").start


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds as an exact decimal, negative if ``end`` precedes ``start``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
