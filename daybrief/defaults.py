"""Reporting defaults shared by all jobs."""

from datetime import date

# Number of full days that a report covers before its report date.
WINDOW_DAYS = 7

# Hour (UTC) of the report date at which reports are due.
REPORT_HOUR = 11

# Lookback window, in calendar days, for each rolling active-user metric.
ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# An inactivity gap longer than this ends a session.
SESSION_GAP_MINUTES = 30

# Default report date for named queries, fixed so that their results are reproducible.
# Scheduled jobs default to today instead.
PINNED_REPORT_DATE = date(2024, 1, 31)
