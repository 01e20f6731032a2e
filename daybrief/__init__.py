"""Daily product reports and analytics for an app with a news feed and a messenger, on Spark."""

__version__ = "0.1.0"
