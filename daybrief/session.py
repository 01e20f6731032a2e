"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with any existing session.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column doubles the time to build a report's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat more distinct stages than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    app_name: str = "daybrief", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and parallelism default to the cluster's settings."""
    conf = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
