"""Catalog of named queries, each taking a session and data directory and returning a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from daybrief.analytics import queries as analytics
from daybrief.estimates import queries as estimates
from daybrief.graph import queries as graph
from daybrief.incremental import queries as incremental
from daybrief.ingest import queries as ingest
from daybrief.models import queries as models
from daybrief.operators import queries as operators
from daybrief.plans import queries as plans
from daybrief.sources import queries as sources
from daybrief.streaming import queries as streaming
from daybrief.upkeep import queries as upkeep

_QUERY_MODULES = (
    plans,
    sources,
    operators,
    ingest,
    incremental,
    upkeep,
    analytics,
    streaming,
    estimates,
    graph,
    models,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the registered ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
