"""Category labels. Matching is case- and whitespace-sensitive, and null matches no label."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from daybrief.functions.numbers import as_column

# The values of the event tables' action, os and source columns that the reports break out.
ACTIONS = VIEW, LIKE = ("view", "like")
PLATFORMS = IOS, ANDROID = ("iOS", "Android")
SOURCES = ADS, ORGANIC = ("ads", "organic")

# The two services, plus the app-wide rollup.
SERVICES = FEED, MESSENGER, APP = ("feed", "messenger", "app")

OTHER = "other"


def matches_label(column: Column | str, label: str) -> Column:
    """Check whether the column equals ``label``; a null value yields false rather than null."""
    return as_column(column).eqNullSafe(label)


def is_view() -> Column:
    return matches_label("action", VIEW)


def is_like() -> Column:
    return matches_label("action", LIKE)


def label_or_other(column: Column | str, labels: Sequence[str]) -> Column:
    value = as_column(column)
    return when(value.isin(*labels), value).otherwise(OTHER)


def label_index(column: Column | str, labels: Sequence[str]) -> Column:
    """Return the value's index in ``labels``, or ``len(labels)`` if it is not listed."""
    index_cases = (
        when(matches_label(column, label), index) for index, label in enumerate(labels)
    )
    return coalesce(*index_cases, lit(len(labels)))


def segment_columns() -> dict[str, Column]:
    """Return the feed's ``platform`` and acquisition ``channel`` columns, with three values each."""
    return {
        "platform": label_or_other("os", PLATFORMS),
        "channel": label_or_other("source", SOURCES),
    }


def greatest_label(column: Column | str, labels: Sequence[str]) -> Column:
    """Aggregate to the group's bytewise maximum if it is in ``labels``, otherwise to "other".

    ``max`` on a string column would force a sort aggregate. Instead, each value is encoded as an
    integer rank relative to the sorted labels (even between labels, odd on a match). This
    preserves the ordering, allows a hash aggregate and keeps long strings out of the shuffle.
    """
    value = as_column(column)
    sorted_labels = sorted(labels)
    rank_terms = (
        (value >= label).cast("int") + (value > label).cast("int")
        for label in sorted_labels
    )
    max_rank = F.max(sum(rank_terms))
    label_cases = [
        when(max_rank == 2 * index + 1, label)
        for index, label in enumerate(sorted_labels)
    ]
    return coalesce(*label_cases, lit(OTHER))
