"""Ratio, percentage and growth helpers. A zero divisor or null operand yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, rint, try_divide

VALUE_DECIMALS = 4
PERCENT_DECIMALS = 2


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(numerator, denominator)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Scale the double, round half to even and scale back, as NumPy does.

    Spark's ``round`` and ``bround`` use the decimal representation of a double and can give
    different results near ties. Adding zero normalises -0.0 to 0.0.
    """
    scale = float(10**decimals)
    return rint(as_column(value) * scale) / scale + 0.0


def percent(part: Column | str, total: Column | str) -> Column:
    return round_half_even(safe_divide(100 * as_column(part), total), PERCENT_DECIMALS)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change, computed from unrounded operands."""
    return round_half_even(100 * (safe_divide(current, previous) - 1), PERCENT_DECIMALS)


def nearest_rank(count: Column | str, percentile: int) -> Column:
    """Return the 1-based rank of a percentile in ``count`` sorted values, without interpolation."""
    return ceil(as_column(count) * percentile / 100)
