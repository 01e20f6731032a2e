"""Bitset helpers that pack small sets of offsets, such as a user's active days, into a bigint.

``bit_or`` builds a bitset in a regular hash aggregate, whereas an array would require a sort.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bitwise_not, call_function, lit, when

from daybrief.functions.numbers import as_column


def bit_mask(offset: Column) -> Column:
    """Return a mask with only the bit at ``offset`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))


def shift_right(bits: Column | str, offset: Column | int) -> Column:
    """Apply an unsigned right shift, discarding the bits below ``offset``."""
    return call_function("shiftrightunsigned", as_column(bits), lit(offset).cast("int"))


def below(bits: Column | str, offset: int) -> Column:
    """Keep only the bits below ``offset``."""
    return as_column(bits).bitwiseAND((1 << offset) - 1)


def lowest(bits: Column) -> Column:
    """Return the index of the lowest set bit, or null if none. Bit 63 must not be the only one set."""
    return when(bits != 0, bit_count(bitwise_not(bits).bitwiseAND(bits - 1)))
