"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    split,
    substr,
    transform,
    translate,
    when,
)

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 converted to the replacement character."""
    return make_valid_utf8(text_or_empty(column))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def encode_sort_key(value: Column, nulls_last: bool = False) -> Column:
    """Encode ``value`` as a non-null string that keeps its byte order and is safe as a join key."""
    return coalesce(concat(lit("="), value), lit(">" if nulls_last else "<"))


def decode_sort_key(key: Column) -> Column:
    """Recover the original value from a key built by ``encode_sort_key``."""
    return when(key.startswith("="), substr(key, lit(2)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline the expression and recompute it per element in array lambdas.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def constant_array(values: Iterable[int | str], element_type: str) -> Column:
    """Build a large array literal without a JVM call per element. Values must not contain commas."""
    joined = ",".join(map(str, values))
    return (split(lit(joined), ",") if joined else array()).cast(
        f"array<{element_type}>"
    )


def is_held_out(id_column: str, folds: int = 5) -> Column:
    """Return whether the id hashes to the holdout fold, excluded from training. False for null."""
    return (crc32(col(id_column).cast("string").cast("binary")) % folds).eqNullSafe(0)
