"""Deterministic hash-based random values. Unlike ``rand``, they are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def hashed_choice(num_choices: Column | int, seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to an integer from 0 to ``num_choices - 1``."""
    return floor(uniform_hash(seed, *keys) * num_choices).cast("int")
