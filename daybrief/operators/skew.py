"""Joins that handle data skew by salting hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from daybrief.storage.scratch import ScratchDir

# Session config keys and defaults: the row count above which a key is hot, and the maximum
# number of narrow rows that ``broadcast_or_salted_join`` will broadcast.
HOT_KEY_ROWS_CONF = ("spark.daybrief.hotKeyRows", "200000")
BROADCAST_ROWS_CONF = ("spark.daybrief.broadcastRows", "200000")

SALT_COUNT_COLUMN = "_salts"

_SALT_COLUMN = "_salt"
_HASH_BUCKETS = 1 << 20


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, each with one salt per task that it needs.

    Keys are tracked in a fixed number of hash buckets (``cells``), which bounds the broadcast size
    however many are hot. A hash collision only splits a key more than necessary: salts affect
    partitioning, never results.
    """

    cells: DataFrame | None
    key_type: str

    @classmethod
    def find(cls, df: DataFrame, key: str) -> Self:
        counts = df.filter(col(key).isNotNull()).groupBy(key).count()
        return cls.above(
            counts, key, "count", int(df.sparkSession.conf.get(*HOT_KEY_ROWS_CONF))
        )

    @classmethod
    def above(cls, loads: DataFrame, key: str, load_col: str, threshold: int) -> Self:
        """Find keys whose ``load_col``, in rows or any unit, exceeds the per-task ``threshold``."""
        spark = loads.sparkSession
        key_type = loads.select(key).dtypes[0][1]
        hot_buckets = (
            loads.filter(col(load_col) > threshold)
            .groupBy(_cell(key, key_type).alias("_cell"))
            .agg(ceil(F.max(load_col) / threshold).alias(SALT_COUNT_COLUMN))
            .toArrow()
        )
        return cls(
            spark.createDataFrame(hot_buckets) if hot_buckets.num_rows else None,
            key_type,
        )

    def __bool__(self) -> bool:
        return self.cells is not None

    def with_salts(self, df: DataFrame, key: str) -> DataFrame:
        """Add each key's salt count as ``SALT_COUNT_COLUMN``, which is 1 for non-hot keys."""
        if not self:
            return df.withColumn(SALT_COUNT_COLUMN, lit(1))
        keyed = df.withColumn("_cell", _cell(key, self.key_type))
        return (
            keyed.join(broadcast(self.cells), "_cell", "left")
            .drop("_cell")
            .fillna(1, SALT_COUNT_COLUMN)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys."""
        return self.spread(df, key).join(lookup_df, how)

    def spread(self, df: DataFrame, key: str) -> "SaltedRows":
        """Distribute the rows of each hot key across its salts.

        The salt is a hash rather than a random value, so task retries partition rows the same way.
        The hash includes the partition ID, so even large numbers of duplicate rows are split up.
        """
        if self:
            salt = pmod(F.hash(spark_partition_id(), *df.columns), SALT_COUNT_COLUMN)
            df = (
                self.with_salts(df, key)
                .withColumn(_SALT_COLUMN, salt)
                .drop(SALT_COUNT_COLUMN)
            )
        return SaltedRows(df, key, self)


@dataclass(frozen=True)
class SaltedRows:
    """The large side of a join, salted so that each group by ``columns`` fits in one task."""

    rows: DataFrame
    key: str
    hot: HotKeys

    @property
    def columns(self) -> list[str]:
        return [self.key, _SALT_COLUMN] if self.hot else [self.key]

    def shuffled(self) -> Self:
        """Hint a sort-merge join, so neither side is broadcast however small its size estimate."""
        return replace(self, rows=self.rows.hint("merge"))

    def bucketed(self, scratch: ScratchDir) -> Self:
        """Store the rows bucketed by ``columns``, so joins and groupings on them skip a shuffle."""
        return replace(self, rows=scratch.keep_bucketed(self.rows, self.columns))

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        if self.hot:
            all_salts = explode(sequence(lit(0), col(SALT_COUNT_COLUMN) - 1))
            lookup_df = (
                self.hot.with_salts(lookup_df, self.key)
                .withColumn(_SALT_COLUMN, all_salts)
                .drop(SALT_COUNT_COLUMN)
            )
        return self.rows.join(lookup_df, self.columns, how).drop(_SALT_COLUMN)


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``df`` and salt them in a join to ``lookup_df``. Reads ``df`` twice."""
    return HotKeys.find(df, key).join(df, lookup_df, key, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a ``lookup_df`` with few rows per key, salting every key.

    The salt is a hash of the column ``by``, which should vary within a key. ``lookup_df`` is
    replicated only to the salts a key uses, so rare keys add no copies. Reads ``df`` twice.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(_SALT_COLUMN, pmod(xxhash64(by), lit(num_salts)))
    replicated = salted.select(key, _SALT_COLUMN).distinct().join(lookup_df, key)
    return salted.join(replicated, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def broadcast_or_salted_join(
    events: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join to a table of fixed-width rows on a low-cardinality key, such as the date.

    ``lookup_df`` is counted and broadcast if it is within the row limit. Otherwise hot keys are
    salted, as a plain shuffle would send each day's events to one task.
    """
    if lookup_df.count() <= int(lookup_df.sparkSession.conf.get(*BROADCAST_ROWS_CONF)):
        return events.join(broadcast(lookup_df), list(on))
    keyed = (
        df.dropna(subset=on).withColumn("_key", struct(*on))
        for df in (events, lookup_df)
    )
    return lookup(next(keyed), next(keyed).drop(*on), "_key").drop("_key")


def _cell(key: str, key_type: str) -> Column:
    """Return the key's hash bucket, casting first because hashes depend on the data type."""
    return pmod(xxhash64(col(key).cast(key_type)), lit(_HASH_BUCKETS))
