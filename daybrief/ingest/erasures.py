"""The registry of erased users, which stops late deliveries from reintroducing their data."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from daybrief.functions import bits
from daybrief.functions.dates import event_date, timestamp_ntz_literal
from daybrief.operators.skew import HotKeys
from daybrief.sources.schemas import TableSchema
from daybrief.storage import files
from daybrief.storage.scratch import cached_on_disk
from daybrief.storage.tables import read_or_empty

_USERS_SCHEMA = TableSchema("users to erase", {"user_id": "bigint"})

# Maps each user id column to the flag that is set when it matches an erasure.
_MATCH_FLAG_COLUMNS = {"user_id": "is_own", "receiver_id": "is_addressed"}

# Size of the bitmap of erased ids, in 64-bit words. Affects performance only, not results.
_BITMAP_WORDS = 1 << 19


class ErasureRegistry:
    """Each erased ``user_id`` and its ``cutoff``, which covers rows with earlier or null times."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark = spark
        self._path = f"{store_dir}/erasures"

    def add(self, users: DataFrame, cutoff: datetime) -> None:
        """Register user ids, ignoring nulls and duplicates. Each user's latest cutoff applies."""
        entries = (
            _USERS_SCHEMA.conform(users)
            .dropna()
            .withColumn("cutoff", timestamp_ntz_literal(cutoff))
        )
        entries.subtract(self.read()).write.mode("append").parquet(self._path)

    def exists(self) -> bool:
        return files.exists(self._spark, self._path)

    def read(self) -> DataFrame:
        return self._entries().groupBy("user_id").agg(F.max("cutoff").alias("cutoff"))

    def first_cutoff_day(self) -> date:
        """Return the earliest cutoff date. All erased users' events before it are covered."""
        return self._entries().agg(F.min(event_date("cutoff"))).first()[0] or date.max

    def hot_users(self, df: DataFrame) -> HotKeys:
        """Find skewed user ids among the erasure candidates. Reusable for any subset of ``df``."""
        candidates, _ = self._sift(df)
        return _find_hot_users(candidates)

    def covered(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Return the rows that ``scrub`` would drop or modify."""
        candidates, _ = self._sift(df)
        return (
            self._flagged(candidates, hot_keys)
            .filter("is_own OR is_addressed")
            .select(*df.columns)
        )

    def scrub(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Drop erased users' own covered rows, and null out ``receiver_id`` where it is covered."""
        if not self.exists():
            return df
        candidates, unaffected = self._sift(df)
        scrubbed = self._flagged(candidates, hot_keys).filter("NOT is_own")
        if "receiver_id" in df.columns:
            scrubbed = scrubbed.withColumn(
                "receiver_id", expr("if(is_addressed, null, receiver_id)")
            )
        return scrubbed.select(*df.columns).unionByName(unaffected)

    @contextmanager
    def scrub_and_split(
        self, df: DataFrame, is_valid: Column
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the scrubbed rows where ``is_valid`` is true and where it is false, one scan each.

        One scan selects the invalid rows together with all erasure candidates. These are cached,
        because a scratch table would leave erased users' rows behind after a failure.
        """
        if not self.exists():
            yield df.filter(is_valid), df.filter(~is_valid)
            return
        candidates, unaffected = self._sift(df, also=~is_valid)
        with cached_on_disk(candidates):
            scrubbed = self.scrub(candidates)
            yield scrubbed.filter(is_valid).unionByName(unaffected), scrubbed.filter(
                ~is_valid
            )

    def _entries(self) -> DataFrame:
        schema = StructType.fromDDL("user_id bigint, cutoff timestamp_ntz")
        return read_or_empty(self._spark, self._path, schema)

    def _sift(
        self, df: DataFrame, also: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into erasure candidates and unaffected rows, which can skip the shuffle.

        Each erased id sets one bit in a fixed-size broadcast bitmap that acts as a Bloom filter.
        Rows matching ``also`` are always returned as candidates, regardless of their user ids.
        """
        word_index, offset = _bitmap_position("user_id")
        bitmap_aggs = bit_or(bits.bit_mask(offset)).alias("_bits"), F.max(
            "cutoff"
        ).alias("_until")
        bitmap = broadcast(
            self._entries().groupBy(word_index.alias("_word")).agg(*bitmap_aggs)
        )
        flagged = df.withColumn("_is_suspect", lit(also))
        for column in (name for name in _MATCH_FLAG_COLUMNS if name in df.columns):
            word_index, offset = _bitmap_position(column)
            is_bit_set = col(column).isNotNull() & getbit("_bits", offset).eqNullSafe(1)
            is_before_cutoff = coalesce(col("time") < col("_until"), lit(True))
            flagged = (
                flagged.withColumn("_word", word_index)
                .join(bitmap, "_word", "left")
                .withColumn(
                    "_is_suspect", col("_is_suspect") | (is_bit_set & is_before_cutoff)
                )
                .drop("_word", "_bits", "_until")
            )
        candidates = flagged.filter("_is_suspect")
        unaffected = flagged.filter("NOT _is_suspect")
        return candidates.select(*df.columns), unaffected.select(*df.columns)

    def _flagged(self, df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
        hot_keys = _find_hot_users(df) if hot_keys is None else hot_keys
        erased_users = self.read().withColumnRenamed("user_id", "named")
        is_covered = coalesce(col("time") < col("cutoff"), col("cutoff").isNotNull())
        flagged = df.withColumn("is_addressed", lit(False))
        for column in (name for name in _MATCH_FLAG_COLUMNS if name in df.columns):
            flagged = (
                hot_keys.spread(
                    flagged.withColumn("named", _salt_null_key(column)), "named"
                )
                .shuffled()
                .join(erased_users, "left")
                .withColumn(
                    _MATCH_FLAG_COLUMNS[column], col(column).isNotNull() & is_covered
                )
                .drop("named", "cutoff")
            )
        return flagged


def _salt_null_key(column: str) -> Column:
    """Replace a null join key with a synthetic one, so nulls do not all shuffle to one task."""
    return coalesce(column, xxhash64("user_id", "time"))


def _find_hot_users(df: DataFrame) -> HotKeys:
    """Find skewed user ids, counting senders and recipients together in one scan."""
    join_keys = array(
        *(
            _salt_null_key(column)
            for column in _MATCH_FLAG_COLUMNS
            if column in df.columns
        )
    )
    return HotKeys.find(df.select(explode(join_keys).alias("named")), "named")


def _bitmap_position(user_column: str) -> tuple[Column, Column]:
    """Return the word index and bit offset of a user id in the bitmap."""
    hashed = xxhash64(col(user_column).cast("bigint"))
    return bits.shift_right(hashed, 6) % _BITMAP_WORDS, bits.below(hashed, 6).cast(
        "int"
    )
