"""Assign records to shards of near-equal size using fixed virtual slots.

Records hash into thousands of slots, and a small versioned map assigns each slot to a shard.
Rebalancing or changing the shard count edits the map; records in unaffected slots do not move.

Records are hashed by text, so all exact duplicates land in the same shard. A slot larger than the
target shard size gets a dedicated shard and triggers a warning. If even shard sizes matter more
than co-locating duplicates, plan the map with ``hash_by="record"``, which also hashes the id.
"""

import heapq
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from daybrief.llm.columns import constant_array, text_or_empty
from daybrief.llm.ranges import with_running_total
from daybrief.storage import files

NUM_SLOTS = 4096

HashBy = Literal["text", "record"]

_ID_BYTES = 8
_ORDER_BITS = 40


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment, with the hash key that maps records to slots."""

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    hash_by: HashBy = "text"

    def slot(self) -> Column:
        """Return the slot of each row produced by ``extract_shard_metadata``."""
        hash_key = _record_hash() if self.hash_by == "record" else col("text_hash")
        return pmod(hash_key, lit(len(self.shard_of_slot))).cast("int")

    def shard(self) -> Column:
        return constant_array(self.shard_of_slot, "int")[self.slot()]

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version under ``map_dir``. An existing version is never overwritten."""
        assignments = posexplode(constant_array(self.shard_of_slot, "int")).alias(
            "slot", "shard"
        )
        df = spark.range(1, numPartitions=1).select(
            assignments, lit(self.shards).alias("shards")
        )
        df = df.withColumn("hash_by", lit(self.hash_by))
        df.write.parquet(f"{map_dir}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> Self:
        """Load a stored version, defaulting to the latest committed one."""
        if version is None:
            if not (committed_versions := _list_committed_versions(spark, map_dir)):
                raise FileNotFoundError(f"{map_dir} holds no slot map")
            version = max(committed_versions)
        rows = sorted(spark.read.parquet(f"{map_dir}/version={version}").collect())
        return cls(
            version, rows[0].shards, tuple(row.shard for row in rows), rows[0].hash_by
        )


def extract_shard_metadata(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the columns needed for sharding: ``doc_id``, ``size`` and ``text_hash``.

    ``size`` is the text's length in UTF-8 bytes (0 if null), plus eight bytes for the id.
    """
    size = octet_length(text_or_empty()).cast("long") + _ID_BYTES
    text_hash = xxhash64(text_or_empty())
    return docs.select(
        "doc_id", size.alias("size"), text_hash.alias("text_hash"), *extra_cols
    )


def plan_shards(
    records: DataFrame,
    num_shards: int,
    num_slots: int = NUM_SLOTS,
    hash_by: HashBy = "text",
) -> SlotMap:
    """Build the first version of a slot map. Empty slots are assigned round-robin."""
    if hash_by not in get_args(HashBy):
        raise ValueError(f"hash_by is one of {get_args(HashBy)}, got {hash_by!r}")
    return rebalance(
        records, SlotMap(0, 0, (num_shards,) * num_slots, hash_by), num_shards
    )


def update_slot_map(records: DataFrame, map_dir: str, num_shards: int) -> SlotMap:
    """Rebalance the latest map in ``map_dir``, or plan the first, and save it as a new version."""
    spark = records.sparkSession
    if _list_committed_versions(spark, map_dir):
        slot_map = rebalance(records, SlotMap.load(spark, map_dir), num_shards)
    else:
        slot_map = plan_shards(records, num_shards)
    slot_map = replace(
        slot_map, version=max(_list_versions(spark, map_dir), default=0) + 1
    )
    slot_map.save(spark, map_dir)
    return slot_map


def rebalance(
    records: DataFrame, current_map: SlotMap, num_shards: int | None = None
) -> SlotMap:
    """Return the next map version, moving slots from oversized shards to the least-loaded ones.

    Slots are placed largest first. Ties between slots, and between shards, go to the lower index.
    Slots are never split, so a text or group of duplicates above the target size produces an
    oversized shard; the other shards stay balanced.
    """
    num_shards = current_map.shards if num_shards is None else num_shards
    if not 1 <= num_shards <= len(current_map.shard_of_slot):
        raise ValueError(
            f"shards is from 1 to {len(current_map.shard_of_slot)}, got {num_shards}"
        )
    slot_sizes = _compute_slot_sizes(records, current_map)
    target_size = _target_shard_size(slot_sizes, num_shards)
    if max(slot_sizes) > target_size:
        skew_details = f"{max(slot_sizes)} bytes, but an even share is {sum(slot_sizes) // num_shards}"
        warnings.warn(
            f"shards will be uneven: one slot holds {skew_details}", stacklevel=2
        )

    owners = list(current_map.shard_of_slot)
    loads = [0] * num_shards
    unassigned_slots = []
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        owner, size = owners[slot], slot_sizes[slot]
        if owner < num_shards and (
            loads[owner] + size <= target_size or not loads[owner] or not size
        ):
            loads[owner] += size
        else:
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], shard))
        owners[slot] = shard if slot_sizes[slot] else slot % num_shards
    return SlotMap(
        current_map.version + 1, num_shards, tuple(owners), current_map.hash_by
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, the 0-based row index within the shard.

    Row order within a shard is pseudo-random but deterministic. Duplicate rows get consecutive
    positions, a null id is hashed like any other, existing columns with these names are
    overwritten, and empty input produces empty output.
    """
    assigned_df = records.withColumns(
        {"virtual_slot": slot_map.slot(), "shard": slot_map.shard()}
    )
    sort_key = shiftleft(col("shard").cast("long"), _ORDER_BITS) + _shard_sort_key()
    keyed_df = assigned_df.select(
        struct("*").alias("row"), "shard", sort_key.alias("order"), lit(1).alias("one")
    )
    numbered_df = with_running_total(
        keyed_df, "order", "one", records.count(), restart=["shard"]
    )
    row = col("row").withField("position", col("total") - 1)
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write each row as a ``document`` struct to a new directory, partitioned by ``shard``.

    Large shards are written by multiple tasks.
    """
    records = extract_shard_metadata(docs, struct("*").alias("document"))
    sharded_df = records.select(slot_map.shard().alias("shard"), "document")
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _list_versions(spark: SparkSession, map_dir: str) -> list[int]:
    names = files.glob_file_names(spark, map_dir, "version=*")
    return [int(name.removeprefix("version=")) for name in names]


def _list_committed_versions(spark: SparkSession, map_dir: str) -> list[int]:
    versions = _list_versions(spark, map_dir)
    return [
        v for v in versions if files.exists(spark, f"{map_dir}/version={v}/_SUCCESS")
    ]


def _target_shard_size(slot_sizes: Sequence[int], num_shards: int) -> float:
    """Return the target bytes per shard after giving each oversized slot a dedicated shard."""
    remaining_bytes = sum(slot_sizes)
    for size in sorted(slot_sizes, reverse=True):
        if size * num_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size
        num_shards = num_shards - 1
    return remaining_bytes / num_shards


def _record_hash() -> Column:
    return xxhash64("doc_id", "text_hash")


def _shard_sort_key() -> Column:
    return shiftrightunsigned(_record_hash(), 64 - _ORDER_BITS)


def _compute_slot_sizes(records: DataFrame, slot_map: SlotMap) -> list[int]:
    size_by_slot = dict(records.groupBy(slot_map.slot()).agg(F.sum("size")).collect())
    return [size_by_slot.get(slot, 0) for slot in range(len(slot_map.shard_of_slot))]
