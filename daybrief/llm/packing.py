"""Best-fit packing of pieces into sequences, in bulk-synchronous iterations.

Each iteration range-sorts the pending pieces together with the gaps (free space) of all open
sequences, by descending size. Assignment then reduces to bracket matching, with a gap as an opening
bracket and a piece as a closing one: each piece gets the smallest gap that fits it and that no
longer piece has taken. A distributed running total gives each row its nesting depth, which ranks
the pieces competing for a gap, and a matched gap and piece are adjacent at the same depth. Gaps
shrink by the lengths assigned to them, and unmatched pieces carry over to the next iteration.

Only length histograms, each with ``capacity + 1`` bins, are collected to the driver.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daybrief.llm.ranges import with_running_total
from daybrief.llm.workers import detach_result
from daybrief.storage.scratch import ScratchDir

_TIEBREAK_BITS = 36


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, contiguous from 0 within the sequence.

    Raises ValueError unless every row has a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, so the output can be repacked, and all
    other columns pass through. Duplicate rows are packed separately, and empty input gives empty
    output. Ties between pieces of equal length are broken by hash. Sequence ids are not consecutive.
    """
    spark = pieces.sparkSession
    with ScratchDir(spark, "packing") as scratch:
        rows = scratch.keep(
            pieces.select(
                monotonically_increasing_id().alias("piece_id"),
                col("length").cast("long").alias("size"),
                struct("*").alias("row"),
            )
        )
        if not rows.filter(
            ~col("size").between(1, capacity).eqNullSafe(True)
        ).isEmpty():
            raise ValueError(f"every piece needs a length from 1 to {capacity}")

        # No two long pieces fit in one sequence, so each opens its own. These use the even ids.
        is_long = col("size") * 2 > capacity
        long_pieces = rows.filter(is_long).withColumns(
            {"sequence_id": col("piece_id") * 2, "offset": lit(0).cast("long")}
        )
        short_pieces = rows.filter(~is_long)
        gaps = long_pieces.select("sequence_id", (capacity - col("size")).alias("size"))
        placements = _place_pieces(
            short_pieces.select("piece_id", "size"), gaps, capacity, scratch
        )
        placed = (
            long_pieces.unionByName(short_pieces.join(placements, "piece_id"))
            if placements
            else long_pieces
        )
        row = col("row").withField("sequence_id", col("sequence_id"))
        row = row.withField("offset", col("offset"))
        return detach_result(placed.select(row.alias("row")).select("row.*"), "packed")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and their source ``pieces``."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    piece_metadata = transform("parts", lambda part: part.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), piece_metadata.alias("pieces")
    )


def _place_pieces(
    pending: DataFrame, gaps: DataFrame, capacity: int, scratch: ScratchDir
) -> DataFrame | None:
    """Iterate until all pieces are placed. Each iteration places at least the longest pieces."""
    spark = pending.sparkSession
    is_piece = col("piece_id").isNotNull()
    has_sequence = col("sequence_id").isNotNull()
    placements, num_opened = [], 0
    while True:
        piece_counts, gap_counts = _compute_length_histograms(pending, gaps, capacity)
        if not piece_counts.any():
            return reduce(DataFrame.union, placements) if placements else None
        min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        num_new = estimate_min_sequences(piece_counts, gap_counts)
        new_gaps = spark.range(num_opened, num_opened + num_new).select(
            col("id") * 2 + 1, lit(capacity)
        )
        num_opened += num_new
        gap_counts[capacity] += num_new

        max_slots = math.ceil(piece_counts.sum() / gap_counts[max_length:].sum())
        slot_counts = gap_counts * np.clip(
            np.arange(capacity + 1) // max_length, 1, max_slots
        )
        num_rows = int(piece_counts.sum() + slot_counts[min_length:].sum())
        slots = _split_gaps_into_slots(
            gaps.filter(col("size") >= min_length).union(new_gaps),
            max_length,
            max_slots,
        )
        state = scratch.keep(
            _fill_gaps(_match_pieces_to_gaps(pending, slots, num_rows), capacity)
        )

        placements.append(state.filter(is_piece & has_sequence).drop("size"))
        pending = state.filter(~has_sequence).select("piece_id", "size")
        gaps = state.filter(~is_piece).select("sequence_id", "size")


def estimate_min_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences required, so that none is opened unnecessarily.

    Pieces of at least a given length can only use gaps of at least that length, and must fit them
    by both token count and piece count. Both arguments are histograms indexed by size.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(capacity + 1)
    lower_bound = 0
    for min_length in np.flatnonzero(piece_counts).tolist():
        pieces = piece_counts[min_length:]
        gaps = gap_counts[min_length:]
        excess_tokens = int((pieces - gaps) @ sizes[min_length:])
        excess_pieces = int(pieces.sum() - gaps @ (sizes[min_length:] // min_length))
        token_bound = excess_tokens / capacity
        count_bound = excess_pieces / (capacity // min_length)
        lower_bound = max(lower_bound, math.ceil(token_bound), math.ceil(count_bound))
    return lower_bound


def _compute_length_histograms(
    pending: DataFrame, gaps: DataFrame, capacity: int
) -> np.ndarray:
    sizes = pending.select(lit(0).alias("kind"), "size").union(
        gaps.select(lit(1), "size")
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in sizes.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def _split_gaps_into_slots(
    gaps: DataFrame, max_length: int, max_slots: int
) -> DataFrame:
    """Explode each gap into one slot (``seat``) per multiple of ``max_length``, and at least one.

    This keeps the iteration count low for very short pieces. ``max_slots`` per gap are enough to
    place every pending piece.
    """
    num_slots = least(greatest(floor(col("size") / max_length), lit(1)), lit(max_slots))
    return gaps.withColumn("seat", explode(sequence(lit(1), num_slots)))


def _match_pieces_to_gaps(
    pending: DataFrame, slots: DataFrame, num_rows: int
) -> DataFrame:
    """Return the pieces with their matched ``sequence_id`` and ``gap``, plus one row per gap."""
    is_piece = col("piece_id").isNotNull()
    tiebreak = shiftrightunsigned(
        xxhash64("piece_id", "sequence_id"), 64 - _TIEBREAK_BITS
    )
    rows = pending.unionByName(slots, allowMissingColumns=True).withColumns(
        {
            "order": shiftleft(is_piece.cast("long") - 2 * col("size"), _TIEBREAK_BITS)
            + tiebreak,
            "step": when(is_piece, -1).otherwise(1),
        }
    )
    with_depth = with_running_total(
        rows, "order", "step", num_rows, ties=["piece_id", "sequence_id", "seat"]
    )

    # The running total crosses a depth at most twice per size, so the window partitions are small.
    depth_window = Window.partitionBy(col("total") + is_piece.cast("long")).orderBy(
        "order"
    )
    match_columns = {
        name: when(is_piece, lag(source).over(depth_window)).otherwise(col(source))
        for name, source in (("sequence_id", "sequence_id"), ("gap", "size"))
    }
    return with_depth.withColumns(match_columns).filter(is_piece | (col("seat") == 1))


def _fill_gaps(matches: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each gap's pieces and subtract their lengths from its ``size``."""
    is_piece = col("piece_id").isNotNull()
    is_pending = col("sequence_id").isNull()
    gap_window = Window.partitionBy("sequence_id", when(is_pending, col("piece_id")))
    used = F.sum(when(is_piece, col("size")).otherwise(0))
    remaining = col("gap") - used.over(gap_window.orderBy(asc_nulls_last("piece_id")))
    return matches.select(
        "piece_id",
        "sequence_id",
        when(is_piece, col("size")).otherwise(remaining).alias("size"),
        when(is_piece, capacity - remaining - col("size")).alias("offset"),
    )
