"""Exact substring deduplication: remove passages that occur more than once in a corpus.

1. Documents are hash-partitioned into shards of a few megabytes. Each window of words gets an
   anchor, a minimizer hash that equal windows share, and anchors are counted across the corpus.
   Most occur only once and are filtered out.
2. Each shard emits the distinct segments around its duplicate anchors. These are shuffled by anchor
   and compared word for word to verify the duplicate passages.
3. The segments of a frequent anchor would skew one task, so they are not shuffled. Because a window
   needs only one other occurrence, they are verified in two stages: word for word across the shards
   of the task that found them, and then by a 128-bit digest of each window new to that task.
4. Each shard builds an Aho-Corasick automaton from the verified passages that can occur in it and
   scans all of its documents to locate every occurrence.

Each document is scanned by only one automaton, so the work scales linearly with the corpus. A row
that is duplicated often enough to overflow a shard is processed as a few representative rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import compress, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from daybrief.llm.columns import text_or_empty
from daybrief.llm.word_stream import Minimizers, WordStream, concat_ranges, merge_spans
from daybrief.llm.workers import make_arrow_udf, materialize_result
from daybrief.operators.skew import SALT_COUNT_COLUMN, HotKeys, lookup
from daybrief.storage.scratch import ScratchDir

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text binary, "
    "removed array<struct<start: long, end: long>>, copies int"
)
# In the shuffle, a frequent segment's `words` holds a digest, or null if it is already verified.
_SEGMENT_SCHEMA = (
    "key long, shard long, start long, windows long, in_shard boolean, frequent boolean, "
    "words binary"
)
_PASSAGE_SCHEMA = "shard long, start long, end long, in_shard boolean"

_WINDOWS_PER_SEGMENT = 64
_MAX_CACHED_WINDOWS = 100_000
_DIGEST_BYTES = 16
_POSITION_BITS = 32
_COPIES_PER_REPRESENTATIVE = 100_000


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    shard_bytes: int = 2 << 20,
    frequent_anchor: int = 4000,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs elsewhere.

    All occurrences are removed, including the first, even within one text or across duplicate rows.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined
    by single spaces as ``text``, and the ``removed`` spans as half-open word positions.
    Null text is treated as empty, long text is searched in full, other columns are ignored, and
    empty input gives empty output. The last two arguments only tune task sizes, not the result.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, got {window}")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    texts = partition_into_shards(texts, shard_bytes)

    # Both passes over the shards are in one plan, so they reuse a single shuffle of the texts.
    segments = find_candidate_segments(texts, window, frequent_anchor)
    by_key = segments.repartition("key").sortWithinPartitions("key")
    passages = by_key.mapInArrow(
        partial(_verify_candidates, window), _PASSAGE_SCHEMA
    ).groupBy("shard")
    shards = texts.groupBy("shard").cogroup(passages)
    cleaned = shards.applyInArrow(partial(_remove_passages, window), _RESULT_SCHEMA)
    exploded = cleaned.withColumn("copies", explode(sequence(lit(1), "copies")))
    return exploded.drop("copies").withColumn("text", col("text").cast("string"))


def partition_into_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row a ``shard`` and the number of ``copies`` it represents.

    Hashing cannot separate identical rows, so groups larger than a shard are aggregated before the
    shuffle. Their count is split over at least two representatives so their windows remain duplicates.
    """
    texts = texts.withColumn("identity", xxhash64("doc_id", "text"))
    total_bytes = F.sum(octet_length("text") + 8).alias("bytes")
    with ScratchDir(texts.sparkSession, "row-weights") as scratch:
        sizes = scratch.keep(
            texts.groupBy("identity").agg(F.count("*").alias("count"), total_bytes)
        )
        num_shards = math.ceil(
            (sizes.agg(F.sum("bytes")).first()[0] or 1) / shard_bytes
        )
        hot_keys = HotKeys.above(
            sizes.filter(col("count") > 2), "identity", "bytes", shard_bytes
        )

    salted = hot_keys.with_salts(texts, "identity")
    is_hot, count, parts, part = col(SALT_COUNT_COLUMN) > 1, *map(
        col, ("count", "parts", "part")
    )
    representatives = (
        salted.filter(is_hot)
        .groupBy("doc_id", "text", "identity")
        .count()
        .withColumn("parts", least(count, ceil(count / _COPIES_PER_REPRESENTATIVE) + 1))
        .withColumn("part", explode(sequence(lit(0), parts - 1)))
        .withColumn("copies", floor((count + part) / parts).cast("int"))
        .select("doc_id", "text", xxhash64("identity", part), "copies")
    )
    regular_rows = salted.filter(~is_hot).select(
        "doc_id", "text", "identity", lit(1).alias("copies")
    )
    shard = pmod("identity", lit(num_shards)).alias("shard")
    return regular_rows.union(representatives).select("doc_id", "text", "copies", shard)


def find_candidate_segments(
    texts: DataFrame, window: int, frequent_anchor: int
) -> DataFrame:
    """Return the segments that may be duplicates.

    Each ``key`` has at most ``frequent_anchor`` segments, or a few per task.
    """
    suspects = _find_duplicate_anchors(texts, window, frequent_anchor).groupBy("shard")
    shards = texts.groupBy("shard").cogroup(suspects)
    return shards.applyInArrow(
        partial(_extract_shard_candidates, window, _PartialAggregator(window)),
        _SEGMENT_SCHEMA,
    )


def _find_duplicate_anchors(
    texts: DataFrame, window: int, frequent_anchor: int
) -> DataFrame:
    """Return the ``anchor`` hashes of each ``shard`` that occur at least twice in the corpus."""
    spark = texts.sparkSession
    anchors = make_arrow_udf(spark, partial(_anchors, window), "array<long>")("text")
    with ScratchDir(spark, "anchors") as scratch:
        shard_anchors = texts.select("shard", anchors.alias("anchors"))
        shard_anchors = scratch.keep(
            shard_anchors.select("shard", explode("anchors").alias("anchor"))
        )
        counts = shard_anchors.groupBy("anchor").count().filter(col("count") > 1)
        is_frequent = (col("count") > frequent_anchor).alias("frequent")
        duplicates = scratch.keep(counts.select("anchor", is_frequent))
        return materialize_result(
            lookup(shard_anchors, duplicates, "anchor"), "recurring-anchors"
        )


def _anchors(window: int, texts: pa.Array) -> pa.Array:
    stream = WordStream(texts.to_pylist())
    positions, anchors = Minimizers(stream, window).occurrences()
    offsets = np.append(0, np.searchsorted(positions, stream.text_ends))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), anchors)


class _PartialAggregator:
    """Map-side aggregation of frequent windows. Each task uses one copy for all of its shards."""

    def __init__(self, window: int):
        self._window = window
        self._first_places: dict[bytes, int] = {}
        self._recurred: set[bytes] = set()
        self._shards = 0

    def confirm(self, segments: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Return the verified duplicates and the digests of previously unseen windows."""
        positions, windows = _extract_windows(segments, self._window)
        is_seen, first_positions = _match_seen_windows(
            positions, windows, self._first_places
        )
        is_unreported = [
            words not in self._recurred for words in compress(windows, is_seen)
        ]
        duplicate_positions = np.append(
            positions[is_seen], first_positions[is_unreported]
        )
        self._recurred.update(compress(windows, is_seen))
        # Evict only on every second shard, since it takes two shards to show that a window is common.
        self._shards += 1
        if self._shards % 2 == 0 and len(self._first_places) > _MAX_CACHED_WINDOWS:
            self._forget_lone_windows()

        shard_duplicates = segments.filter(segments["in_shard"])
        starts, ends = merge_spans(duplicate_positions, duplicate_positions + 1)
        new_hashes = (
            blake2b(words, digest_size=_DIGEST_BYTES)
            for words in compress(windows, ~is_seen)
        )
        return [
            _build_frequent_window_batch(
                _global_positions(shard_duplicates),
                shard_duplicates["windows"].to_numpy(),
                in_shard=True,
            ),
            _build_frequent_window_batch(starts, ends - starts),
            _build_frequent_window_batch(
                positions[~is_seen],
                1,
                digests=[hashed.digest() for hashed in new_hashes],
            ),
        ]

    def _forget_lone_windows(self) -> None:
        retained = (
            item for item in self._first_places.items() if item[0] in self._recurred
        )
        self._first_places = dict(islice(retained, _MAX_CACHED_WINDOWS // 2))
        self._recurred.clear()


def _extract_shard_candidates(
    window: int,
    first_level: _PartialAggregator,
    key: tuple,
    shard: pa.Table,
    suspects: pa.Table,
) -> pa.Table:
    """Return a shard's distinct segments that have a duplicate anchor, each at its first position.

    Positions are word offsets into the shard's sorted texts. ``in_shard`` is true if the identical
    segment occurs more than once in the shard.
    """
    stream = WordStream(shard["text"].sort().to_pylist())
    anchors, starts, counts = Minimizers(stream, window).runs()
    is_candidate = np.isin(anchors, suspects["anchor"].to_numpy())
    anchors = anchors[is_candidate]
    starts = starts[is_candidate]
    counts = counts[is_candidate]

    segments_per_run = -(-counts // _WINDOWS_PER_SEGMENT)
    run_ids = np.repeat(np.arange(len(segments_per_run)), segments_per_run)
    offsets = (
        concat_ranges(np.zeros_like(segments_per_run), segments_per_run)
        * _WINDOWS_PER_SEGMENT
    )
    starts = starts[run_ids] + offsets
    windows = np.minimum(counts[run_ids] - offsets, _WINDOWS_PER_SEGMENT)

    phrases = stream.phrases(starts, starts + windows + window - 1)
    words = pa.array(phrases, pa.binary()).dictionary_encode()
    _, first_indices, copies = np.unique(
        words.indices, return_index=True, return_counts=True
    )
    keys = anchors[run_ids[first_indices]]
    frequent_anchors = suspects.filter(suspects["frequent"])["anchor"]
    segments = pa.record_batch(
        {
            "key": keys,
            "shard": np.full(len(keys), key[0].as_py()),
            "start": starts[first_indices],
            "windows": windows[first_indices],
            "in_shard": copies > 1,
            "frequent": np.isin(keys, frequent_anchors.to_numpy()),
            "words": words.dictionary,
        }
    )
    rare_segments = segments.filter(pc.invert(segments["frequent"]))
    frequent_batches = first_level.confirm(segments.filter(segments["frequent"]))
    return pa.Table.from_batches([rare_segments, *frequent_batches]).combine_chunks()


def _verify_candidates(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the duplicate passages among segments sorted by key.

    Only the distinct windows of a batch's last key are carried over to the next batch.
    """
    first_seen: dict[bytes, int] = {}
    for batch in batches:
        keys = batch["key"].to_numpy()
        if last_key_start := np.searchsorted(keys, keys[-1]):
            yield _find_duplicate_passages(window, batch[:last_key_start], first_seen)
            first_seen.clear()
        yield _find_duplicate_passages(window, batch[last_key_start:], first_seen)


def _remove_passages(window: int, shard: pa.Table, passages: pa.Table) -> pa.Table:
    shard = shard.sort_by("text")
    stream = WordStream(shard["text"].to_pylist())
    starts, ends = _find_pattern_spans(stream, _build_search_patterns(stream, passages))
    keep_mask = np.ones(len(stream), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False

    offsets = np.append(0, np.searchsorted(starts, stream.text_ends))
    text_starts = np.repeat(stream.text_starts, np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], type=_SPAN_TYPE
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_words": stream.text_ends - stream.text_starts,
            "n_removed": np.diff(np.append(0, np.cumsum(ends - starts))[offsets]),
            "text": pa.array(stream.texts(keep_mask), pa.binary()),
            "removed": pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
            "copies": shard["copies"],
        }
    )


def _find_duplicate_passages(
    window: int, segments: pa.RecordBatch, first_seen: dict[bytes, int]
) -> pa.RecordBatch:
    """Return the duplicate passages among segments and digests, plus those already verified."""
    is_frequent = segments["frequent"]
    has_words = segments["words"].is_valid()
    positions, windows = _extract_windows(
        segments.filter(pc.invert(is_frequent)), window
    )
    digest_rows = segments.filter(pc.and_(is_frequent, has_words))
    positions = np.append(positions, _global_positions(digest_rows))
    windows = windows + digest_rows["words"].to_pylist()
    is_seen, first_positions = _match_seen_windows(positions, windows, first_seen)
    duplicate_positions = np.append(positions[is_seen], first_positions)
    starts, ends = merge_spans(duplicate_positions, duplicate_positions + window)

    verified = segments.filter(pc.or_(segments["in_shard"], pc.invert(has_words)))
    in_shard = pa.concat_arrays([pa.repeat(False, len(starts)), verified["in_shard"]])
    starts = np.append(starts, _global_positions(verified))
    ends = np.append(
        ends, _global_positions(verified) + verified["windows"].to_numpy() + window - 1
    )
    shards, local_starts = np.divmod(starts, 1 << _POSITION_BITS)
    return pa.record_batch(
        {
            "shard": shards,
            "start": local_starts,
            "end": local_starts + ends - starts,
            "in_shard": in_shard,
        }
    )


def _global_positions(segments: pa.RecordBatch) -> np.ndarray:
    """Pack each segment's shard and start offset into a single corpus-wide position."""
    return segments["shard"].to_numpy() << _POSITION_BITS | segments["start"].to_numpy()


def _extract_windows(
    segments: pa.RecordBatch, window: int
) -> tuple[np.ndarray, list[bytes]]:
    """Return the global position and the words of every window."""
    counts = segments["windows"].to_numpy()
    # A segment has ``window - 1`` more words than windows, and one more space than words.
    content = b"".join(segments["words"].to_pylist())
    spaces = np.flatnonzero(np.frombuffer(content, np.uint8) == ord(" "))
    window_starts = (
        np.arange(counts.sum()) + np.repeat(np.arange(len(counts)), counts) * window
    )
    slices = map(
        slice, spaces[window_starts].tolist(), spaces[window_starts + window].tolist()
    )
    return concat_ranges(_global_positions(segments), counts), list(
        map(content.__getitem__, slices)
    )


def _match_seen_windows(
    positions: np.ndarray, windows: list[bytes], first_seen: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of previously seen windows and their first positions, updating ``first_seen``."""
    first_positions = map(first_seen.setdefault, windows, positions.tolist())
    first_positions = np.fromiter(first_positions, np.int64, len(positions))
    is_seen = first_positions != positions
    return is_seen, first_positions[is_seen]


def _build_frequent_window_batch(
    positions: np.ndarray,
    window_counts: np.ndarray | int,
    in_shard: bool = False,
    digests: list[bytes] | None = None,
) -> pa.RecordBatch:
    """Build segment rows for frequent windows.

    Equal digests share a shuffle key. Verified rows need no comparison, so they are keyed by position.
    """
    shards, starts = np.divmod(positions, 1 << _POSITION_BITS)
    keys = (
        np.frombuffer(b"".join(digests), np.int64)[:: _DIGEST_BYTES // 8]
        if digests
        else positions
    )
    return pa.record_batch(
        {
            "key": keys,
            "shard": shards,
            "start": starts,
            "windows": np.full(len(positions), window_counts),
            "in_shard": np.full(len(positions), in_shard),
            "frequent": np.full(len(positions), True),
            "words": pa.array(digests or [None] * len(positions), pa.binary()),
        }
    )


def _build_search_patterns(stream: WordStream, passages: pa.Table) -> list[bytes]:
    """Build the search patterns, merging overlapping passages to keep the automaton small.

    Passages repeated within the shard are not merged, as their neighbours may differ elsewhere.
    """
    starts, ends, in_shard = (
        passages[name].to_numpy() for name in ("start", "end", "in_shard")
    )
    merged = stream.phrases(*merge_spans(starts[~in_shard], ends[~in_shard]))
    return merged + stream.phrases(starts[in_shard], ends[in_shard])


def _find_pattern_spans(
    stream: WordStream, patterns: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged word spans covered by matches of the patterns."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for pattern in patterns:
        automaton.add_word(pattern.decode("latin-1"))
    automaton.make_automaton()
    matches = automaton.iter(stream.content.decode("latin-1")) if patterns else ()
    match_ends, lengths = np.fromiter(matches, np.dtype((np.int64, 2))).T
    return merge_spans(
        *np.searchsorted(stream.spaces, [match_ends - lengths + 1, match_ends])
    )
