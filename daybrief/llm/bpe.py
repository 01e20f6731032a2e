"""Byte-level byte-pair encoding (BPE) and decoding, using a file of ranked tokens.

A segment tree over a piece's byte positions keeps the leftmost lowest-rank pair at its root. Each
merge updates at most three leaves, so encoding a piece of n bytes takes O(n log n) time.
"""

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex, pre_tokenizers

from daybrief.llm.chunks import TOKEN_IDS_TYPE, SPLIT_PATTERN, ChunkCache
from daybrief.llm.workers import make_arrow_udf

_NO_MERGE_RANK = 1 << 62


class BytePairCodec:
    """Encode and decode column functions backed by a broadcast vocabulary.

    Both return one value per row, so an empty DataFrame stays empty.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        broadcast_vocab = spark.sparkContext.broadcast(Vocabulary(ranks))
        self._encode = make_arrow_udf(
            spark, lambda text: broadcast_vocab.value.encode(text), "array<int>"
        )
        self._decode = make_arrow_udf(
            spark, lambda ids: broadcast_vocab.value.decode(ids), "binary"
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> Self:
        return cls(spark, read_ranks(path))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, returning an empty array for null.

        Special tokens are treated as plain text, and invalid UTF-8 becomes the replacement
        character. Among pairs of equal rank, the leftmost merges first. A row's ids are
        independent of other rows and columns.
        """
        return self._encode(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if the array is null or any id is unknown."""
        return self._decode(ids)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. The rank is also the token id."""
    fields = Path(path).read_bytes().split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


class Vocabulary:
    """Executor-side implementation of the codec."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        # Unlike the ``regex`` package, this engine matches tiktoken's definition of a letter.
        pre_tokenize = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        ids = [
            [
                rank
                for piece, _ in pre_tokenize(chunk)
                for rank in merge_pairs(piece.encode(), self._ranks)
            ]
            for chunk in chunks.to_pylist()
        ]
        return pa.array(ids, TOKEN_IDS_TYPE)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a piece's token ids, applying BPE merges unless it is already a single token."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # The remaining parts form a doubly linked list, indexed by their starting byte offsets.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))

    def get_pair_key(start: int) -> int:
        """Pack rank and position into one sort key, so that ties go to the leftmost pair."""
        end = next_start[next_start[start]]
        rank = ranks.get(piece[start:end]) if end <= size else None
        return _NO_MERGE_RANK if rank is None else rank * size + start

    def update_leaf(start: int, value: int) -> None:
        node = size + start
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    tree = [_NO_MERGE_RANK] * size + [get_pair_key(start) for start in range(size)]
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] != _NO_MERGE_RANK:
        start = tree[1] % size
        right_start = next_start[start]
        next_start[start] = next_start[right_start]
        prev_start[next_start[start]] = start
        update_leaf(right_start, _NO_MERGE_RANK)
        if start:
            update_leaf(prev_start[start], get_pair_key(prev_start[start]))
        update_leaf(start, get_pair_key(start))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids
