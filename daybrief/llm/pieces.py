"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    inline_outer,
    least,
    lit,
    octet_length,
    sequence,
    substr,
    transform,
)
from tokenizers import Tokenizer

from daybrief.functions.rows import record
from daybrief.llm.chunks import TOKEN_IDS_TYPE, ChunkCache
from daybrief.llm.columns import valid_utf8_text
from daybrief.llm.workers import make_arrow_udf

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    ``end_id`` is appended to each document's token ids, so null or empty text yields only that id.
    Only documents longer than ``capacity`` are split. Every piece but the first is full, so the end
    of the document gets a full sequence of context. Special token strings are encoded as plain text.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(
        TokenEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def encode(texts: pa.Array) -> pa.Array:
        return _serialize_token_ids(broadcast_encoder.value.encode(texts), end_id)

    ids = make_arrow_udf(spark, encode, "binary")(valid_utf8_text())
    num_tokens = (octet_length("all_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    piece_ends = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))

    def build_piece(end: Column, index: Column) -> Column:
        length = least(end, lit(capacity))
        start = end - length
        token_ids = substr(
            "all_ids",
            start * TOKEN_ID_DTYPE.itemsize + 1,
            length * TOKEN_ID_DTYPE.itemsize,
        )
        return record(piece=index, start=start, length=length, ids=token_ids)

    encoded = docs.select("doc_id", ids.alias("all_ids"))
    return encoded.select("doc_id", inline_outer(transform(piece_ends, build_piece)))


class TokenEncoder:
    """Holds a tokenizer definition and lazily builds the tokenizer and chunk cache on executors."""

    def __init__(self, definition: str):
        self._definition = definition
        self._works_by_chunks = _is_plain_byte_level(json.loads(definition))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._works_by_chunks:
            return self._cache.encode(texts)
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return byte_lengths

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in batches, then recover the chunk boundaries from token byte lengths."""
        encodings = (
            self._tokenizer.encode_batch_fast(
                [chunks[start : start + _CHUNKS_PER_CALL].to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0]
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        byte_ends = np.cumsum(pc.binary_length(chunks).to_numpy())
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_ends, side="right"
        )
        return pa.ListArray.from_arrays(np.append(0, token_ends).astype(np.int32), ids)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the standard byte-level regex split is the only preprocessing before BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
    )


def _serialize_token_ids(ids: pa.ListArray, end_id: int) -> pa.Array:
    offsets = ids.offsets.to_numpy()
    values = np.insert(
        ids.values.to_numpy().astype(TOKEN_ID_DTYPE), offsets[1:], end_id
    )
    byte_offsets = (
        (offsets + np.arange(len(offsets))) * TOKEN_ID_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)
