"""Word-level encoding cache for byte-level tokenizers that pre-tokenize with ``SPLIT_PATTERN``.

Texts are split into chunks only where a pattern match always ends, regardless of context. A text's
token ids are therefore the concatenation of its chunks' ids, so each distinct chunk only needs to
be encoded once.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokenization pattern that the public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_ASCII_SPACE = list(b" \t\n\v\f\r")
_ASCII_LETTERS = [byte for byte in range(128) if chr(byte).isalpha()]
_ASCII_PUNCTUATION = [byte for byte in range(33, 127) if not chr(byte).isalnum()]
# Possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LAST_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)

_IS_CHUNK_BOUNDARY = np.zeros((256, 256), bool)
_IS_CHUNK_BOUNDARY[:, _ASCII_SPACE] = True
_IS_CHUNK_BOUNDARY[_WHITESPACE_LAST_BYTES, :] = False
_IS_CHUNK_BOUNDARY[np.ix_(_ASCII_LETTERS, _ASCII_PUNCTUATION)] = True


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class ChunkCache:
    """Text encoder that caches token ids per chunk, using up to ``max_bytes`` of memory."""

    def __init__(
        self, encode_chunks: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._encode_chunks = encode_chunks
        self._max_bytes = max_bytes
        self._known = pa.record_batch(
            {"chunk": pa.array([], pa.string()), "ids": pa.array([], TOKEN_IDS_TYPE)}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(chunk_offsets), ids.values)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        cache = self._known
        input_indices = (
            pc.index_in(cache["chunk"], value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        new_entries = pa.record_batch(
            {"chunk": new_chunks, "ids": self._encode_chunks(new_chunks)}
        )
        cache = self._known = pa.concat_batches([cache, new_entries])
        # Evict the newest entries first, since frequent chunks tend to be cached early.
        while self._known.nbytes > self._max_bytes:
            self._known = self._known[: len(self._known) * 3 // 4]
        return cache["ids"].take(cache_indices)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks in order, and each text's first chunk index followed by the total count."""
    texts = texts.cast(pa.string()).fill_null("")
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data_buffer = texts.buffers()[2][text_offsets[0] : text_offsets[-1]]
    data = np.frombuffer(data_buffer, np.uint8)
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_CHUNK_BOUNDARY.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return chunks, np.searchsorted(boundaries, text_offsets)
