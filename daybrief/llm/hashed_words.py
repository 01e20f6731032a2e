"""Tokenise texts and map each word to embedding table rows using feature hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from daybrief.llm.languages import STOP_WORDS

UNKNOWN_LANGUAGE = "und"

# Prefixes are hashed too, so that inflected forms of a word share learned features.
_PREFIX_LENGTHS = (3, 4, 5, 7)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedWords:
    """Tokenised texts. Text ``i`` is ``words[offsets[i]:offsets[i + 1]]``, indexing ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenise a binary array of UTF-8 texts, ignoring case and punctuation."""
        normalised = [
            text.translate(_ASCII_NORMALIZATION_TABLE).strip()
            for text in texts.to_pylist()
        ]
        tokens = pc.ascii_split_whitespace(
            pa.array(normalised, pa.binary()).view(pa.string())
        )
        encoded = tokens.values.dictionary_encode()
        vocabulary = pc.replace_substring_regex(
            encoded.dictionary, _NON_ASCII_PUNCTUATION, ""
        )
        return cls(
            pc.utf8_lower(vocabulary),
            encoded.indices.to_numpy(),
            tokens.offsets.to_numpy(),
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.words[start:end] for start, end in pairwise(self.offsets))

    def rows(self, num_buckets: int) -> np.ndarray:
        """Return the embedding row indices for each vocabulary word and its prefixes."""
        prefixes = (
            pc.utf8_slice_codeunits(self.vocabulary, 0, n) for n in _PREFIX_LENGTHS
        )
        columns = []
        for seed, features in enumerate([self.vocabulary, *prefixes]):
            features = features.view(pa.binary()).dictionary_encode()
            distinct = features.dictionary.to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxh32_intdigest, distinct, repeat(seed)), np.uint32
            )
            columns.append(hashes[features.indices.to_numpy()] % num_buckets)
        return np.stack(columns, axis=1).astype(np.int32)

    def languages(self) -> list[str]:
        """Detect each text's language as the one with the most stop word matches."""
        masks = [
            pc.is_in(self.vocabulary, pa.array(stop_words))
            for stop_words in STOP_WORDS.values()
        ]
        masks = np.stack([mask.to_numpy(zero_copy_only=False) for mask in masks])
        language_codes = [UNKNOWN_LANGUAGE, *STOP_WORDS]
        stop_word_counts = (
            np.count_nonzero(masks.take(word_ids, axis=1), axis=1) for word_ids in self
        )
        return [language_codes[np.argmax([0, *counts])] for counts in stop_word_counts]
