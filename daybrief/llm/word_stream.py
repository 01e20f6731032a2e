"""Texts concatenated into one word stream, and the minimizers used to partition their windows."""

from collections.abc import Iterable
from functools import cached_property
from itertools import compress

import numpy as np
from xxhash import xxh3_64_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordStream:
    """The words of several texts in one string, each with a single space on either side.

    Words are indexed across the whole stream. Each text is followed by a newline sentinel token,
    which cannot occur in a word, so that no match spans two texts.
    """

    def __init__(self, texts: Iterable[bytes]):
        self.words, ends = [], []
        for text in texts:
            self.words += text.split()
            ends.append(len(self.words))
            self.words.append(b"\n")
        self.text_ends = np.array(ends, np.int64)
        self.text_starts = np.append(0, self.text_ends + 1)[:-1]

    def __len__(self) -> int:
        return len(self.words)

    @cached_property
    def content(self) -> bytes:
        return b" ".join([b"", *self.words, b""])

    @cached_property
    def spaces(self) -> np.ndarray:
        """The byte offsets in ``content`` of the space before each word and after the last."""
        return np.flatnonzero(np.frombuffer(self.content, np.uint8) == ord(" "))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each half-open span, including the surrounding spaces."""
        slices = map(
            slice, self.spaces[starts].tolist(), (self.spaces[ends] + 1).tolist()
        )
        return list(map(self.content.__getitem__, slices))

    def texts(self, keep_mask: np.ndarray) -> list[bytes]:
        """Return each text's kept words joined by single spaces. The mask must keep the newlines."""
        joined = b" ".join(compress(self.words, keep_mask.tolist()))
        return [text.strip() for text in joined.split(b"\n")[:-1]]


class Minimizers:
    """The anchor of each window in a stream: the minimum hash of its word n-grams.

    Equal windows have equal anchors, and adjacent windows usually share one.
    """

    def __init__(self, stream: WordStream, window: int, ngram_size: int = 8):
        ngram_size = min(ngram_size, window)
        self._span = window - ngram_size + 1
        digests = b"".join(map(xxh3_64_digest, stream.words)) + bytes(8 * window)
        word_hashes = np.frombuffer(digests, np.uint64)
        num_ngrams = len(stream) + self._span - 1
        ngram_hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes = (
                ngram_hashes * _HASH_MULTIPLIER
                + word_hashes[offset : offset + num_ngrams]
            )
        self._grams = ngram_hashes | np.uint64(1)

        # An anchor of zero marks positions where no window starts.
        text_end_by_word = np.repeat(
            stream.text_ends, stream.text_ends - stream.text_starts + 1
        )
        window_fits = text_end_by_word - np.arange(len(stream)) >= window
        self._anchors = (
            _sliding_extreme(np.minimum, self._grams, self._span) * window_fits
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every n-gram that anchors a window, including ties."""
        padded = np.append(np.zeros(self._span - 1, np.uint64), self._anchors)
        max_anchors = _sliding_extreme(np.maximum, padded, self._span)
        positions = np.flatnonzero(max_anchors == self._grams[: len(max_anchors)])
        return positions, max_anchors[positions].view(np.int64)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and length of each run of windows that share an anchor."""
        starts = np.flatnonzero(np.diff(self._anchors, prepend=np.uint64(0)))
        counts = np.diff(starts, append=len(self._anchors))
        anchors = self._anchors[starts]
        is_valid = anchors != 0
        return anchors[is_valid].view(np.int64), starts[is_valid], counts[is_valid]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values
