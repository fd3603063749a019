"""Split a batch of texts into words and fingerprint their n-grams."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkcorpus.llm.arrays import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    to_struct_array,
)
from linkcorpus.llm.memo import string_keys

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"
"""Schema for half-open spans of word indices, zero-based within each text."""

_WINDOW_MULTIPLIERS = np.array([[0x9E3779B97F4A7C15], [0xD1342543DE82EF95]], np.uint64)
_WORD_BATCH_SIZE = 1 << 14


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps matching bytes to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Words:
    """The words (maximal runs of ``word_chars``) in a batch of texts, indexed across the batch.

    ``offsets`` holds the index of each text's first word. ``starts`` and ``stops`` locate the words
    in ``bytes``, where a space follows each text. A null text has no words. ``lower`` applies ASCII
    lowercasing before splitting.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_chars: bytes = NOT_SPACE,
        lower: bool = False,
    ) -> None:
        self._texts = texts
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.bytes = Ragged.from_binary(padded)
        data = (
            self.bytes.values.tobytes().lower()
            if lower
            else self.bytes.values.tobytes()
        )
        bounds = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_chars), bool), prepend=False)
        )
        self.starts = bounds[::2]
        self.stops = bounds[1::2]
        self.offsets = np.searchsorted(bounds, self.bytes.offsets) // 2
        self._words_and_gaps = Ragged(
            np.frombuffer(data, np.uint8), np.append(bounds, len(data))
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _spellings(self) -> pa.DictionaryArray:
        return (
            self._words_and_gaps.to_binary()
            .take(2 * np.arange(len(self)))
            .dictionary_encode()
        )

    @property
    def distinct(self) -> pa.BinaryArray:
        """The distinct words in the batch."""
        return self._spellings.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in :attr:`distinct`."""
        return self._spellings.indices.to_numpy()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return Ragged(self.starts, self.offsets).owners

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def _word_hashes(self, word_slice: slice) -> np.ndarray:
        starts = self.starts[word_slice]
        heads, tails = string_keys(
            self._words_and_gaps.values, starts, self.stops[word_slice] - starts
        )
        first_half = splitmix64(heads ^ splitmix64(tails))
        return np.stack([first_half, splitmix64(first_half + tails)])

    def fingerprints(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 128-bit hash (two halves) of each ``width``-word window at ``window_starts``."""
        hashes = np.zeros((2, max(len(self) - width + 1, 0)), np.uint64)
        for start in range(0, hashes.shape[1], _WORD_BATCH_SIZE):
            chunk = hashes[:, start : start + _WORD_BATCH_SIZE]
            word_hashes = self._word_hashes(
                slice(start, start + _WORD_BATCH_SIZE + width)
            )
            for offset in range(width):
                chunk *= _WINDOW_MULTIPLIERS
                chunk += word_hashes[:, offset : offset + chunk.shape[1]]
        return hashes.take(window_starts, axis=1)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run selected by ``mask`` within a text."""
        indices = np.flatnonzero(mask)
        is_boundary = (
            np.diff(indices + self.owners[indices], prepend=-2, append=-2) != 1
        )
        return indices[is_boundary[:-1]], indices[is_boundary[1:]]

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask``, as :data:`SPANS_SCHEMA`."""
        first_idx, last_idx = self.runs(mask)
        text_starts = self.offsets[self.owners[first_idx]]
        spans = to_struct_array(
            start=first_idx - text_starts, stop=last_idx + 1 - text_starts
        )
        return to_list_array(spans, np.searchsorted(first_idx, self.offsets))

    def without(self, mask: np.ndarray) -> pa.StringArray:
        """Return the texts without the words selected by ``mask`` and their trailing separators."""
        first_idx, last_idx = self.runs(mask)
        text_ends = self.bytes.offsets[1:] - 1
        next_starts = np.append(self.starts, len(self.bytes.values))[last_idx + 1]
        removal_stops = np.minimum(next_starts, text_ends[self.owners[last_idx]])
        # Once sorted, the bounds alternate between the start and end of each retained segment.
        bounds = np.sort(
            np.concatenate(
                [self.bytes.offsets, text_ends, self.starts[first_idx], removal_stops]
            )
        )
        segments = (
            Ragged(self.bytes.values, bounds)
            .to_binary()
            .take(np.arange(0, len(bounds) - 1, 2))
        )
        segment_counts = np.diff(np.searchsorted(first_idx, self.offsets)) + 1
        texts = (
            Ragged.from_binary(segments)
            .joined(lengths_to_offsets(segment_counts))
            .to_binary()
        )
        return pc.if_else(
            np.asarray(self._texts.is_valid()), texts.view(pa.string()), None
        )
