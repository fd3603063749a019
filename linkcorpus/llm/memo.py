"""A memoisation cache from byte strings to numeric rows, with vectorised batch lookups."""

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_128_digest

from linkcorpus.llm.arrays import Ragged, concat_ranges

_STRING_BATCH_SIZE = 1 << 17
_MAX_INLINE_BYTES = 15
_VALUE_BYTES = 64 << 20

_LENGTHS = range(_MAX_INLINE_BYTES + 1)
_HEAD_MASKS = np.array(
    [(1 << 8 * min(length, 8)) - 1 for length in _LENGTHS], np.uint64
)
_TAIL_MASKS = np.array(
    [(1 << 8 * max(length - 8, 0)) - 1 for length in _LENGTHS], np.uint64
)


def string_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's key as two 64-bit halves, the second of which is never 0.

    Short strings are inlined with their length; longer ones are hashed. The strings must appear in
    ``data`` in ascending offset order.
    """
    if len(starts):
        data, starts = data[starts[0] : starts[-1] + lengths[-1]], starts - starts[0]
    padded = np.append(data, np.zeros(16, np.uint8))
    windows = np.ndarray(len(padded) - 15, "V16", padded, strides=(1,))
    halves = windows[starts].view("<u8").reshape(-1, 2)
    heads = halves[:, 0] & _HEAD_MASKS.take(lengths, mode="clip")
    tails = halves[:, 1] & _TAIL_MASKS.take(lengths, mode="clip")
    tails |= (lengths + 1 << 56).view(np.uint64)
    long_indices = np.flatnonzero(lengths > _MAX_INLINE_BYTES)
    spans = zip(starts[long_indices].tolist(), lengths[long_indices].tolist())
    digests = b"".join(
        xxh3_128_digest(data[start : start + length]) for start, length in spans
    )
    hashes = np.frombuffer(digests, "<u8")
    heads[long_indices], tails[long_indices] = hashes[::2], hashes[1::2] | 1 << 63
    return heads, tails


class MemoCache:
    """Caches the row that ``compute`` returns for each string in a fixed-size hash table.

    The table is cleared when it fills up; frequent strings are quickly cached again.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Ragged], dtype: type, bits: int = 21
    ) -> None:
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._bits = bits
        self._forget()

    def _forget(self) -> None:
        # An entry holds both key halves and its row's packed offset and length; all 0 if empty.
        self._entries = np.zeros((1 << self._bits, 3), np.uint64)
        self._values = bytearray()
        self._used = 0

    def rows(self, strings: Ragged) -> Ragged:
        """Return the row for each string in input order, computing only cache misses."""
        step = min(_STRING_BATCH_SIZE, len(self._entries) // 8)
        starts = range(0, max(len(strings), 1), step)
        return Ragged.concatenate(
            [self._rows(strings.part(i, i + step)) for i in starts]
        )

    def _rows(self, strings: Ragged) -> Ragged:
        if self._used > len(self._entries) * 3 // 4 or len(self._values) > _VALUE_BYTES:
            self._forget()
        heads, tails = string_keys(
            strings.values, strings.offsets[:-1], strings.lengths
        )
        _, entries = self._search(heads, tails)
        spans = entries[:, 2].astype(np.int64)
        misses = np.flatnonzero(entries[:, 1] == 0)
        if len(misses):
            encoded = strings.to_binary().take(misses).dictionary_encode()
            codes = encoded.indices.to_numpy()
            unique_misses = np.empty(len(encoded.dictionary), np.int64)
            unique_misses[codes] = misses
            rows = self._compute(
                encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            spans[misses] = self._store(
                heads[unique_misses], tails[unique_misses], rows
            )[codes]
        lengths = spans & 0xFFFFFFFF
        values = np.frombuffer(self._values, self._dtype).take(
            concat_ranges(spans >> 32, lengths)
        )
        return Ragged.from_lengths(values, lengths)

    def _search(
        self, heads: np.ndarray, tails: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe for each key and return its slot and entry, or the first empty ones on a miss."""
        hashes = (heads * 0x9E3779B97F4A7C15 >> 29 ^ heads ^ tails) * 0xBF58476D1CE4E5B9
        slots = (hashes >> 64 - self._bits).view(np.int64)
        results = entries = self._entries.take(slots, axis=0)
        pending, stride = np.arange(len(slots)), 0
        while True:
            collided = (entries[:, 1] != 0) & (
                (entries[:, 0] != heads) | (entries[:, 1] != tails)
            )
            collided = np.flatnonzero(collided)
            if not len(collided):
                return slots, results
            pending = pending[collided]
            heads = heads[collided]
            tails = tails[collided]
            stride = stride + 1
            slots[pending] = next_slots = (
                slots[pending] + stride & len(self._entries) - 1
            )
            results[pending] = entries = self._entries.take(next_slots, axis=0)

    def _store(self, heads: np.ndarray, tails: np.ndarray, rows: Ragged) -> np.ndarray:
        starts = len(self._values) // self._dtype.itemsize + rows.offsets[:-1]
        spans = starts << 32 | rows.lengths
        self._values += rows.values.astype(self._dtype).tobytes()
        self._used += len(rows)
        pending = np.column_stack([heads, tails, spans.view(np.uint64)])
        while len(pending):
            slots, _ = self._search(pending[:, 0], pending[:, 1])
            slots, first_indices = np.unique(slots, return_index=True)
            self._entries[slots] = pending[first_indices]
            pending = np.delete(pending, first_indices, axis=0)
        return spans
