"""Vectorised NumPy helpers for processing batches of documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def span_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser, a bijective mixing function."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, several times faster for uniformly distributed 64-bit values.

    Each value's index replaces its lowest bits, so that a plain vectorised sort can be used.
    """
    index_bits = len(hashes).bit_length()
    packed = (hashes >> index_bits << index_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    nearly_sorted = hashes[order]
    if (nearly_sorted[1:] < nearly_sorted[:-1]).any():
        return order[np.argsort(nearly_sorted, kind="stable")]
    return order


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored as flat values and offsets, like Arrow lists and strings."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls.from_lengths(np.fromiter(chain.from_iterable(rows), dtype), lengths)

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Convert a string or binary column to rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.ListArray) -> "Ragged":
        """Convert a column of numeric lists. Null lists become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(column.flatten().to_numpy(), lengths)

    @classmethod
    def concatenate(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Combine the rows of several ragged arrays into one array, in order."""
        starts = lengths_to_offsets(np.array([len(array.values) for array in arrays]))
        offsets = [array.offsets[:-1] + start for array, start in zip(arrays, starts)]
        return cls(
            np.concatenate([array.values for array in arrays]),
            np.hstack([*offsets, starts[-1]]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def part(self, start: int, stop: int) -> "Ragged":
        """Slice the rows in ``[start, stop)`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths.take(indices)
        return Ragged.from_lengths(
            self.values.take(concat_ranges(self.offsets.take(indices), lengths)),
            lengths,
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate consecutive rows into the groups delimited by ``group_offsets``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.BinaryArray:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        return to_list_array(self.values, self.offsets)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values of any type."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
