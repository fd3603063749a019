"""A distributed count-min sketch that scales with the corpus and is never held in one place.

The corpus is partitioned into blocks small enough for a task, and each block builds its own sparse
sketch. A :class:`Relay` merges the sketches, sharded by cell range, and returns to each block the
merged counters for the cells it updated. Nothing is broadcast or collected, and a key costs one
entry per block regardless of how often it occurs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import (
    Ragged,
    argsort_hashes,
    lengths_to_offsets,
    mark_run_starts,
    splitmix64,
)
from linkcorpus.llm.relay import FAN_OUT, Answer, Relay, message_schema, read_answers
from linkcorpus.llm.tasks import ship_package
from linkcorpus.runtime.sizes import get_shuffle_partitions

BLOCK_BYTES = 3 << 20

_MIN_BLOCK_BYTES = 128 << 10
_ROW_OVERHEAD = 32

Counters = tuple[np.ndarray, np.ndarray]
"""A sparse sketch: the indices of its non-zero cells in ascending order, and their values."""


class DocumentBlocks:
    """Documents deterministically hash-partitioned into blocks of about ``block_bytes``.

    Each block is a ``node`` of the ``relay``. Duplicate texts are spread across blocks like any
    other documents. All passes within one query reuse the same shuffle, so the text is shuffled
    only once.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
    ) -> None:
        spark = docs.sparkSession
        ship_package(spark)
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ROW_OVERHEAD
        )
        self.total_bytes: int = docs.agg(F.sum(row_bytes)).first()[0] or 1
        min_blocks = min(
            get_shuffle_partitions(spark), self.total_bytes // _MIN_BLOCK_BYTES
        )
        self.count: int = max(ceil(self.total_bytes / block_bytes), min_blocks)
        self.relay = Relay.between(self.count, get_shuffle_partitions(spark), fan_out)
        node = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count))
        self._docs = docs.withColumn("node", node.cast("int"))

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call ``func(docs)`` for each block."""
        return self.relay.at_nodes(self._docs, func, schema)

    def apply_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func(docs, block_replies)`` for each block."""
        return self.relay.at_nodes_with(self._docs, replies, func, schema)


@dataclass(frozen=True)
class CountMin:
    """A sketch with ``depth`` rows of ``2 ** width_bits`` counters that saturate at ``ceiling``."""

    width_bits: int
    ceiling: int
    depth: int = 2

    # Cell indices are delta-encoded; the upper bits of the deltas compress to almost nothing.
    columns = ("upper", "lower", "counters")

    @classmethod
    def for_words_of(cls, blocks: DocumentBlocks, ceiling: int) -> "CountMin":
        """Create a sketch whose rows have one counter per corpus byte, or about six per word."""
        return cls(blocks.total_bytes.bit_length(), ceiling)

    @property
    def _counter(self) -> np.dtype:
        return np.min_scalar_type(self.ceiling)

    @property
    def _last_cell(self) -> int:
        return (self.depth << self.width_bits) - 1

    @property
    def _upper(self) -> np.dtype:
        return np.min_scalar_type(self._last_cell >> 16)

    @property
    def answer_type(self) -> np.dtype:
        """The dtype of a reply: the merged counter minus 1, as it includes the sender's count."""
        return np.dtype(bool) if self.ceiling == 2 else self._counter

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each sketch row, yield the keys' sorted cell indices and the matching key order."""
        for row in range(self.depth):
            keys = splitmix64(keys + 1)
            order = argsort_hashes(keys)
            yield (keys[order] >> (64 - self.width_bits)) + (
                row << self.width_bits
            ), order

    def _summed(self, cells: np.ndarray, counts: np.ndarray) -> Counters:
        run_starts = np.flatnonzero(mark_run_starts(cells))
        totals = Ragged(counts, np.append(run_starts, len(cells))).sums()
        return cells[run_starts], np.minimum(totals, self.ceiling).astype(self._counter)

    def _sketch(self, keys: np.ndarray, counts: np.ndarray) -> Counters:
        rows = (
            self._summed(cells, counts[order]) for cells, order in self._cells(keys)
        )
        return tuple(map(np.concatenate, zip(*rows)))

    def shards(self, entries: Counters, num_shards: int) -> np.ndarray:
        return entries[0] // (self._last_cell // num_shards + 1)

    def pack(self, entries: Counters, offsets: np.ndarray) -> list[np.ndarray]:
        cells, counters = entries
        deltas = cells - np.roll(cells, 1)
        deltas[offsets[:-1]] = cells[offsets[:-1]]
        return [(deltas >> 16).astype(self._upper), deltas.astype(np.uint16), counters]

    def combine(self, messages: pa.Table) -> tuple[Counters, Answer]:
        upper, lower, counters = (
            Ragged.from_binary(messages[name], dtype)
            for name, dtype in zip(
                self.columns, (self._upper, np.uint16, self._counter)
            )
        )
        prefix_sums = lengths_to_offsets(
            upper.values.astype(np.int64) << 16 | lower.values
        )
        message_bases = np.repeat(prefix_sums[lower.offsets[:-1]], lower.lengths)
        cells = (prefix_sums[1:] - message_bases).view(np.uint64)
        order = argsort_hashes(cells << 64 - self._last_cell.bit_length())
        cells = cells[order]
        merged = self._summed(cells, counters.values[order])

        def build_replies(parent_replies: np.ndarray | None) -> np.ndarray:
            cell_replies = merged[1] - 1 if parent_replies is None else parent_replies
            replies = np.empty(len(order), self.answer_type)
            replies[order] = cell_replies[np.cumsum(mark_run_starts(cells)) - 1]
            return replies

        return merged, build_replies

    def count(
        self,
        blocks: DocumentBlocks,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Count the weighted 64-bit keys that ``extract_keys(docs)`` returns for each block.

        Returns the replies to pass to :meth:`estimates`.
        """
        relay = blocks.relay

        def build_requests(docs: pa.Table) -> pa.Table:
            return relay.ask(
                self, self._sketch(*extract_keys(docs)), docs["node"][0].as_py()
            )

        return relay.replies(self, blocks.apply(build_requests, message_schema(self)))

    def estimates(self, keys: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Estimate the corpus-wide counts, capped at ``ceiling``, of all keys a block counted.

        Counts may be overestimated but are never underestimated.
        """
        merged = read_answers(self, replies).astype(self._counter) + 1
        min_counts = np.full(len(keys), self.ceiling, self._counter)
        for cells, order in self._cells(keys):
            is_run_start = mark_run_starts(cells)
            min_counts[order] = np.minimum(
                min_counts[order], merged[np.cumsum(is_run_start) - 1]
            )
            merged = merged[np.count_nonzero(is_run_start) :]
        if len(merged):
            raise RuntimeError(
                "the documents changed between two passes; store them first"
            )
        return min_counts
