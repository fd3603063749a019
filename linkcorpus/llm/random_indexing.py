"""Random indexing word vectors (Kanerva et al., 2000) and pooled document embeddings.

Every word has a fixed, sparse *index vector* of +1 and -1 entries. Half are positioned by a hash of
its spelling and half by a hash of its shape, so out-of-vocabulary words still get useful features.
Its *context vector* is the sum of the index vectors of all its neighbours in the corpus. The sums
are order-independent and need no vocabulary, so each task computes partial sums that Spark then
aggregates. Words are hashed into a fixed number of slots, bounding the table for any corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkcorpus.llm.arrays import Ragged, mark_run_starts, splitmix64
from linkcorpus.llm.tasks import iter_chunks, map_batches
from linkcorpus.llm.words import Words

DIMENSIONS = 64
POOLED_SIZE = 2 * DIMENSIONS + 4

_ENTRIES_PER_HASH = 2
_WORD_BATCH_SIZE = 1 << 12

# Word shapes map letters and digits to their character class and keep other ASCII characters as is.
_CHAR_CLASS_TESTS = {"a": bytes.islower, "A": bytes.isupper, "0": bytes.isdigit}
_BYTE_SHAPE_TABLE = np.array(
    [
        next(
            (
                ord(symbol)
                for symbol, test in _CHAR_CLASS_TESTS.items()
                if test(bytes([byte]))
            ),
            min(byte, 0x80),
        )
        for byte in range(256)
    ],
    np.uint64,
)


class IndexedWords(Words):
    """Whitespace-delimited words with their hashes and index vectors.

    ``entries`` has one row per sparse vector entry, with spelling entries before shape entries.
    Each entry is encoded as twice its dimension index, plus 1 if it is negative.
    """

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        self.hashes = self.fingerprints(np.arange(len(self)), 1)[0]
        first, second_last, last = (
            _BYTE_SHAPE_TABLE[self.bytes.values[positions]]
            for positions in (
                self.starts,
                np.maximum(self.stops - 2, self.starts),
                self.stops - 1,
            )
        )
        shape_hashes = splitmix64(first << 16 | second_last << 8 | last)
        self.entries = np.array(
            [
                (hashes >> 8 * entry_idx).astype(np.uint8) % (2 * DIMENSIONS)
                for hashes in (self.hashes, shape_hashes)
                for entry_idx in range(_ENTRIES_PER_HASH)
            ]
        )

    def slots(self, num_slots: int) -> np.ndarray:
        return ((self.hashes >> 32) * num_slots >> 32).view(np.int64)


def _sum_context_vectors(
    slots: int, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((slots, DIMENSIONS), np.int64)
    for batch in iter_chunks(batches):
        words = IndexedWords(batch["text"])
        row_offsets = words.slots(slots) * DIMENSIONS
        signs = 1 - 2 * (words.entries & 1).astype(np.int64)
        for distance in range(1, window + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            same_doc = words.owners[left] == words.owners[right]
            for target, context in ((left, right), (right, left)):
                for entries, values in zip(words.entries, signs):
                    flat_indices = row_offsets[target] + (entries[context] >> 1)
                    np.add.at(sums.ravel(), flat_indices, values[context] * same_doc)
    used_slots = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [used_slots, *sums[used_slots].T],
        ["slot", *map("d{}".format, range(DIMENSIONS))],
    )


@dataclass(frozen=True, eq=False)
class WordVectors:
    """L2-normalized context vectors, stored in ``contexts`` with one row per hash slot."""

    contexts: np.ndarray

    @classmethod
    def learn(
        cls, docs_df: DataFrame, slots: int = 1 << 15, window: int = 1
    ) -> "WordVectors":
        """Fit vectors on ``text`` by summing the index vectors within ``window`` of each word.

        Training is unsupervised. The result takes 256 bytes per slot on the driver.
        """
        dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]
        schema = ", ".join(f"{name} bigint" for name in ("slot", *dim_cols))
        partial_sums_df = map_batches(
            docs_df.select("text"), partial(_sum_context_vectors, slots, window), schema
        )
        used_slots, *sums = (
            partial_sums_df.groupBy("slot").sum(*dim_cols).toArrow().columns
        )
        contexts = np.zeros((slots, DIMENSIONS))
        contexts[used_slots.to_numpy()] = np.column_stack(sums)
        norms = np.linalg.norm(contexts, axis=1, keepdims=True)
        return cls((contexts / np.maximum(norms, 1)).astype(np.float32))

    def _context_totals(self, words: IndexedWords) -> np.ndarray:
        """Sum context vectors per document, with chunk boundaries independent of other documents."""
        totals = np.zeros((len(words.counts), DIMENSIONS))
        slots = words.slots(len(self.contexts))
        chunk_ids = (
            np.arange(len(words)) - words.offsets[words.owners]
        ) // _WORD_BATCH_SIZE
        starts = np.flatnonzero(mark_run_starts(words.owners, chunk_ids))
        bounds = [*starts.tolist(), len(words)]
        for doc_idx, start, stop in zip(
            words.owners[starts].tolist(), bounds, bounds[1:]
        ):
            totals[doc_idx] += self.contexts.take(slots[start:stop], axis=0).sum(axis=0)
        return totals

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's words into :data:`POOLED_SIZE` features, all zero if it has no words.

        The features are the mean context vector, the mean shape index vector, and four statistics
        that mean pooling would lose: the log word count, the log-scaled magnitude of the summed
        spelling vectors (which grows with repetition), and the spelling and shape similarity of
        adjacent words.
        """
        words = IndexedWords(texts)
        entry_dims = (2, _ENTRIES_PER_HASH)
        bin_offsets = 2 * DIMENSIONS * words.owners
        num_bins = 2 * DIMENSIONS * len(texts)
        counts = np.array(
            [
                np.bincount(bin_offsets + row, minlength=num_bins)
                for row in words.entries
            ]
        )
        signed_counts = counts[:, ::2] - counts[:, 1::2]
        spelling_sums, shape_sums = signed_counts.reshape(
            *entry_dims, len(texts), DIMENSIONS
        ).sum(axis=1)

        matches = (
            words.entries == np.roll(words.entries, 1, axis=1)
        ) & ~mark_run_starts(words.owners)
        matches = matches.reshape(*entry_dims, len(words)).sum(axis=1)
        match_counts = np.column_stack(
            [Ragged(row, words.offsets).sums() for row in matches]
        )
        inv_word_counts = 1 / np.maximum(words.counts, 1)[:, None]
        return np.column_stack(
            [
                self._context_totals(words) * inv_word_counts,
                shape_sums * inv_word_counts,
                np.log1p(words.counts),
                np.log1p(
                    np.square(spelling_sums, dtype=float).sum(axis=1, keepdims=True)
                    * inv_word_counts
                ),
                match_counts * inv_word_counts,
            ]
        ).astype(np.float32)
