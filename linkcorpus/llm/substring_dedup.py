"""Remove passages that occur in an earlier document, using a count-min sketch as a prefilter.

Most windows in a corpus occur once, and shuffling them all would cost several times the text size.

1. Each block of documents builds a sketch of its distinct windows, and the sketches are merged.
2. Only windows estimated to occur in more than one block are shuffled and grouped by their full
   128-bit fingerprint. The sketch never underestimates, so no duplicate is missed.
3. Each block is told which of its windows first occur in an earlier document in another block, and
   removes them.

A block sends each window once, with its smallest document id, and the relay partially aggregates
these at each stage. This limits skew even for a window that occurs in every block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkcorpus.llm.arrays import (
    Ragged,
    span_coverage_mask,
    argsort_hashes,
    mark_run_starts,
)
from linkcorpus.llm.count_min import BLOCK_BYTES, DocumentBlocks, CountMin
from linkcorpus.llm.relay import FAN_OUT, Answer, Relay, message_schema, read_answers
from linkcorpus.llm.words import SPANS_SCHEMA, Words

_MAX_DOC_ID = np.iinfo(np.int64).max

_Windows = list[np.ndarray]
"""Parallel arrays of major and minor fingerprint halves and each window's smallest document id."""


class _FingerprintGroups:
    """Windows grouped and sorted by fingerprint, with the smallest document id per group."""

    def __init__(
        self, major: np.ndarray, minor: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        order = argsort_hashes(major)
        is_group_start = mark_run_starts(major[order])
        if (mark_run_starts(minor[order]) & ~is_group_start).any():
            order = np.lexsort((minor, major))
            is_group_start = mark_run_starts(major[order], minor[order])
        self._order = order
        self._heads = is_group_start
        self._doc_ids = doc_ids[order]
        self.major = major[order[is_group_start]]
        self.minor = minor[order[is_group_start]]
        self.first_ids = np.minimum.reduceat(
            self._doc_ids, np.flatnonzero(is_group_start)
        )

    def repeats(self, seen_earlier: np.ndarray | None = None) -> np.ndarray:
        """Flag windows that come after their group's first document or are ``seen_earlier``."""
        group_ids = np.cumsum(self._heads) - 1
        is_later = self._doc_ids > self.first_ids[group_ids]
        is_duplicate = np.empty(len(group_ids), bool)
        is_duplicate[self._order] = (
            is_later if seen_earlier is None else is_later | seen_earlier[group_ids]
        )
        return is_duplicate


class _SeenEarlierQuestion:
    """Relay query for whether a window occurs in a document before the requester's earliest."""

    columns = ("major", "minor", "first_ids")
    answer_type = np.dtype(bool)

    def shards(self, entries: _Windows, n_shards: int) -> np.ndarray:
        return (entries[0] >> 32) * n_shards >> 32

    def pack(self, entries: _Windows, offsets: np.ndarray) -> list[np.ndarray]:
        return entries

    def combine(self, messages: pa.Table) -> tuple[_Windows, Answer]:
        major, minor, ids = (
            Ragged.from_binary(messages[c], np.uint64) for c in self.columns
        )
        groups = _FingerprintGroups(
            major.values, minor.values, ids.values.view(np.int64)
        )
        return [groups.major, groups.minor, groups.first_ids], groups.repeats


class _BlockWindows:
    """The sliding word windows of one block of documents."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        self._docs, self._width = docs, width
        self._words = Words(docs["text"])
        self._firsts = self._words.windows(width)
        doc_ids = (
            docs["doc_id"]
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[self._words.owners[self._firsts]]
        )
        self._groups = _FingerprintGroups(
            *self._words.fingerprints(self._firsts, width), doc_ids
        )

    def sketch_keys(self) -> tuple[np.ndarray, np.ndarray]:
        return self._groups.major, np.ones(len(self._groups.major), np.uint8)

    def candidates(
        self, sketch: CountMin, counters: pa.Table, relay: Relay
    ) -> pa.Table:
        """Build requests for windows that may occur in another block, attaching their bitmask."""
        groups = self._groups
        is_candidate = sketch.estimates(groups.major, counters) > 1
        entries = [
            groups.major[is_candidate],
            groups.minor[is_candidate],
            groups.first_ids[is_candidate],
        ]
        node = self._docs["node"][0].as_py()
        return relay.ask(
            _SeenEarlierQuestion(),
            entries,
            node,
            note=np.packbits(is_candidate).tobytes(),
        )

    def cut(self, replies: pa.Table) -> pa.Table:
        candidate_indices = np.flatnonzero(
            np.unpackbits(Ragged.from_binary(replies["note"]).values)
        )
        seen_earlier = np.zeros(len(self._groups.major), bool)
        seen_earlier[candidate_indices] = read_answers(_SeenEarlierQuestion(), replies)
        starts = self._firsts[self._groups.repeats(seen_earlier)]
        is_removed = span_coverage_mask(starts, starts + self._width, len(self._words))
        return pa.table(
            {
                "doc_id": self._docs["doc_id"],
                "text": self._words.without(is_removed),
                "n_words": self._words.counts,
                "n_removed": Ragged(is_removed, self._words.offsets).sums(),
                "removed": self._words.spans(is_removed),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove each word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. A window is
    ``window_words`` consecutive words of the original text. Returns one row per input row:
    ``doc_id``, the remaining ``text`` with its spacing preserved, ``n_words``, ``n_removed`` and
    the ``removed`` word spans.

    Null, empty and short texts are unchanged, as are duplicates within a document or across rows
    with the same id. Null ids sort last. Other columns are ignored. A task needs about fifty times
    ``block_bytes`` of memory, and a block writes to at most ``fan_out`` others at a time.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    blocks = DocumentBlocks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), block_bytes, fan_out
    )
    sketch = CountMin.for_words_of(blocks, ceiling=2)
    relay = blocks.relay

    def build_windows(block: pa.Table) -> _BlockWindows:
        return _BlockWindows(block, window_words)

    counters = sketch.count(blocks, lambda block: build_windows(block).sketch_keys())
    candidates = blocks.apply_with(
        counters,
        lambda block, merged: build_windows(block).candidates(sketch, merged, relay),
        message_schema(_SeenEarlierQuestion()),
    )
    return blocks.apply_with(
        relay.replies(_SeenEarlierQuestion(), candidates),
        lambda block, replies: build_windows(block).cut(replies),
        f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {SPANS_SCHEMA}",
    )
