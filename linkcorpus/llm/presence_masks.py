"""Find a query's top-k documents in one index block without scoring every document.

A document's *mask* records which query terms it contains. The sum of those terms' maximum impacts
is an upper bound on its score. Documents are grouped by mask, groups are scored in descending order
of upper bound, and the search terminates early once no remaining group can reach the top k.
"""

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from linkcorpus.llm.arrays import Ragged, mark_run_starts

_CACHED_BITMAPS = 4096
_TERM_BATCH_SIZE = 64


class MaskGroups(NamedTuple):
    """Sparse document bitmaps with one row per nonzero 64-bit word, stored contiguously by group."""

    group: np.ndarray
    word: np.ndarray
    bits: np.ndarray
    bound: np.ndarray

    def documents(self, rows: slice) -> np.ndarray:
        flags = np.unpackbits(self.bits[rows].view(np.uint8), bitorder="little")
        row, bit = np.divmod(np.flatnonzero(flags.view(bool)), 64)
        return 64 * self.word[rows][row] + bit


def group_by_mask(
    all_docs: np.ndarray, terms: Iterable[tuple[np.ndarray, int]]
) -> MaskGroups:
    """Group the documents of a bitmap by mask, in descending order of score upper bound.

    Each term, given as a bitmap and a maximum impact, splits every group into its AND and AND NOT
    with that bitmap. Zero words are dropped immediately, so there are never more rows than
    documents, regardless of the number of possible masks.
    """
    bits, word = all_docs, np.arange(len(all_docs))
    group = bound = np.zeros(len(all_docs), np.int64)
    for bitmap, max_impact in terms:
        term_bits = bitmap[word]
        split_bits = np.concatenate([bits & term_bits, bits & ~term_bits])
        nonzero_rows = np.flatnonzero(split_bits != 0)
        lacks_term = nonzero_rows >= len(bits)
        parent_rows = nonzero_rows - lacks_term * len(bits)
        group = np.cumsum(mark_run_starts(2 * group[parent_rows] + lacks_term))
        bits = split_bits[nonzero_rows]
        word = word[parent_rows]
        bound = bound[parent_rows] + max_impact * ~lacks_term
    order = np.argsort(-bound, kind="stable")
    return MaskGroups(group[order], word[order], bits[order], bound[order])


class BlockSearch:
    """Top-k search over the posting lists of one index block.

    ``places`` holds each term's document indices in ascending order, and ``impacts`` holds each
    posting's score contribution. Ties go to the document with the lower ``precedence``.
    """

    def __init__(
        self, places: Ragged, impacts: np.ndarray, precedence: np.ndarray
    ) -> None:
        self._precedence = precedence
        self._size = len(precedence)
        self._maxima = np.maximum.reduceat(impacts, places.offsets[:-1])
        # Append a sentinel key so that searchsorted always returns a valid index.
        self._keys = np.append(
            places.owners * self._size + places.values, len(places) * self._size
        )
        self._impacts = np.append(impacts, 0)

        def build_bitmap(doc_indices: np.ndarray) -> np.ndarray:
            flags = np.zeros(-(-len(precedence) // 64) * 64, bool)
            flags[doc_indices] = True
            return np.packbits(flags, bitorder="little").view(np.uint64)

        self._everyone = build_bitmap(np.arange(self._size))
        self._bitmap_of = lru_cache(_CACHED_BITMAPS)(
            lambda term: build_bitmap(places[term])
        )
        self.scored = 0
        """Total number of documents scored across all searches."""

    def _scores(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        self.scored += len(doc_indices)
        scores = np.zeros(len(doc_indices), np.int64)
        for start in range(0, len(terms), _TERM_BATCH_SIZE):
            keys = (
                terms[start : start + _TERM_BATCH_SIZE, None] * self._size + doc_indices
            )
            positions = np.searchsorted(self._keys, keys)
            scores += (self._impacts[positions] * (self._keys[positions] == keys)).sum(
                axis=0
            )
        return scores

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents scoring above 0 for distinct ``terms``."""
        # Process rare terms first: they cause few splits, which keeps the early iterations small.
        terms_by_impact = terms[np.argsort(-self._maxima[terms])].tolist()
        groups = group_by_mask(
            self._everyone,
            ((self._bitmap_of(term), self._maxima[term]) for term in terms_by_impact),
        )
        top_docs = scores = np.empty(0, np.int64)
        cursor, min_score = 0, 1
        # Keep groups whose bound equals the k-th score, since they may still win the tie-break.
        while cursor < (
            num_candidate_rows := np.count_nonzero(groups.bound >= min_score)
        ):
            rows = slice(cursor, min(2 * cursor + k, num_candidate_rows))
            doc_indices = np.sort(groups.documents(rows))
            top_docs = np.append(top_docs, doc_indices)
            scores = np.append(scores, self._scores(terms, doc_indices))
            top_k = np.lexsort((self._precedence[top_docs], -scores))[:k]
            top_docs = top_docs[top_k]
            scores = scores[top_k]
            cursor = rows.stop
            if len(top_docs) == k:
                min_score = max(scores[-1], 1)
        return top_docs[scores > 0], scores[scores > 0]
