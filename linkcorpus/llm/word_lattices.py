"""Vectorized forward Viterbi over thousands of short strings, with one array step per character.

Results match :meth:`linkcorpus.llm.lattice.Lattice.best`, including tie-breaking. That method
processes one string at a time, which suits the few long strings but does not scale to the millions
of distinct words in a corpus.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from linkcorpus.llm.arrays import Ragged, lengths_to_offsets, mark_run_starts

NO_OTHER_PATH = np.iinfo(np.int64).max
"""Sentinel score margin for a word with no second-best path."""

_MAX_WORD_LENGTH = 48
_UNREACHED_SCORE = -(1 << 62)
_NO_PIECE = np.iinfo(np.int32).max
_CHARACTER_BITS = 21


class _Arcs(NamedTuple):
    """The concatenated lattices of a batch of words. A position's depth is its in-word offset."""

    depths: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    pieces: np.ndarray


class _PieceTrie:
    """A trie of reversed pieces. Edge n, keyed by node and character, leads to node n + 1."""

    def __init__(self, pieces: Iterable[str]) -> None:
        edges, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for character in reversed(piece):
                node = edges.setdefault(
                    node << _CHARACTER_BITS | ord(character), len(edges) + 1
                )
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._pieces = np.full(len(edges) + 1, -1)
        self._pieces[terminal_nodes] = np.arange(len(terminal_nodes))

    def arcs(self, words: Sequence[str], offsets: np.ndarray) -> _Arcs:
        """Return all arcs, sorted by end depth, then end position, then descending length."""
        characters = np.frombuffer(" ".join(words).encode("utf-32-le"), "<u4")
        depths = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
        stops = np.argsort(depths.astype(np.uint8), kind="stable")[len(words) :]
        stop_idx = np.arange(len(stops))
        starts = stops
        nodes = np.zeros_like(stops)
        matches = []
        while len(stop_idx):
            starts = starts - 1
            nodes = (
                self._edges.get_indexer(nodes << _CHARACTER_BITS | characters[starts])
                + 1
            )
            pieces = self._pieces[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((stop_idx[terminal], starts[terminal], pieces[terminal]))
            active = np.flatnonzero((nodes > 0) & (depths[starts] > 0))
            stop_idx = stop_idx[active]
            starts = starts[active]
            nodes = nodes[active]
        stop_idx, starts, pieces = map(np.concatenate, zip(*reversed(matches)))
        order = np.argsort(stop_idx, kind="stable")
        return _Arcs(depths, starts[order], stops[stop_idx[order]], pieces[order])


class WordLattices:
    """Batch Viterbi decoder for the words accepted by :meth:`takes`."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, int]],
        ranks: dict[str, float] | None,
        penalty: int,
    ) -> None:
        """If merge ``ranks`` are given, subtract ``penalty`` from arcs BPE would not produce."""
        self._ids, self._scores = np.array(list(pieces.values())).T
        self._trie = _PieceTrie(pieces)
        self._characters = frozenset(piece for piece in pieces if len(piece) == 1)
        self._penalty, self._ranks = penalty, None
        if ranks:
            self._ranks = np.unique(
                [ranks[piece] for piece in pieces], return_inverse=True
            )[1]

    def takes(self, word: str) -> bool:
        """Return whether a word is non-empty, short enough, and has a piece for every character."""
        return 0 < len(word) <= _MAX_WORD_LENGTH and self._characters.issuperset(word)

    def _strays(self, arcs: _Arcs) -> np.ndarray:
        """Return a mask of arcs outside the BPE segmentation. Each step merges once per word."""
        lengths = arcs.stops - arcs.starts
        width = lengths.max() + 2
        ranks = np.full(len(arcs.depths) * width, _NO_PIECE, np.int32)
        ranks[arcs.stops * width + lengths] = self._ranks[arcs.pieces]
        is_split = np.ones(len(arcs.depths), bool)
        splits = np.arange(len(arcs.depths))
        while len(splits):
            pair_ranks = np.full(len(splits), _NO_PIECE, np.int64)
            pair_ranks[1:-1] = ranks[
                splits[2:] * width + np.minimum(splits[2:] - splits[:-2], width - 1)
            ]
            word_starts = np.flatnonzero(arcs.depths[splits] == 0)
            best_merges = np.minimum.reduceat(pair_ranks << 32 | splits, word_starts)
            can_merge = best_merges >> 32 < _NO_PIECE
            is_split[best_merges[can_merge] & 0xFFFFFFFF] = False
            splits = splits[
                is_split[splits]
                & np.repeat(can_merge, np.diff(word_starts, append=len(splits)))
            ]
        last_split = np.maximum.accumulate(np.arange(len(is_split)) * is_split)
        return ~is_split[arcs.stops] | (last_split[arcs.stops - 1] != arcs.starts)

    def _forward(self, arcs: _Arcs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's top two path scores and a backpointer to its best incoming arc."""
        scores = self._scores[arcs.pieces]
        if self._ranks is not None:
            scores -= self._penalty * self._strays(arcs)
        best, backpointers = np.zeros((2, len(arcs.depths)), np.int64)
        second_best = np.full(len(arcs.depths), _UNREACHED_SCORE)
        depth_starts = np.flatnonzero(mark_run_starts(arcs.depths[arcs.stops])).tolist()
        for lo, hi in pairwise([*depth_starts, len(scores)]):
            starts = arcs.starts[lo:hi]
            stops = arcs.stops[lo:hi]
            group_starts = np.flatnonzero(mark_run_starts(stops))
            positions = stops[group_starts]
            path_scores = best[starts] + scores[lo:hi]
            best[positions] = np.maximum.reduceat(path_scores, group_starts)
            tied_arcs = np.flatnonzero(path_scores == best[stops])
            best_arcs = tied_arcs[mark_run_starts(stops[tied_arcs])]
            backpointers[positions] = lo + best_arcs
            path_scores[best_arcs] = (
                second_best[starts[best_arcs]] + scores[lo + best_arcs]
            )
            second_best[positions] = np.maximum.reduceat(path_scores, group_starts)
        return best, second_best, backpointers

    def best(self, words: Sequence[str]) -> Ragged:
        """Return one row per word: best path score, margin over the second best, then token ids."""
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        arcs = self._trie.arcs(words, offsets)
        best, second_best, backpointers = self._forward(arcs)

        ends = positions = offsets[1:] - 1
        on_path = np.zeros(len(best), bool)
        while len(positions):
            on_path[positions] = True
            positions = arcs.starts[backpointers[positions]]
            positions = positions[arcs.depths[positions] > 0]
        ids = Ragged(self._ids[arcs.pieces[backpointers]], offsets).keep(on_path)
        margins = np.where(
            second_best[ends] < _UNREACHED_SCORE // 2,
            NO_OTHER_PATH,
            best[ends] - second_best[ends],
        )
        scores_and_margins = np.column_stack([best[ends], margins]).ravel()
        rows = np.insert(ids.values, np.repeat(ids.offsets[:-1], 2), scores_and_margins)
        return Ragged.from_lengths(rows, ids.lengths + 2)
