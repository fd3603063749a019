"""An R-tree over count vectors that generates candidates for set similarity search.

A set's count vector holds the number of its tokens in each hash bucket. Two sets cannot share more
tokens in a bucket than the smaller count, so the sum of element-wise minima is an upper bound on
their overlap. Using a bounding box's upper corner gives a bound for every set inside the box.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from linkcorpus.llm.arrays import concat_ranges

TILE, LABEL, SIZE = range(3)
COUNTS = slice(3, None)
"""The coordinates of a point. Only sets in the same tile and with different labels are paired."""

_FANOUT = 8
_VISIT_BATCH_SIZE = 8192


class CountVectorTree:
    """A bulk-loaded R-tree of points that supports batched probes."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = self._packing_order(points)
        self._lows, self._highs = [points[self._order]], [points[self._order]]
        while len(self._lows[-1]) > 1:
            starts = np.arange(0, len(self._lows[-1]), _FANOUT)
            self._lows.append(np.minimum.reduceat(self._lows[-1], starts))
            self._highs.append(np.maximum.reduceat(self._highs[-1], starts))

    @staticmethod
    def _packing_order(points: np.ndarray) -> np.ndarray:
        """Sort each node's points top-down by tile, label and its widest remaining dimension."""
        order = positions = np.arange(len(points))
        capacity = _FANOUT
        while capacity < len(points):
            capacity *= _FANOUT
        while capacity > _FANOUT:
            sorted_points = points[order]
            starts = positions[::capacity]
            node_ids = positions // capacity
            extents = np.maximum.reduceat(sorted_points, starts) - np.minimum.reduceat(
                sorted_points, starts
            )
            split_values = sorted_points[
                positions, SIZE + extents[:, SIZE:].argmax(axis=1)[node_ids]
            ]
            order = order[
                np.lexsort(
                    (
                        split_values,
                        sorted_points[:, LABEL],
                        sorted_points[:, TILE],
                        node_ids,
                    )
                )
            ]
            capacity //= _FANOUT
        return order

    def search(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, point) indices with Jaccard bound >= ``threshold``."""
        if len(self._order):
            probe_ids = np.arange(len(probes))
            yield from self._visit(
                probes, threshold, len(self._lows) - 1, probe_ids, 0 * probe_ids
            )

    def _visit(
        self,
        probes: np.ndarray,
        threshold: Fraction,
        level: int,
        probe_ids: np.ndarray,
        node_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lows = self._lows[level]
        highs = self._highs[level]
        numerator, denominator = threshold.as_integer_ratio()
        for start in range(0, len(node_ids), _VISIT_BATCH_SIZE):
            probe_idx, node_idx = (
                ids[start : start + _VISIT_BATCH_SIZE] for ids in (probe_ids, node_ids)
            )
            tile = probes[probe_idx, TILE]
            label = probes[probe_idx, LABEL]
            in_tile = (lows[node_idx, TILE] <= tile) & (tile <= highs[node_idx, TILE])
            has_other_labels = (lows[node_idx, LABEL] != label) | (
                highs[node_idx, LABEL] != label
            )
            probe_idx = probe_idx[in_tile & has_other_labels]
            node_idx = node_idx[in_tile & has_other_labels]

            max_overlap = np.minimum(
                probes[probe_idx, COUNTS], highs[node_idx, COUNTS]
            ).sum(axis=1, dtype=np.int64)
            min_union = probes[probe_idx, SIZE] + np.maximum(
                lows[node_idx, SIZE] - max_overlap, 0
            )
            is_candidate = denominator * max_overlap >= numerator * min_union
            probe_idx = probe_idx[is_candidate]
            node_idx = node_idx[is_candidate]

            if level == 0:
                yield probe_idx, self._order[node_idx]
            else:
                child_counts = np.minimum(
                    len(self._lows[level - 1]) - node_idx * _FANOUT, _FANOUT
                )
                child_ids = concat_ranges(node_idx * _FANOUT, child_counts)
                yield from self._visit(
                    probes,
                    threshold,
                    level - 1,
                    np.repeat(probe_idx, child_counts),
                    child_ids,
                )
