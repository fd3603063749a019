"""Find the highest-scoring segmentations of a string into vocabulary pieces."""

from collections.abc import Callable, Iterable, Sequence
from math import inf
from operator import itemgetter

import ahocorasick

Arc = tuple[int, int, tuple[int, ...]]
"""A piece in the lattice: its length in characters, its score and its ids."""

Starts = Sequence[int | None]
"""A subset of a lattice's arcs, mapping each end position to the arc's start position, or None."""


class Lattice:
    """A segmentation lattice whose nodes are string positions and whose arcs are pieces.

    Scores are integers, so ties are exact. An out-of-vocabulary character gets the fallback arc
    ``unknown_arc(character)``, so a path always exists.
    """

    def __init__(
        self,
        pieces: dict[str, tuple[int, int]],
        unknown_arc: Callable[[str], Arc],
        preferred: Callable[[str], Starts] | None = None,
        penalty: int = 0,
    ) -> None:
        """Build the matcher from ``pieces``, which maps each piece to its id and score.

        ``penalty`` is subtracted from the score of every arc that is not in ``preferred(text)``.
        """
        self._arcs = {
            piece: (len(piece), score, (id_,)) for piece, (id_, score) in pieces.items()
        }
        self._characters = frozenset(piece for piece in pieces if len(piece) == 1)
        self._longest = max(map(len, pieces))
        self._unknown = unknown_arc
        self._penalty = penalty
        self._preferred = preferred or (lambda text: [None] * (len(text) + 1))
        self._finder = ahocorasick.Automaton()
        for piece, arc in self._arcs.items():
            self._finder.add_word(piece, arc)
        self._finder.make_automaton()

    def _all_arcs(self, text: str) -> Iterable[tuple[int, Arc]]:
        """Return every arc with the index of its last character, sorted by that index."""
        if self._characters.issuperset(text):
            return self._finder.iter(text)
        oov_arcs = [
            (i, self._unknown(c))
            for i, c in enumerate(text)
            if c not in self._characters
        ]
        return sorted([*self._finder.iter(text), *oov_arcs], key=itemgetter(0))

    def _arcs_into(self, text: str, stop: int) -> list[Arc]:
        char = text[stop - 1]
        suffixes = (
            text[start:stop] for start in range(max(stop - self._longest, 0), stop - 1)
        )
        return [
            self._arcs.get(char) or self._unknown(char),
            *filter(None, map(self._arcs.get, suffixes)),
        ]

    def _forward(
        self, text: str, preferred: Starts
    ) -> tuple[list[float], list[float], list[Arc]]:
        """Run Viterbi to get the top two path scores and the best incoming arc at each position."""
        best = [-inf] * (len(text) + 1)
        second = [-inf] * (len(text) + 1)
        best[0], backpointers, penalty = 0, [None] * (len(text) + 1), self._penalty
        for stop, arc in self._all_arcs(text):
            stop += 1
            length, score, _ = arc
            start = stop - length
            if preferred[stop] != start:
                score -= penalty
            total = best[start] + score
            if total > best[stop]:
                second[stop] = max(best[stop], second[start] + score)
                best[stop], backpointers[stop] = total, arc
            elif total > second[stop]:
                second[stop] = total
        return best, second, backpointers

    def best(self, text: str) -> tuple[int, float, list[int]]:
        """Return the best path's score, margin over the second best (infinite if none), and ids."""
        best, second, backpointers = self._forward(text, self._preferred(text))
        ids, pos = [], len(text)
        while pos:
            length, _, arc_ids = backpointers[pos]
            ids += arc_ids[::-1]
            pos -= length
        return best[-1], best[-1] - second[-1], ids[::-1]

    def n_best(self, text: str, count: int) -> list[tuple[int, list[int]]]:
        """Return the score and ids of the ``count`` best paths, using backward A* search.

        The forward Viterbi score at each position is an exact heuristic for the remaining prefix.
        Partial paths are therefore ranked by their final score, complete paths are found in order,
        and the frontier can be pruned to the number of results still needed.
        """
        preferred = self._preferred(text)
        prefix_scores, _, _ = self._forward(text, preferred)
        paths, sort_key = [], itemgetter(0, 1)
        # Each entry is (negated final score, position, suffix score, linked list of arc ids).
        frontier = [(-prefix_scores[-1], len(text), 0, None)]
        while frontier:
            _, pos, suffix_score, chain = frontier.pop(0)
            if pos == 0:
                ids = []
                while chain:
                    arc_ids, chain = chain
                    ids += arc_ids
                paths.append((suffix_score, ids))
            else:
                for length, score, arc_ids in self._arcs_into(text, pos):
                    start = pos - length
                    total = (
                        suffix_score + score - self._penalty * (preferred[pos] != start)
                    )
                    frontier.append(
                        (-total - prefix_scores[start], start, total, (arc_ids, chain))
                    )
            frontier.sort(key=sort_key)
            del frontier[count - len(paths) :]
        return paths
