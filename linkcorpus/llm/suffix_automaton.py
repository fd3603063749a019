"""Suffix automaton: the minimal automaton accepting every substring of a set of token sequences."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate


class _AutomatonBuilder:
    """Builds the automaton incrementally, with a dictionary of transitions for each state."""

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            last = 0
            for token in sequence:
                last = self._extend(last, token)

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self.lengths[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``token``."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone


class SuffixAutomaton:
    """A generalised suffix automaton with at most two states per input token.

    A state represents the substrings with the same set of end positions: the suffixes of its
    longest substring (``lengths[state]`` tokens) that are longer than the longest substring of its
    suffix link, ``links[state]``. A state and a length therefore uniquely identify a substring.
    State 0 is the empty substring.

    Data is stored in flat arrays, with each state's transitions sorted by token. This uses about
    forty bytes per token, a tenth of the memory needed during construction.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        builder = _AutomatonBuilder(sequences)
        self.links = array("i", builder.links)
        self.lengths = array("i", builder.lengths)
        self._first_moves = array("i", accumulate(map(len, builder.moves), initial=0))
        self._tokens = array(
            "i", (token for edges in builder.moves for token in sorted(edges))
        )
        self._targets = array(
            "i", (edges[token] for edges in builder.moves for token in sorted(edges))
        )

    def _move(self, state: int, token: int) -> int:
        """Return the next state for ``token``, or 0 if there is no such transition."""
        stop = self._first_moves[state + 1]
        index = bisect_left(self._tokens, token, self._first_moves[state], stop)
        return (
            self._targets[index] if index < stop and self._tokens[index] == token else 0
        )

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while not (target := self._move(state, token)) and state:
                state = self.links[state]
                length = self.lengths[state]
            state = target
            length = length + 1 if target else 0
            yield state, length

    def window_states(self, sequence: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state of each ``width``-token window in one of the indexed sequences."""
        state = 0
        for n_tokens, token in enumerate(sequence, 1):
            state = self._move(state, token)
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if n_tokens >= width:
                yield state
