"""Find the lexicon terms within a bounded edit distance of each word.

Each word is represented as a bit-parallel Levenshtein automaton with one bitset per edit count:
bit ``i`` is set if the word's first ``i`` characters can be matched. The automata traverse the
lexicon's trie in vectorised batches, pruning a branch as soon as they have no active states.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from linkcorpus.llm.arrays import Ragged, concat_ranges

MAX_EDITS = 2
MAX_FUZZY_LENGTH = 59
"""Term length limit that keeps automaton states within 64 bits. Longer terms only match exactly."""

_STATE_BATCH_SIZE = 1 << 18


def _to_code_points(words: Sequence[str]) -> Ragged:
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return Ragged.from_lengths(
        code_points, np.fromiter(map(len, words), np.int64, len(words))
    )


class TermTrie:
    """A trie of distinct terms, each with its own edit distance limit of at most :data:`MAX_EDITS`.

    An edit is an insertion, a deletion, a substitution or a transposition of adjacent characters.
    """

    def __init__(self, terms: Sequence[str], radii: Sequence[int]) -> None:
        if not all(
            term and 0 <= radius <= MAX_EDITS for term, radius in zip(terms, radii)
        ):
            raise ValueError(
                f"terms have at least one letter and 0 to {MAX_EDITS} edits"
            )
        self._radii = np.array(radii, np.int64)
        self._overlong = {
            t: term_id for term_id, t in enumerate(terms) if len(t) > MAX_FUZZY_LENGTH
        }
        fuzzy_terms = {
            term: idx for idx, term in enumerate(terms) if term not in self._overlong
        }
        self._longest_word = max(map(len, fuzzy_terms), default=0) + MAX_EDITS
        self._bits = np.uint32 if self._longest_word < 31 else np.uint64
        # Nodes are numbered by depth and then alphabetically, which keeps siblings contiguous.
        max_radii = {"": 0}
        for term, term_id in fuzzy_terms.items():
            for end in range(1, len(term) + 1):
                max_radii[term[:end]] = max(
                    max_radii.get(term[:end], 0), radii[term_id]
                )
        prefixes = sorted(max_radii, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)

        self._alphabet, letters = np.unique(
            [0, *(ord(p[-1]) for p in prefixes[1:])], return_inverse=True
        )
        self._letters = letters
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes)))
        self._child_counts = np.bincount(parents, minlength=len(prefixes))
        self._reach = np.array([max_radii[prefix] for prefix in prefixes])
        self._term_at = np.full(len(prefixes), -1)
        self._term_at[[node_ids[term] for term in fuzzy_terms]] = [
            *fuzzy_terms.values()
        ]
        max_width = np.bincount([len(prefix) for prefix in prefixes]).max()
        self._words_at_once = max(
            _STATE_BATCH_SIZE // max(max_width, len(self._alphabet)), 1
        )

    def __len__(self) -> int:
        return len(self._radii)

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return matches within each term's limit as three rows: word index, term index, distance."""
        exact = [
            (i, self._overlong[w], 0)
            for i, w in enumerate(words)
            if w in self._overlong
        ]
        results = [np.array(exact, np.int64).reshape(-1, 3).T]
        for offset in range(0, len(words), self._words_at_once):
            for word_ids, term_ids, distances in self._walk(
                _to_code_points(words[offset : offset + self._words_at_once])
            ):
                results.append(np.stack([offset + word_ids, term_ids, distances]))
        return np.hstack(results)

    def _letter_bits(self, words: Ragged) -> np.ndarray:
        """Build a bitmask per word and trie letter, with bit ``i + 1`` set if it is at index ``i``."""
        word_ids = words.owners
        positions = np.arange(len(word_ids)) - words.offsets[word_ids]
        letters = np.searchsorted(self._alphabet, words.values) % len(self._alphabet)
        valid = (self._alphabet[letters] == words.values) & (
            positions < self._longest_word
        )
        masks = np.zeros(len(words) * len(self._alphabet), self._bits)
        slots = word_ids[valid] * len(self._alphabet) + letters[valid]
        np.add.at(masks, slots, (2 << positions[valid]).astype(self._bits))
        return masks

    def _walk(
        self, words: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        letter_masks = self._letter_bits(words)
        lengths = words.lengths
        word_ids = np.flatnonzero(lengths <= self._longest_word)
        lengths = np.minimum(lengths, self._longest_word).astype(self._bits)
        length_masks = (2 << lengths) - 1
        nodes = np.zeros(len(word_ids), np.int64)
        initial_states = np.array(
            [(2 << edits) - 1 for edits in range(MAX_EDITS + 1)], self._bits
        )
        states = np.repeat(initial_states[:, None], len(word_ids), axis=1)
        swap_states = np.zeros_like(states[1:])
        while len(word_ids):
            fanout = self._child_counts[nodes]
            nodes = concat_ranges(self._first_child[nodes], fanout)
            word_ids = np.repeat(word_ids, fanout)
            prev = np.repeat(states, fanout, axis=1)
            swap_states = np.repeat(swap_states, fanout, axis=1)
            match_masks = letter_masks[
                word_ids * len(self._alphabet) + self._letters[nodes]
            ]

            states = prev << 1 & match_masks
            states[1:] |= prev[:-1] | prev[:-1] << 1 | swap_states & match_masks << 1
            for edits in range(MAX_EDITS):
                states[edits + 1] |= states[edits] << 1
            swap_states = prev[:-1] << 2 & match_masks

            max_edit_states = states.take(
                self._reach[nodes] * len(nodes) + np.arange(len(nodes))
            )
            active = np.flatnonzero(max_edit_states & length_masks[word_ids])
            word_ids, nodes = word_ids[active], nodes[active]
            states = states.take(active, axis=1)
            swap_states = swap_states.take(active, axis=1)

            terminals = np.flatnonzero(self._term_at[nodes] >= 0)
            term_ids = self._term_at[nodes[terminals]]
            accepting = states[:, terminals] >> lengths[word_ids[terminals]] & 1
            distances = MAX_EDITS + 1 - accepting.sum(axis=0, dtype=np.int64)
            in_radius = distances <= self._radii[term_ids]
            yield word_ids[terminals[in_radius]], term_ids[in_radius], distances[
                in_radius
            ]
