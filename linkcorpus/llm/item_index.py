"""Turn a benchmark of any size into suffix automata of bounded size, each built in a task."""

import pickle
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import lengths_to_offsets
from linkcorpus.llm.suffix_automaton import SuffixAutomaton
from linkcorpus.llm.tasks import iter_chunks, map_batches
from linkcorpus.llm.words import Words, byte_class

_LETTERS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def tokenize_normalized(texts: pa.Array) -> Words:
    """Runs of ASCII letters, digits and all other scripts, with A-Z in lower case."""
    return Words(texts, _LETTERS, lower=True)


def batch_by_size[T](
    things: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Gather things in turn into lists of at most ``limit``; a larger one stays alone."""
    bundle, size = [], 0
    for thing in things:
        if bundle and size + size_of(thing) > limit:
            yield bundle
            bundle, size = [], 0
        bundle.append(thing)
        size += size_of(thing)
    if bundle:
        yield bundle


class _ItemSegment(NamedTuple):
    """Some words of an item, single-spaced. Any ``width`` of them in a row are a *window*."""

    item_id: str | None
    width: int
    text: bytes


class ItemIndex:
    """The automaton of some pieces, with the states marked at which a window is complete."""

    def __init__(self, pieces: list[_ItemSegment]) -> None:
        words = tokenize_normalized(
            pa.array([piece.text for piece in pieces], pa.binary())
        )
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        ]
        self._vocabulary = words.distinct
        self._automaton = automaton = SuffixAutomaton(sequences)

        owners = defaultdict(set)
        marks = [0] * len(automaton.links)
        for piece, sequence in zip(pieces, sequences):
            for state in automaton.window_states(sequence, piece.width):
                marks[state] += (state, piece.width) not in owners
                owners[state, piece.width].add(piece.item_id)
        windows = sorted(owners)
        self._first_windows = array("i", accumulate(marks, initial=0))
        self._widths = array("i", (width for _, width in windows))
        self._narrowest = min(self._widths)
        named_once = pa.list_(pa.dictionary(pa.int32(), pa.string()))
        self._owners = pa.array(
            ([*owners[window] - {None}] for window in windows), named_once
        )

        # For each state, the nearest one on its chain of suffix links that has a window, or 0.
        self._nearest = array("i", [0]) * len(marks)
        for state in sorted(range(1, len(marks)), key=automaton.lengths.__getitem__):
            self._nearest[state] = (
                state if marks[state] else self._nearest[automaton.links[state]]
            )

    def item_ids(self, windows: Iterable[int]) -> list[str]:
        """The items that have any of some windows."""
        return self._owners.take([*windows]).flatten().unique().to_pylist()

    def leaks(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """For each window found: its number, its start and stop, and the match length there.

        A word that no item has ends every match, so only long enough runs of others are streamed.
        """
        tokens = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        firsts, lasts = words.runs(tokens >= 0)
        long_enough = lasts - firsts + 1 >= self._narrowest
        nearest = self._nearest
        links = self._automaton.links
        first_windows = self._first_windows
        for first, last in zip(
            firsts[long_enough].tolist(), lasts[long_enough].tolist()
        ):
            matches = self._automaton.longest_matches(tokens[first : last + 1].tolist())
            for stop, (state, length) in enumerate(matches, first + 1):
                marked = nearest[state]
                while marked:
                    for window in range(
                        first_windows[marked], first_windows[marked + 1]
                    ):
                        if self._widths[window] <= length:
                            yield window, stop - self._widths[window], stop, length
                    marked = nearest[links[marked]]


def _cuts(word_sizes: np.ndarray, width: int, limit: int) -> Iterator[slice]:
    """Runs of at most ``limit`` bytes, or else one window, that overlap by almost a window."""
    ends = lengths_to_offsets(word_sizes + 1)
    start = 0
    while start + width <= len(word_sizes):
        stop = max(
            np.searchsorted(ends, ends[start] + limit, "right") - 1, start + width
        )
        yield slice(start, stop)
        start = stop - width + 1


def _split_items(
    min_words: int, coverage: float, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in iter_chunks(batches):
        words = tokenize_normalized(items["text"])
        pieces = []
        spellings = words.distinct.take(words.codes)
        sizes = words.stops - words.starts
        for row, item_id in enumerate(items["item_id"].to_pylist()):
            own = slice(*words.offsets[row : row + 2])
            width = max(min(min_words, ceil(coverage * (own.stop - own.start))), 1)
            for cut in _cuts(sizes[own], width, limit):
                pieces.append(
                    _ItemSegment(
                        item_id, width, b" ".join(spellings[own][cut].to_pylist())
                    )
                )
        if pieces:
            yield pa.record_batch([*zip(*pieces)], _ItemSegment._fields)


def _build_indexes(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pieces = (_ItemSegment(**row) for batch in batches for row in batch.to_pylist())
    for part in batch_by_size(pieces, lambda piece: len(piece.text) + 1, limit):
        yield pa.record_batch({"part": [pickle.dumps(ItemIndex(part))]})


def index_items(
    benchmark: DataFrame, min_words: int, coverage: float, part_bytes: int
) -> DataFrame:
    """A pickled :class:`ItemIndex` for each ``part`` of at most ``part_bytes`` of normalised text.

    An item's windows have ``min_words`` words, or the share ``coverage`` of it if that is fewer. A
    longer item than a part is cut so that each window stays whole in one piece.
    """
    items = benchmark.selectExpr("string(item_id) AS item_id", "text")
    total_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    cut = partial(_split_items, min_words, coverage, part_bytes)
    pieces = map_batches(items, cut, "item_id string, width bigint, text binary")
    # Filled to nine tenths on average, few tasks overflow into a second part.
    pieces = pieces.repartition(ceil(total_bytes / part_bytes / 0.9))
    return map_batches(pieces, partial(_build_indexes, part_bytes), "part binary")
