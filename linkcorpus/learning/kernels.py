"""Scoring kernels that run within a task on a bounded subset of the mentions and senses."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORE_BATCH_SIZE = 1_000_000


def _lookup_indices(values: pa.ChunkedArray, dictionary: pa.Array) -> np.ndarray:
    """Return each value's index in ``dictionary``, or ``len(dictionary)`` if it is missing."""
    return (
        pc.index_in(values, dictionary)
        .fill_null(len(dictionary))
        .to_numpy()
        .astype(np.int64)
    )


def _encode_anchor_word_keys(
    table: pa.Table, anchors: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``words`` and return each word's row index and integer (anchor, word) join key."""
    words = table["words"]
    row_idx = np.repeat(np.arange(len(table)), pc.list_value_length(words).to_numpy())
    anchor_idx = _lookup_indices(table["anchor"], anchors)[row_idx]
    return row_idx, anchor_idx * (len(vocabulary) + 1) + _lookup_indices(
        pc.list_flatten(words), vocabulary
    )


def best_senses(places: pa.Table, clues: pa.Table) -> pa.Table:
    """Return the top-scoring ``entity`` and its ``score`` for each ``article_id, pos``.

    ``places`` holds the mentions and ``clues`` the word weights of each sense. Both tables have an
    ``anchor`` and space-separated ``words``. Ties go to the entity that sorts first, and mentions
    that match no weighted word are omitted.
    """
    places = places.group_by(["article_id", "pos", "anchor"], use_threads=False)
    places = places.aggregate([("words", "list")]).sort_by("anchor")
    context_text = pc.binary_join(places["words_list"].cast(pa.list_(pa.string())), " ")
    places = places.append_column("words", pc.split_pattern(context_text, " "))
    sense_words = pc.split_pattern(clues["words"], " ")
    clues = clues.drop_columns("words").append_column("words", sense_words)

    dictionaries = pc.unique(clues["anchor"]).sort(), pc.unique(
        pc.list_flatten(clues["words"])
    )
    mention_idx, mention_keys = _encode_anchor_word_keys(places, *dictionaries)
    sense_idx, sense_keys = _encode_anchor_word_keys(clues, *dictionaries)
    order = np.argsort(sense_keys)
    sense_idx = sense_idx[order]
    sense_keys = sense_keys[order]
    weights = pc.list_flatten(clues["weights"]).to_numpy()[order]
    entity_codes = _lookup_indices(clues["entity"], pc.unique(clues["entity"]).sort())
    priors = clues["prior"].to_numpy()

    match_starts = np.searchsorted(sense_keys, mention_keys)
    match_counts = np.searchsorted(sense_keys, mention_keys, "right") - match_starts
    batch_ids = (
        np.cumsum(np.bincount(mention_idx, match_counts)) // _SCORE_BATCH_SIZE
    )[mention_idx]
    batch_results = []
    for word_idx in np.split(
        np.arange(len(mention_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        counts = match_counts[word_idx]
        mention_rows = np.repeat(mention_idx[word_idx], counts)
        weight_idx = np.repeat(
            match_starts[word_idx] - np.cumsum(counts) + counts, counts
        ) + np.arange(len(mention_rows))
        _, first_idx, pair_idx = np.unique(
            mention_rows * len(clues) + entity_codes[sense_idx[weight_idx]],
            return_index=True,
            return_inverse=True,
        )
        mention_rows = mention_rows[first_idx]
        sense_rows = sense_idx[weight_idx[first_idx]]
        scores = priors[sense_rows] + np.bincount(pair_idx, weights[weight_idx])
        ranked = np.lexsort((entity_codes[sense_rows], -scores.round(9), mention_rows))
        best = ranked[np.diff(mention_rows[ranked], prepend=-1) > 0]
        batch_results.append((mention_rows[best], sense_rows[best], scores[best]))

    mention_rows, sense_rows, scores = map(np.concatenate, zip(*batch_results))
    predictions = places.select(["article_id", "pos"]).take(mention_rows)
    predictions = predictions.append_column("entity", clues["entity"].take(sense_rows))
    return predictions.append_column("score", pa.array(scores, pa.float64()))
