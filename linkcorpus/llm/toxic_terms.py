"""Learn a lexicon of toxic terms and their allowed edit distances from labelled texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linkcorpus.llm.levenshtein import MAX_EDITS, TermTrie
from linkcorpus.llm.prose import REPORTED_SPEECH_WORDS, TokenizedProse, normalize_words
from linkcorpus.llm.tasks import iter_chunks, map_batches
from linkcorpus.runtime.scratch import ScratchTable, materialize, scratch_scope
from linkcorpus.runtime.skew import skew_join

_EDIT_DISTANCE_COLUMNS = [
    f"{label}_{edits}" for label in ("toxic", "clean") for edits in range(MAX_EDITS + 1)
]
_TERM_BATCH_SIZE = 10_000

# A word's stems are the word itself and each long enough prefix left by stripping a suffix.
_MAX_SUFFIX_LENGTH = 4
_MIN_STEM_LENGTH = 4
_STEMS_EXPR = f"""transform(
    sequence(0, least({_MAX_SUFFIX_LENGTH}, greatest(length(term) - {_MIN_STEM_LENGTH}, 0))),
    ending -> left(term, length(term) - ending))"""

_WEIGHT_PER_EDIT = 0.75
_MIN_WEIGHT = 0.2

_MIN_LENGTH_BY_EDITS = (1, 4, 6)
"""Minimum term length for a match at edit distance 0, 1 and 2."""


@dataclass(frozen=True)
class Term:
    """A toxic term as returned by ``normalize_words``, with match weights (at most 1) for edit
    distances 0, 1 and optionally 2. Terms of 60 or more letters require an exact match.
    """

    text: str
    weights: tuple[float, ...] = (1.0, _WEIGHT_PER_EDIT)


@dataclass(frozen=True)
class Lexicon:
    """Toxic ``terms`` and an allowlist, ``innocent``, of clean words that fuzzy-match them."""

    terms: tuple[Term, ...] = ()
    innocent: frozenset[str] = frozenset()

    def trie(self) -> TermTrie:
        return TermTrie(
            [t.text for t in self.terms], [len(t.weights) - 1 for t in self.terms]
        )


def _count_term_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean texts containing each term, and hash its first context in each toxic text."""
    for batch in iter_chunks(batches):
        prose = TokenizedProse(batch["text"])
        terms = normalize_words(prose.distinct).dictionary_encode()
        codes = terms.indices.to_numpy()[prose.codes]
        is_reporting = np.asarray(
            pc.is_in(terms.dictionary, pa.array(REPORTED_SPEECH_WORDS))
        )[codes]
        unattributed = np.flatnonzero(~prose.quotations(is_reporting)[1])
        first_idx = unattributed[
            np.unique(
                prose.owners[unattributed] << 32 | codes[unattributed],
                return_index=True,
            )[1]
        ]
        is_toxic = np.asarray(batch["toxic"])[prose.owners[first_idx]]

        clean_counts = np.bincount(codes[first_idx[~is_toxic]])
        clean_codes = np.flatnonzero(clean_counts)
        null_contexts = pa.nulls(len(clean_codes), pa.int32())
        yield pa.record_batch(
            {
                "term": terms.dictionary.take(clean_codes),
                "context": null_contexts,
                "clean": clean_counts[clean_codes],
            }
        )

        toxic_idx = first_idx[is_toxic]
        text_idx = prose.owners[first_idx[is_toxic]]
        left_hashes = prose.fingerprints(
            np.maximum(toxic_idx - 1, prose.offsets[text_idx]), 1
        )[0]
        right_hashes = prose.fingerprints(
            np.minimum(toxic_idx + 1, prose.offsets[text_idx + 1] - 1), 1
        )[1]
        contexts = (left_hashes ^ right_hashes).astype(np.int32)
        yield pa.record_batch(
            {
                "term": terms.dictionary.take(codes[toxic_idx]),
                "context": contexts,
                "clean": 0 * toxic_idx,
            }
        )


def _sum_by_edit_distance(
    trie: TermTrie, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the toxic and clean counts of matching words by trie term and edit distance."""
    sums = np.zeros((2, MAX_EDITS + 1, len(trie)), np.int64)
    for batch in batches:
        word_idx, term_idx, edits = trie.matches(batch["term"].to_pylist())
        for totals, label in zip(sums, ("toxic", "clean")):
            np.add.at(totals, (edits, term_idx), batch[label].to_numpy()[word_idx])
    term_idx = np.flatnonzero(sums.any(axis=(0, 1)))
    yield pa.record_batch(
        [term_idx, *np.concatenate(sums)[:, term_idx]],
        ["near", *_EDIT_DISTANCE_COLUMNS],
    )


def _filter_fuzzy_matches(
    trie: TermTrie, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(trie.matches(batch["term"].to_pylist())[0]))


def _select_toxic_terms(
    vocabulary: DataFrame, totals: dict[str, int], min_precision: float
) -> DataFrame:
    """Score the candidates and keep those associated with toxic texts, directly or via a stem.

    ``belief`` is the confidence that the association is not due to chance, corrected for multiple
    comparisons across the vocabulary.
    """
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    precision = "((toxic + 0.5D) / (toxic + clean + 1))"
    log_odds = f"""IF({precision} > {max(base_rate, 0.5)}D,
        toxic * ln({precision} / {base_rate}D) + clean * ln((1 - {precision}) / {1 - base_rate}D), 0
    ) - {log(totals["terms"] / 20)}D"""
    stems = vocabulary.selectExpr("*", f"explode({_STEMS_EXPR}) AS stem")
    toxic_stems = (
        stems.groupBy("stem")
        .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(clean) AS clean"))
        .selectExpr("stem", f"{log_odds} AS stem_odds")
        .filter("stem_odds >= 0")
    )
    candidates = stems.filter(f"toxic >= {min_precision} * (toxic + clean)")
    return (
        skew_join(candidates, materialize(toxic_stems, "stems"), "stem", "left")
        .groupBy("term", F.expr(f"{precision} AS precision"))
        .agg(F.expr(f"1 / (1 + exp(-max(greatest({log_odds}, stem_odds)))) AS belief"))
        .filter("belief >= 0.5")
    )


def _estimate_edit_weights(
    toxic_terms: Sequence[Row], vocabulary: DataFrame
) -> Iterator[Term]:
    """Estimate the weight of an unseen spelling at each edit distance from words seen only once."""
    texts = [row.term for row in toxic_terms]
    edit_limits = np.searchsorted(_MIN_LENGTH_BY_EDITS, [*map(len, texts)], "right") - 1
    schema = ", ".join(f"{name} bigint" for name in ("near", *_EDIT_DISTANCE_COLUMNS))
    singletons = vocabulary.filter("toxic + clean = 1")
    partial_sums = map_batches(
        singletons, partial(_sum_by_edit_distance, TermTrie(texts, edit_limits)), schema
    )
    sums = np.zeros((2, len(texts), MAX_EDITS + 1))
    for term_idx, *values in (
        partial_sums.groupBy("near").sum(*_EDIT_DISTANCE_COLUMNS).collect()
    ):
        sums[:, term_idx] = np.reshape(values, (2, -1))

    weights = (sums[0] + _WEIGHT_PER_EDIT ** np.arange(MAX_EDITS + 1)) / (
        sums.sum(axis=0) + 1
    )
    weights[:, 0] = [row.precision for row in toxic_terms]
    weights = np.minimum.accumulate(weights, axis=1) * [
        [row.belief] for row in toxic_terms
    ]
    for text, max_edits, term_weights in zip(texts, edit_limits, weights.tolist()):
        fuzzy_weights = [
            weight
            for weight in term_weights[1 : max_edits + 1]
            if weight >= _MIN_WEIGHT
        ]
        yield Term(text, (term_weights[0], *fuzzy_weights))


def learn_lexicon(labelled_docs: DataFrame, min_precision: float = 0.6) -> Lexicon:
    """Learn the terms that predict the ``toxic`` label, and an allowlist of similar clean words.

    A term's toxic occurrences are deduplicated by their neighbouring words, so duplicate texts
    count once; attributed quotations are excluded. Every word with at least ``min_precision`` of
    its occurrences in toxic texts is a candidate, regardless of frequency or length. The lexicon
    has no size limit and includes every term that the labels support.
    """
    occurrences = map_batches(
        labelled_docs.select("text", "toxic"),
        _count_term_occurrences,
        "term string, context int, clean bigint",
    )
    counts = (
        occurrences.filter("term != ''")
        .groupBy("term")
        .agg(F.expr("count(DISTINCT context) AS toxic"), F.expr("sum(clean) AS clean"))
    )
    with scratch_scope(labelled_docs.sparkSession):
        table = ScratchTable("term-uses")
        vocabulary = table.save(
            counts, terms=F.count("*"), toxic=F.sum("toxic"), clean=F.sum("clean")
        )
        if not (table.metrics["toxic"] and table.metrics["clean"]):
            return Lexicon()
        toxic_terms = sorted(
            _select_toxic_terms(vocabulary, table.metrics, min_precision).collect()
        )
        batches = batched(toxic_terms, _TERM_BATCH_SIZE)
        terms = tuple(
            term
            for batch in batches
            for term in _estimate_edit_weights(batch, vocabulary)
        )

        clean_words = vocabulary.filter("clean > toxic AND clean > 1").select("term")
        allowlist = map_batches(
            clean_words,
            partial(_filter_fuzzy_matches, Lexicon(terms).trie()),
            "term string",
        )
        return Lexicon(terms, frozenset(allowlist.toArrow()["term"].to_pylist()))
