"""Score texts for toxicity by fuzzy-matching lexicon terms and weighting matches by context.

Every word is matched against the lexicon with Levenshtein automata. The surrounding window
classifies each match as attributed to someone else, quoted without attribution, directed at the
reader, or plain. Matches are aggregated by context into a few features, which a logistic regression
model converts to a score. Texts are never shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import Ragged
from linkcorpus.llm.fitting import sigmoid
from linkcorpus.llm.memo import MemoCache
from linkcorpus.llm.prose import (
    SECOND_PERSON_WORDS,
    CUE_WORDS,
    REPORTED_SPEECH_WORDS,
    TokenizedProse,
    normalize_words,
)
from linkcorpus.llm.tasks import kept_in_worker, with_computed_columns
from linkcorpus.llm.toxic_terms import Lexicon, learn_lexicon

_ADDRESSES, _REPORTS = -1, -2
_CUES = dict.fromkeys(SECOND_PERSON_WORDS, _ADDRESSES) | dict.fromkeys(
    REPORTED_SPEECH_WORDS, _REPORTS
)

_BURST_WORDS = 50
_STRENGTH_SCALE = 1000

DEFAULT_WEIGHTS = {
    "bias": -3.0,
    "plain": 2.0,
    "directed": 4.0,
    "quoted": 2.5,
    "attributed": 0.3,
    "burst": 1.5,
    "density": 1.0,
}
"""Feature names and their weights before training.

The four features after the bias are the total match strength in each context. Quotation marks alone
do not imply attribution: a match is ``attributed`` only if it is in an attributed quotation, or if
it follows a reporting word and is not directed at the reader. Over all other matches, ``burst`` is
the maximum total strength in a 50-word window and ``density`` is the strength per hundred words.
All features but the bias are transformed with ``log(1 + x)``.
"""


@dataclass(frozen=True)
class ToxicityModel:
    """A learned or handwritten lexicon, and one weight per feature in :data:`DEFAULT_WEIGHTS`."""

    lexicon: Lexicon
    weights: tuple[float, ...] = tuple(DEFAULT_WEIGHTS.values())


def _build_word_code_cache(lexicon: Lexicon) -> MemoCache:
    """Build a cache that maps a word to its match strength in thousandths, its cue code, or 0."""
    trie = lexicon.trie()
    weights = Ragged.from_rows([term.weights for term in lexicon.terms], float)

    def encode_words(words: list[bytes]) -> Ragged:
        normalized = normalize_words(pa.array(words, pa.binary())).to_pylist()
        word_codes = np.array([_CUES.get(word, 0) for word in normalized])
        word_idx, term_idx, edits = trie.matches(normalized)
        np.maximum.at(
            word_codes,
            word_idx,
            (
                _STRENGTH_SCALE * weights.values[weights.offsets[term_idx] + edits]
            ).astype(int),
        )
        word_codes[
            [idx for idx in word_idx.tolist() if normalized[idx] in lexicon.innocent]
        ] = 0
        return Ragged(word_codes, np.arange(len(words) + 1))

    return MemoCache(encode_words, np.int16)


def extract_text_features(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text, in :data:`DEFAULT_WEIGHTS` column order."""
    prose = TokenizedProse(texts)
    cache = kept_in_worker(_build_word_code_cache, lexicon)
    word_codes = cache.rows(Ragged.from_binary(prose.distinct)).values[prose.codes]
    matches = np.flatnonzero(word_codes > 0)
    strengths = word_codes[matches].astype(np.int64)
    text_idx = prose.owners[matches]

    is_reporting = word_codes == _REPORTS
    context_starts = matches - CUE_WORDS
    quoted, attributed = (mask[matches] for mask in prose.quotations(is_reporting))
    directed = prose.has_cue(
        word_codes == _ADDRESSES, text_idx, context_starts, matches + CUE_WORDS + 1
    )
    unattributed = ~(
        attributed
        | prose.has_cue(is_reporting, text_idx, context_starts, matches) & ~directed
    )
    context_masks = (
        unattributed & ~quoted & ~directed,
        unattributed & ~quoted & directed,
        unattributed & quoted,
        ~unattributed,
    )
    totals = [
        np.bincount(text_idx, strengths * mask, len(texts)) / _STRENGTH_SCALE
        for mask in context_masks
    ]

    cumulative = np.append(0, np.cumsum(strengths * unattributed))
    window_ends = np.searchsorted(
        matches, np.minimum(matches + _BURST_WORDS, prose.offsets[text_idx + 1])
    )
    burst = np.zeros(len(texts))
    np.maximum.at(
        burst, text_idx, (cumulative[window_ends] - cumulative[:-1]) / _STRENGTH_SCALE
    )
    density = sum(totals[:3]) / (1 + prose.counts / 100)
    return np.column_stack([np.ones(len(texts)), *np.log1p([*totals, burst, density])])


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.5
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, L2-regularized towards the default weights.

    A context that is absent from the training data keeps its default instead of shrinking to zero.
    """
    weights = prior = np.array(list(DEFAULT_WEIGHTS.values()))

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        log_loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        return log_loss + l2_penalty * ((candidate - prior) ** 2).sum() / 2

    while True:
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        hessian += l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return weights
        weights = weights - step


def _extract_features_batch(lexicon: Lexicon, texts: pa.Array) -> dict:
    features = extract_text_features(lexicon, texts)
    rows = Ragged(features.ravel(), np.arange(len(texts) + 1) * features.shape[1])
    return {"features": rows.to_lists()}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 100_000
) -> ToxicityModel:
    """Learn a lexicon and weights from up to ``max_rows`` labelled ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and an
    id with conflicting labels counts as toxic. Unless both classes are present, the lexicon is
    empty and no text is predicted toxic. Words of any length can become terms.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("any(boolean(toxic)) AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    lexicon = learn_lexicon(labelled_docs)
    if not lexicon.terms:
        return ToxicityModel(lexicon)

    featurized_docs = with_computed_columns(
        labelled_docs,
        ["text"],
        partial(_extract_features_batch, lexicon),
        "features array<double>",
    )
    # Keep one example per id to bound the collected data; deduplicate texts so copies count once.
    examples = (
        featurized_docs.groupBy("doc_id")
        .agg(F.expr("max((xxhash64(text), toxic, features)) AS example"))
        .select("example.*")
        .toDF("text_hash", "toxic", "features")
        .distinct()
        .toArrow()
        .sort_by([("text_hash", "ascending"), ("toxic", "ascending")])
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    weights = _fit_weights(features, examples["toxic"].to_numpy())
    return ToxicityModel(lexicon, tuple(weights.tolist()))


def _scores(model: ToxicityModel, texts: pa.Array) -> dict:
    scores = sigmoid(
        (extract_text_features(model.lexicon, texts) * model.weights).sum(axis=1)
    )
    return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= 0.5``.

    Each row is scored independently, using only its text. A null or empty text scores the same as
    a text with no matches. Terms of 60 or more letters require an exact match. Existing ``score``
    and ``predicted`` columns are replaced; other columns pass through.
    """
    return with_computed_columns(
        docs, ["text"], partial(_scores, model), "score double, predicted int"
    )
