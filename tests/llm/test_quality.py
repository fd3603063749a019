"""Tests for word vectors, the neural network and quality scoring. Corrupted texts are synthetic."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from linkcorpus.llm.fitting import sigmoid
from linkcorpus.llm.network import Network
from linkcorpus.llm.quality import fit_quality, score_quality
from linkcorpus.llm.random_indexing import DIMENSIONS, IndexedWords, WordVectors
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, split_words
from tests.support.comparing import assert_same_rows
from tests.support.sessions import physical_plan

TEXT_CORRUPTIONS = [
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word + "#$%" for word in words],
    lambda words: words[:2] * len(words),
    lambda words: [part for word in words for part in (word, "|")],
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").coalesce(1)


def slot_and_index_vectors(word, num_slots):
    """Return a word's slot, its full index vector and that vector's word-shape component."""
    indexed_word = IndexedWords(pa.array([word]))
    vectors = np.zeros((4, DIMENSIONS))
    for vector, entry in zip(vectors, indexed_word.entries[:, 0].tolist()):
        vector[entry // 2] = -1 if entry % 2 else 1
    return (
        indexed_word.slots(num_slots)[0],
        vectors.sum(axis=0),
        vectors[2:].sum(axis=0),
    )


def test_context_vectors_and_mean_pooling_match_reference(spark):
    rows = [
        *((n, prose(n, n, 50)) for n in range(40)),
        (50, prose(50, 9000, 50)),
        *EDGE_CASE_ROWS,
    ]
    doc_words = [split_words(text) for _, text in rows]
    vocab = {
        word: slot_and_index_vectors(word, 128) for word in set().union(*doc_words)
    }
    sums = np.zeros((128, DIMENSIONS))
    for words in doc_words:
        for pos, word in enumerate(words):
            for neighbour in words[max(pos - 2, 0) : pos] + words[pos + 1 : pos + 3]:
                sums[vocab[word][0]] += vocab[neighbour][1]
    contexts = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)

    vectors = WordVectors.learn(documents(spark, rows), slots=128, window=2)
    assert np.allclose(vectors.contexts, contexts, atol=1e-6)
    for words, pooled in zip(
        doc_words, vectors.pooled(pa.array([text for _, text in rows]))
    ):
        embeddings = [
            np.append(contexts[vocab[word][0]], vocab[word][2]) for word in words
        ]
        assert np.allclose(
            pooled[:-4], np.mean(embeddings, axis=0) if words else 0, atol=1e-4
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(30, 3))
    labels = rng.integers(2, size=30)
    network = Network.fit(inputs, labels, width=4, steps=20)

    def compute_loss():
        return -np.log(abs(1 - labels - network.probabilities(inputs))).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(inputs, labels, decay=0)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_network_learns_nonlinear_boundary_and_temperature_scaling_calibrates_it():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(12_000, 6))
    labels = (rng.random(12_000) < sigmoid(4 * inputs[:, 0] * inputs[:, 1])).astype(
        float
    )
    overfitted = Network.fit(inputs[:200], labels[:200], width=32, steps=2000)
    calibrated = overfitted.calibrated(inputs[200:2000], labels[200:2000])

    def evaluate(network):
        probs = network.probabilities(inputs[2000:])
        return (
            np.mean((probs > 0.5) == labels[2000:]),
            np.maximum(probs, 1 - probs).mean(),
        )

    accuracy, confidence = evaluate(overfitted)
    assert 0.7 < accuracy < confidence - 0.05
    assert evaluate(calibrated) == pytest.approx((accuracy, accuracy), abs=0.025)


def test_distinguishes_corrupted_from_clean_text_in_unlabelled_documents(spark):
    def make_text(doc_id):
        words = split_words(prose(doc_id, random.Random(doc_id).randrange(20, 200)))
        return " ".join(
            TEXT_CORRUPTIONS[doc_id // 4 % 4](words) if doc_id % 4 == 0 else words
        )

    rows = [(n, make_text(n)) for n in range(100, 1100)] + [(1101, prose(1, 200_000))]
    labels = [(n, int(n % 4 > 0)) for n in range(100, 800)] + [
        (None, 1),
        (1, None),
        (104, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS, "Score", "pooled", "good")
    model = pickle.loads(
        pickle.dumps(fit_quality(docs_df, make_labels_df(spark, labels)))
    )
    scored = score_quality(docs_df, model, threshold=0.3)
    assert "Exchange" not in physical_plan(scored)

    scored = scored.collect()
    assert_same_rows(
        [r[:4] for r in scored], [(*r, "pooled", "good") for r in rows + EDGE_CASE_ROWS]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert (
        len({round(row.score, 9) for row in scored if not split_words(row.text)}) == 1
    )
    unlabelled = [row for row in scored if 800 <= (row.doc_id or 0) < 2000]
    assert (
        np.mean([row.predicted == (row.doc_id % 4 > 0) for row in unlabelled]) >= 0.98
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_score_defaults_to_half_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = score_quality(docs_df, fit_quality(docs_df, make_labels_df(spark, [])))
    assert_same_rows(scored_df, [(*row, 0.5, 1) for row in rows])
