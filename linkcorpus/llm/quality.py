"""Score document quality with a classifier trained on labelled examples.

Word vectors are learned from all documents, labelled or not, by random indexing. Each document's
word vectors are pooled into one embedding, which a two-layer network maps to a calibrated
probability. Texts are never shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import Ragged
from linkcorpus.llm.network import Network
from linkcorpus.llm.random_indexing import POOLED_SIZE, WordVectors
from linkcorpus.llm.tasks import with_computed_columns

_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and network for scoring. Picklable, and 8 MB by default for any corpus size."""

    vectors: WordVectors
    network: Network


def _pool_embeddings(vectors: Broadcast, texts: pa.Array) -> dict:
    embeddings = Ragged(
        vectors.value.pooled(texts).ravel(), POOLED_SIZE * np.arange(len(texts) + 1)
    )
    return {"pooled": embeddings.to_binary()}


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, max_rows: int
) -> pa.Table:
    """Collect one example per id to bound the row count, deduplicated so copies add no weight."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("double(every(boolean(quality))) AS good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = (
        with_computed_columns(
            labelled,
            ["text"],
            partial(_pool_embeddings, broadcast_vectors),
            "pooled binary",
        )
        .groupBy("doc_id")
        .agg(F.expr("max((xxhash64(text) AS text_hash, good, pooled)) AS example"))
        .select("example.*")
        .distinct()
        .toArrow()
    )
    broadcast_vectors.destroy()
    return examples.sort_by([("text_hash", "ascending"), ("good", "ascending")])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors | None = None,
    max_rows: int = 50_000,
    width: int = 32,
    steps: int = 3000,
) -> QualityModel:
    """Fit a network with ``width`` hidden units on up to ``max_rows`` labelled ids, sampled by hash.

    A fifth of the texts are held out for temperature scaling. If ``vectors`` is not given, they are
    learned from all of ``docs``. ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Rows with a null
    in either are ignored, and an id with conflicting labels counts as low quality. Unless both
    classes are present, all texts get the same score: the smoothed positive rate, which is 0.5 if
    there are no examples.
    """
    vectors = vectors or WordVectors.learn(docs)
    examples = _collect_training_examples(docs, labels, vectors, max_rows)
    inputs = Ragged.from_binary(examples["pooled"], np.float32).values.reshape(
        -1, POOLED_SIZE
    )
    targets = examples["good"].to_numpy()
    is_calibration = examples["text_hash"].to_numpy() % _CALIBRATION_MODULUS == 0
    network = Network.fit(
        inputs[~is_calibration], targets[~is_calibration], width, steps
    )
    return QualityModel(
        vectors, network.calibrated(inputs[is_calibration], targets[is_calibration])
    )


def _scores(shared: Broadcast, threshold: float, texts: pa.Array) -> dict:
    model = shared.value
    scores = model.network.probabilities(model.vectors.pooled(texts))
    return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently, using only its full text. Null, empty and blank texts pool to
    the zero vector and so get the same score. Existing ``score`` and ``predicted`` columns are
    overwritten, and other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_batch = partial(_scores, broadcast_model, threshold)
    return with_computed_columns(
        docs, ["text"], score_batch, "score double, predicted int"
    )
