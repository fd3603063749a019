"""Extract the main text of web pages by maximum subsequence segmentation of words and tags.

Words get positive scores and tags negative ones, using block feature weights learned from labelled
pages. A linear scan finds the contiguous run with the highest sum (Pasternack and Roth, 2009). The
result is the text of that run, minus any blocks the model rejects, such as an advert between two
paragraphs. No single tag, class or id determines the outcome.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import Ragged
from linkcorpus.llm.fitting import Adam, sigmoid
from linkcorpus.llm.html_features import block_features, backoff_feature
from linkcorpus.llm.html_layouts import SyntheticLayout
from linkcorpus.llm.html_tokens import CONTAINERS, Page
from linkcorpus.llm.tasks import iter_chunks, map_batches, with_computed_columns
from linkcorpus.runtime.scratch import ScratchTable
from linkcorpus.runtime.sizes import get_shuffle_partitions

_TAG_COST = 4.0
_REJECTION_THRESHOLD = 0.3
_NO_CONTENT_THRESHOLD = 0.02

_MIN_FEATURE_COUNT = 12
_STEPS, _RATE, _PULL = 150, 0.6, 0.01
_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "text": pa.string()})
_EXAMPLE_SCHEMA = pa.schema(
    {"features": pa.list_(pa.string()), "main": pa.bool_(), "within": pa.bool_()}
)


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature log-odds weights for two predictions: that a block is in the main content region,
    and, given that it is, that it is main text rather than boilerplate."""

    by_feature: dict[str, tuple[float, float]] = field(default_factory=dict)

    def chances(self, blocks: Sequence[tuple[str, ...]]) -> np.ndarray:
        """Predict both probabilities from each block's features, with shape ``(2, n_blocks)``."""
        lookup = self.by_feature
        unique_features = (
            dict.fromkeys(f if f in lookup else backoff_feature(f) for f in features)
            for features in blocks
        )
        weights = (
            (lookup.get(feature, (0.0, 0.0)) for feature in features)
            for features in unique_features
        )
        return sigmoid(
            np.reshape(
                [[*map(sum, zip(*block_weights))] for block_weights in weights], (-1, 2)
            ).T
        )


def score_tokens(
    page: Page, region_probs: np.ndarray, keep_probs: np.ndarray
) -> list[float]:
    """Return two scores per block: one for its preceding tags, then one for its words.

    Words are rewarded by their probability of being main text. Tags are penalised by the
    probability that the previous or next block is outside the main content region. Both
    probabilities are raised to a power to down-weight uncertain predictions.
    """
    n_tags, n_words = np.reshape(
        [(block.n_tags, block.n_words) for block in page.blocks], (-1, 2)
    ).T
    main_probs = region_probs * keep_probs
    boundary_probs = 1 - np.minimum(region_probs, np.roll(region_probs, 1))
    return (
        np.column_stack(
            [-_TAG_COST * n_tags * boundary_probs**3, n_words * main_probs**4]
        )
        .ravel()
        .tolist()
    )


def best_run(scores: Iterable[float]) -> slice:
    """Return the slice of the first maximum-sum subarray, or an empty one if no sum is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def extract_page_text(html: str | None, weights: TokenWeights) -> str:
    """Return the best run's text, one block per line, or "" if it is very unlikely to be content."""
    page = Page(html)
    region_probs, keep_probs = weights.chances(block_features(page))
    run = best_run(score_tokens(page, region_probs, keep_probs))
    block_indices = range(run.start // 2, run.stop // 2)
    if not (region_probs[block_indices] > _NO_CONTENT_THRESHOLD).any():
        return ""
    return "\n".join(
        page.blocks[i].text
        for i in block_indices
        if keep_probs[i] > _REJECTION_THRESHOLD
    )


def _extract_plain_article(page: Page) -> list[str]:
    """Return the lines of a page's only ``<article>``, or ``[]`` if it may contain boilerplate."""
    articles = [element for element in page.elements if element.tag == "article"]
    article_elements = set(articles)
    for element in page.elements:
        if element.parent in article_elements:
            if element.names or element.tag in CONTAINERS:
                return []
            article_elements.add(element)
    return [
        block.text
        for block in page.blocks
        if block.element in article_elements and len(articles) == 1
    ]


def _label(layouts: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (
        row for batch in iter_chunks(batches, "html") for row in batch.to_pylist()
    ):
        page, labelled_rows = Page(row["html"]), []
        if article_lines := _extract_plain_article(page):
            labelled_rows.append(
                {"html": row["unmarked"], "text": "\n".join(article_lines)}
            )
        if lines := article_lines or [
            block.text for block in page.blocks if not block.n_linked
        ]:
            synthetic_layouts = (
                SyntheticLayout(row["seed"] + i, lines) for i in range(layouts)
            )
            labelled_rows += (
                {"html": layout.html, "text": layout.text}
                for layout in synthetic_layouts
            )
        yield pa.RecordBatch.from_pylist(labelled_rows, _LABELLED_SCHEMA)


def self_labelled_pages(
    pages: DataFrame, max_pages: int = 1000, layouts: int = 8000
) -> DataFrame:
    """Build labelled ``html`` and ``text`` rows from a hash sample of about ``max_pages`` pages.

    A page with a single plain ``<article>`` uses that text as its label; the tag is renamed to
    prevent label leakage. The sampled texts are also rendered into about ``layouts`` synthetic layouts.
    """
    sample_modulus = max(
        ceil(pages.select(F.xxhash64("html")).distinct().count() / max_pages), 1
    )
    sampled_df = pages.select("html", F.xxhash64("html").alias("seed")).filter(
        f"seed % {sample_modulus} = 0"
    )
    table = ScratchTable("picked-pages")
    sampled_df = table.save(sampled_df.distinct(), size=F.count("*"))
    sampled_df = sampled_df.withColumn(
        "unmarked", F.regexp_replace("html", r"(?i)(</?)article\b", "$1div")
    )
    n_partitions = min(
        get_shuffle_partitions(pages.sparkSession), ceil(layouts / 500) + 1
    )
    label_batches = partial(_label, ceil(layouts / max(table.metrics["size"], 1)))
    return map_batches(
        sampled_df.repartition(n_partitions), label_batches, "html string, text string"
    )


def _iter_page_examples(html: str, text: str) -> Iterator[dict]:
    page = Page(html)
    main_lines = {" ".join(line.split()) for line in text.split("\n")}
    main_blocks = [block for block in page.blocks if block.text in main_lines]
    region_blocks = set()
    if main_blocks:
        last_ancestors = set(main_blocks[-1].element.outwards())
        common_ancestor = next(
            element
            for element in main_blocks[0].element.outwards()
            if element in last_ancestors
        )
        subtree = {common_ancestor} if common_ancestor.tag != "body" else set()
        subtree.update(
            element for element in page.elements if element.parent in subtree
        )
        region_blocks.update(
            page.blocks[
                page.blocks.index(main_blocks[0]) : page.blocks.index(main_blocks[-1])
                + 1
            ]
        )
        region_blocks.update(block for block in page.blocks if block.element in subtree)
    labels = (
        (block.text in main_lines, block in region_blocks) for block in page.blocks
    )
    for features, (is_main, in_region) in set(zip(block_features(page), labels)):
        yield {"features": features, "main": is_main, "within": in_region}


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "html"):
        rows = [
            example
            for page in batch.to_pylist()
            for example in _iter_page_examples(**page)
        ]
        yield pa.RecordBatch.from_pylist(rows, _EXAMPLE_SCHEMA)


def _fit_logistic_regression(
    features: Ragged, positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on sparse rows of feature indices."""
    weights = np.zeros(features.values.max() + 1)
    row_indices = features.owners
    optimiser = Adam([weights])
    for step in range(_STEPS):
        log_odds = np.add.reduceat(weights[features.values], features.offsets[:-1])
        errors = totals * sigmoid(log_odds) - positives
        gradient = np.bincount(features.values, errors[row_indices]) + _PULL * weights
        optimiser.step([gradient], _RATE * (1 - step / _STEPS))
    return weights


def fit_weights(examples: pa.Table) -> TokenWeights:
    """Fit weights from distinct ``features`` rows and their total and per-label block counts."""
    if not len(examples):
        return TokenWeights()
    n_total, n_within, n_main = (
        examples[name].to_numpy() for name in ("total", "within", "main")
    )
    feature_lists = examples["features"].combine_chunks()
    encoded = feature_lists.flatten().dictionary_encode()
    lengths = feature_lists.value_lengths().to_numpy()
    feature_counts = zip(
        encoded.dictionary.to_pylist(),
        np.bincount(encoded.indices, n_total.repeat(lengths)),
    )
    feature_names, feature_ids = np.unique(
        [
            name if count >= _MIN_FEATURE_COUNT else backoff_feature(name)
            for name, count in feature_counts
        ],
        return_inverse=True,
    )
    row_feature_pairs = np.unique(
        np.arange(len(lengths)).repeat(lengths) << 32 | feature_ids[encoded.indices]
    )
    features = Ragged.from_lengths(
        row_feature_pairs & 0xFFFFFFFF, np.bincount(row_feature_pairs >> 32)
    )
    weights = zip(
        _fit_logistic_regression(features, n_within, n_total).tolist(),
        _fit_logistic_regression(features, n_main, n_within).tolist(),
    )
    return TokenWeights(dict(zip(feature_names.tolist(), weights)))


def learn_weights(labelled_df: DataFrame, max_examples: int = 200_000) -> TokenWeights:
    """Train weights on ``html`` pages labelled with their main ``text``, one block per line.

    Blocks with identical features are aggregated into one example, and the model is fitted on a
    hash sample of up to ``max_examples`` examples. Rows with a null in either column are ignored.
    """
    schema = "features array<string>, main boolean, within boolean"
    return fit_weights(
        map_batches(
            labelled_df.select("html", "text").dropna(), _featurize_batches, schema
        )
        .groupBy("features")
        .agg(
            F.expr("count(*) AS total"),
            *(F.count_if(c).alias(c) for c in ("main", "within")),
        )
        .orderBy(F.xxhash64("features"))
        .limit(max_examples)
        .toArrow()
    )


def _extract_batch(weights: TokenWeights, pages: pa.Array) -> dict:
    return {
        "text": pa.array(
            [extract_page_text(html, weights) for html in pages.to_pylist()],
            pa.string(),
        )
    }


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add ``text``: the main text of ``html``, one block per line, with whitespace collapsed.

    The text is empty for null or empty pages and for pages with only links and boilerplate. Ties
    between runs go to the first. Unclosed and stray tags are tolerated. Rows are processed
    independently, with no shuffle. An existing ``text`` column is replaced; all others pass through.
    """
    return with_computed_columns(
        pages, ["html"], partial(_extract_batch, weights), "text string"
    )
