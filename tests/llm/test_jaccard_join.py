"""Test the Jaccard similarity join and its R-tree against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from linkcorpus.llm.jaccard_join import (
    JaccardSettings,
    SimilarityJoin,
    near_duplicate_groups,
    similar_pairs,
)
from linkcorpus.llm.rtree import CountVectorTree
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    id_order,
    prose,
    split_words,
)
from tests.support.comparing import assert_same_rows


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links(shingle_sets, threshold):
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        intersection_size = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= round(100 * threshold) * union_size
        ):
            yield left_id, right_id, intersection_size, union_size


def expected_groups(rows, settings):
    shingle_sets = [shingles(text, settings.shingle_words) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right, _, _ in links(enumerate(shingle_sets), settings.threshold):
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            for member in groups[right]:
                groups[member] = groups[left]
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(shingle_set), min(
            (rows[member][0] for member in group), key=id_order
        )


def make_near_duplicates(seed):
    """Generate clusters of edited copies, a chain of overlapping texts, and low-vocabulary texts."""
    rng = random.Random(seed)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(
                ["THE", "the", f"n{rng.randrange(10**6)}"]
            )
        return words[rng.randrange(3) :]

    texts = []
    for cluster_id, size in enumerate([2, 2, 3, 5, 9, 30, 150]):
        words = split_words(prose(cluster_id, rng.randrange(40, 160)))
        texts += [apply_random_edits(words, rng.randrange(4)) for _ in range(size)]
    chain_words = split_words(prose(99, 400))
    texts += [chain_words[start : start + 100] for start in range(0, 300, 4)]
    texts += [rng.choices("ab", k=rng.randrange(1, 14)) for _ in range(120)]
    return [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(10, 9999), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(3, 0.9, tile_sets=6, block_bytes=20_000),
        JaccardSettings(5, 0.8, groups=4),
    ],
    ids=["small tiles", "few groups"],
)
def test_near_duplicate_groups_match_brute_force(spark, settings):
    long_text = prose(5, 60_000)
    threshold_texts = [" ".join(f"t{n}" for n in range(size)) for size in (20, 22, 24)]
    rows = [
        *make_near_duplicates(1),
        *EDGE_CASE_ROWS,
        (8, long_text),
        (9, long_text[9000:]),
        *enumerate(threshold_texts, 10_000),
    ]
    actual = near_duplicate_groups(
        documents(spark, rows, "key", "node", "block", "salt"), settings
    )
    assert_same_rows(actual, expected_groups(rows, settings))


def filled_templates(num_docs, values):
    """Yield 300-word documents that differ only in eight slots.

    Two documents are near-duplicates if at least three slots match.
    """
    rng = random.Random(num_docs)
    for doc_id in range(num_docs):
        words = (
            f"v{n}.{rng.randrange(values)}" if n % 38 == 9 else f"t{n}"
            for n in range(300)
        )
        yield doc_id, " ".join(words)


def test_comparisons_scale_roughly_linearly_with_cluster_size(spark):
    def count_verified_pairs(num_docs):
        docs = documents(spark, filled_templates(num_docs, values=10))
        join = SimilarityJoin(docs, JaccardSettings(3, 0.9))
        assert join.components().select("label").distinct().count() == 1
        return join.verified_pairs

    small_pair_count = count_verified_pairs(1000)
    large_pair_count = count_verified_pairs(2000)
    assert large_pair_count <= 2.5 * small_pair_count and large_pair_count <= 30 * 2000


def test_sets_not_connected_by_hubs_are_searched_exhaustively(spark):
    rows = [*filled_templates(500, values=25)]
    settings = JaccardSettings(3, 0.9, crowd_sets=2)
    expected = list(expected_groups(rows, settings))
    assert 20 < len({row[2] for row in expected}) < 400
    assert_same_rows(near_duplicate_groups(documents(spark, rows), settings), expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicates(2)
    min_id_by_set = {
        shingles(text, 2): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    expected = list(
        links(
            sorted(
                (doc_id, shingle_set) for shingle_set, doc_id in min_id_by_set.items()
            ),
            0.6,
        )
    )
    assert len(expected) > 5000
    settings = JaccardSettings(2, 0.6, tile_sets=40, block_bytes=50_000)
    assert_same_rows(similar_pairs(documents(spark, rows), settings), expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("count", [0, 1, 8, 9, 700])
def test_rtree_returns_exactly_the_pairs_satisfying_overlap_bound(count):
    rng = np.random.default_rng(count)
    counts = rng.poisson(rng.integers(2, 30, (count, 1)), (count, 8))
    sizes = counts.sum(axis=1) + rng.integers(0, 3, count)
    tiles = rng.integers(0, 3, count)
    labels = rng.integers(0, 5, count)
    points = np.column_stack([tiles, labels, sizes, counts])

    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    candidate_mask = 5 * overlap >= 4 * (sizes[:, None] + sizes - overlap)
    candidate_mask &= (tiles[:, None] == tiles) & (labels[:, None] != labels)
    actual = [
        pair
        for batch in CountVectorTree(points).search(points, Fraction(4, 5))
        for pair in zip(*batch)
    ]
    assert sorted(actual) == list(zip(*np.nonzero(candidate_mask)))
