"""Tests for BM25 search and its presence masks against exhaustive document scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from linkcorpus.llm.arrays import Ragged
from linkcorpus.llm.presence_masks import BlockSearch, group_by_mask
from linkcorpus.llm.ranked_search import (
    Queries,
    BM25Scoring,
    SearchIndex,
    rank_documents,
)
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, documents, id_order, prose
from tests.support.comparing import assert_same_rows
from tests.support.slow_wiki import group_by_key

ROWS = [(1000 - n, prose(n, n % 90, 300)) for n in range(500)]
ROWS += [(2000 + n, "The same words, again.") for n in range(150)]
ROWS += [(99, prose(0, 100_000, 300)), *EDGE_CASE_ROWS]
ITEMS = [(n, prose(-n, 3 * n, 400)) for n in range(25)]
ITEMS += [
    (30, None),
    (31, "?!"),
    (32, "SAME same"),
    (None, "without an id"),
    (33, "unheard"),
]
ITEMS += [(34, "comes twice"), (34, "comes twice"), (35, "one"), (35, "two")]
ITEMS += [(36, prose(7, 20_000))]


def make_items_df(spark, rows):
    return documents(spark, rows, "term", "rank").withColumnRenamed("doc_id", "item_id")


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_ranks(rows, items, top_k, saturation=20, length_percent=50):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_docs = len(docs)
    n_tokens = sum(tf.total() for _, tf in docs)
    doc_freq = Counter(term for _, tf in docs for term in tf)

    def score(terms, tf):
        length_norm = (
            100 - length_percent + length_percent * tf.total() * n_docs // n_tokens
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + saturation * length_norm))
            for term in terms & tf.keys()
        )

    for item_id, texts in group_by_key(items).items():
        terms = {term for text in texts for term in extract_terms(text)}
        hits = [
            (doc_id, total) for doc_id, tf in docs if (total := score(terms, tf)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], id_order(hit[0])))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1))


def test_groups_by_distinct_mask_in_descending_upper_bound_order():
    rng = np.random.default_rng(0)
    has_term = rng.random((70, 640)) < rng.random((70, 1)) ** 9
    max_impacts = rng.integers(0, 99, 70)
    bitmaps = np.packbits(has_term, axis=1, bitorder="little").view(np.uint64)
    groups = group_by_mask(np.full(10, 2**64 - 1, np.uint64), zip(bitmaps, max_impacts))
    members = group_by_key(
        ((groups.group[row], groups.bound[row]), doc)
        for row in range(len(groups.group))
        for doc in groups.documents(slice(row, row + 1))
    )
    docs_by_mask = group_by_key((has_term[:, doc].tobytes(), doc) for doc in range(640))
    assert sorted(members.values()) == sorted(docs_by_mask.values())
    assert all(
        bound == max_impacts @ has_term[:, docs[0]]
        for (_, bound), docs in members.items()
    )
    assert (np.diff(groups.bound) <= 0).all()


@pytest.mark.parametrize("spread", [0, 40], ids=["ties", "varied"])
def test_search_terminates_early_with_exact_top_k(spread):
    rng = np.random.default_rng(spread)
    term_probs = np.geomspace(0.002, 0.9, 12)[:, None]
    has_term = rng.random((12, 5000)) < term_probs
    weights = (-100 * np.log(term_probs)).astype(int)
    impacts = has_term * weights * (60 + rng.integers(spread + 1, size=5000))
    tiebreak = rng.permutation(5000)
    search = BlockSearch(
        Ragged.from_lengths(has_term.nonzero()[1], has_term.sum(axis=1)),
        impacts[has_term],
        tiebreak,
    )
    for seed in range(50):
        terms = np.array(sorted(random.Random(seed).sample(range(12), 1 + seed % 12)))
        totals = impacts[terms].sum(axis=0)
        expected = [doc for doc in np.lexsort((tiebreak, -totals))[:20] if totals[doc]]
        actual, scores = search.best(terms, 20)
        assert (actual.tolist(), scores.tolist()) == (
            expected,
            totals[expected].tolist(),
        )
    assert search.scored < 0.1 * 50 * 5000


def test_ranks_match_exhaustive_scoring(spark):
    docs_df = documents(spark, ROWS, "score", "term", "block", "item_id")
    result_df = rank_documents(docs_df, make_items_df(spark, ITEMS))
    assert_same_rows(result_df, expected_ranks(ROWS, ITEMS, 50))


def test_saved_multi_block_index_supports_batched_queries(spark, tmp_path, as_if_large):
    SearchIndex.build(documents(spark, ROWS), str(tmp_path), block_bytes=10_000)
    index = SearchIndex.load(spark, str(tmp_path))
    assert index.postings.filter("term = ''").count() > 8
    result_df = index.search(
        Queries(make_items_df(spark, ITEMS)), 7, BM25Scoring(12, 75), batch_terms=700
    )
    assert_same_rows(result_df, expected_ranks(ROWS, ITEMS, 7, 12, 75))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_corpus_or_queries_return_no_results(spark, rows, items):
    assert (
        rank_documents(documents(spark, rows), make_items_df(spark, items)).collect()
        == []
    )
