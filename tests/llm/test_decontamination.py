"""Test the suffix automaton and benchmark leak detection against brute-force n-gram matching."""

import random
import re
from math import ceil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from linkcorpus.llm.decontamination import find_benchmark_leaks
from linkcorpus.llm.item_index import index_items
from linkcorpus.llm.suffix_automaton import SuffixAutomaton
from linkcorpus.runtime.scratch import scratch_path, scratch_scope
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, documents, prose
from tests.support.comparing import assert_same_rows
from tests.support.sessions import physical_plan
from tests.support.slow_wiki import group_by_key


def make_items_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_leaks(rows, items, min_words, coverage):
    def get_item_ngrams(words):
        width = max(min(min_words, ceil(coverage * len(words))), 1)
        return (words[start : start + width] for start in range(len(words) - width + 1))

    item_ids_by_ngram = group_by_key(
        (ngram, item_id)
        for item_id, text in items
        for ngram in get_item_ngrams(normalized_words(text))
    )
    for doc_id, text in rows:
        words, matched_positions, matched_ids = normalized_words(text), set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        clean_words = [
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        ]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids
        ), clean_words


def test_automaton_tracks_longest_match():
    rng = random.Random(0)
    for _ in range(200):
        sequences = [bytes(rng.choices(b"abc", k=rng.randrange(15))) for _ in range(4)]
        automaton, text = SuffixAutomaton(sequences), bytes(rng.choices(b"abcd", k=40))
        expected_lengths = [
            max(
                stop - start
                for start in range(stop + 1)
                if any(text[start:stop] in s for s in sequences)
            )
            for stop in range(1, len(text) + 1)
        ]
        assert [
            length for _, length in automaton.longest_matches(text)
        ] == expected_lengths
        assert len(automaton.links) <= 2 * sum(map(len, sequences)) + 1


@pytest.mark.parametrize(
    ("min_words", "coverage", "limits"),
    [(10, 1.0, ()), (8, 0.6, ()), (10, 1.0, (400,)), (10, 1.0, (400, 30_000))],
)
def test_leaks_match_brute_force_ngram_search(spark, min_words, coverage, limits):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(rng.choices(["a ", "B, ", "b\n", "É-"], k=num_words))

    items = [(n, make_text(rng.randrange(5, 25))) for n in range(30)]
    items += [
        (30, None),
        (31, "?!"),
        (32, "ONE"),
        (None, "an id"),
        (2, "comes twice"),
        items[3],
    ]
    rows = [
        (100 + n, make_text(n) + rng.choice(items[:30])[1][n % 9 :] + make_text(3))
        for n in range(80)
    ]
    rows += [(99, prose(0, 100_000) + items[7][1]), *EDGE_CASE_ROWS]
    docs = documents(spark, rows, "n_hit", "earlier", "computed")
    leaks = find_benchmark_leaks(
        docs, make_items_df(spark, items), min_words, coverage, *limits
    ).collect()
    assert {(row.earlier, row.computed) for row in leaks} == {("earlier", "computed")}
    assert all(row.clean_text == row.text for row in leaks if row.n_hit == 0)
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, normalized_words(r.clean_text))
        for r in leaks
    ]
    assert_same_rows(actual, expected_leaks(rows, items, min_words, coverage))


def test_splits_long_items_and_stores_no_text_between_scans(spark):
    long_text = prose(1, 20_000)
    items = [(1, long_text), (2, "w" * 30_000 + " a very long word")]
    rows = [
        (start, prose(start, 400) + long_text[start : start + 700])
        for start in range(0, len(long_text), 600)
    ]
    rows += [(-1, long_text), (-2, items[1][1]), rows[0]]
    part_sizes = index_items(make_items_df(spark, items), 10, 1.0, 10_000).selectExpr(
        "length(part)"
    )
    assert max(size for (size,) in part_sizes.collect()) < 20 * 10_000

    with scratch_scope(spark):
        leaks = find_benchmark_leaks(
            documents(spark, rows),
            make_items_df(spark, items),
            part_bytes=10_000,
            scan_bytes=400_000,
        ).collect()
        scratch_files = [
            *Path(urlparse(scratch_path(spark, "")).path).parent.rglob("*.parquet")
        ]
        assert len({file.parent for file in scratch_files}) >= 3
        assert not any("text" in str(pq.read_schema(file)) for file in scratch_files)
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, normalized_words(r.clean_text))
        for r in leaks
    ]
    assert_same_rows(actual, expected_leaks(rows, items, 10, 1.0))


def test_removes_leaked_span_without_shuffle(spark):
    items = make_items_df(spark, [(5, "What is the capital of France? Paris.")])
    texts = [
        "Quiz:\nwhat IS the capital -- of France?\nNo idea.",
        "What is",
        "the capital",
    ]
    docs = documents(spark, enumerate(texts, 1))
    leaks = find_benchmark_leaks(docs, items, min_words=4)
    assert "Exchange" not in physical_plan(leaks)
    expected = [(1, 9, 6, [(1, 7)], ["5"], 6, "Quiz:\nNo idea.")]
    assert_same_rows(leaks.filter("n_hit > 0").drop("text"), expected)


def test_handles_empty_documents_or_items(spark):
    rows, empty_rows = [(1, "a text")], []
    assert (
        find_benchmark_leaks(
            documents(spark, empty_rows), make_items_df(spark, rows)
        ).collect()
        == []
    )
    leaks = find_benchmark_leaks(
        documents(spark, rows), make_items_df(spark, empty_rows)
    )
    assert_same_rows(leaks, [(1, "a text", 2, 0, [], [], 0, "a text")])
