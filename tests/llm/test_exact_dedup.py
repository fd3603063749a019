"""Test block-based exact deduplication against grouping directly by text."""

import random

from pyspark.sql import functions as F

from linkcorpus.llm import exact_dedup
from linkcorpus.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    assign_text_identities,
)
from linkcorpus.runtime.session import settings
from tests.llm.support import EDGE_CASE_ROWS, documents, id_order, prose, split_words
from tests.support.comparing import assert_same_rows
from tests.support.slow_wiki import group_by_key

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def expected_duplicate_flags(rows):
    for group in group_by_key(
        ("".join(split_words(row[1])), row) for row in rows
    ).values():
        canonical_row = min(
            group, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
        )
        yield from (
            (*row, canonical_row[0], len(group), row == canonical_row) for row in group
        )


def test_marks_duplicates_across_levels_and_partitions_with_skewed_input(spark):
    rng = random.Random(0)
    rows = [
        (100 + n, "".join(rng.choices(["aaaaaa", "b", " "], k=n % 6)))
        for n in range(400)
    ]
    rows += [(1000 + n, "hot hot hot hot") for n in range(900)] + EDGE_CASE_ROWS
    docs = documents(spark, rows, "kept", "document_key", "key", "value", "salt")
    with settings(spark, MULTI_PARTITION_CONF):
        marked = mark_exact_duplicates(docs, block_bytes=6).collect()
    assert {row[2:6] for row in marked} == {("document_key", "key", "value", "salt")}
    actual = [
        (row.doc_id, row.text, row.keep_id, row.group_size, row.kept) for row in marked
    ]
    assert_same_rows(actual, expected_duplicate_flags(rows))


def test_text_identities_are_ranks_regardless_of_partitioning(spark):
    rows = [(n, "cab"[n % 3]) for n in range(90)]
    with settings(spark, MULTI_PARTITION_CONF):
        actual = assign_text_identities(documents(spark, rows)).select(
            "doc_id", "identity"
        )
        assert_same_rows(
            actual, [(n, 32 * (1 + "abc".index(text))) for n, text in rows]
        )


def test_sort_key_collisions_do_not_affect_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_short_order", lambda value: F.substring(value, 1, 1)
    )
    rows = [(n, f"a{n % 7}") for n in range(300)]
    with settings(spark, MULTI_PARTITION_CONF):
        marked = mark_exact_duplicates(documents(spark, rows)).drop("identity")
        assert_same_rows(marked, expected_duplicate_flags(rows))


def test_drops_duplicates_but_keeps_long_texts_differing_by_one_character(spark):
    long_text = prose(1, 250_000)
    rows = [
        (20, long_text + "a"),
        (21, long_text + "b"),
        (22, f"a {long_text}"),
        (23, f" {long_text}a"),
        *EDGE_CASE_ROWS,
    ]
    deduplicated = drop_exact_duplicates(
        documents(spark, rows, "place"), block_bytes=400_000
    )
    expected = {
        (doc_id, text, "place")
        for doc_id, text, *_, is_kept in expected_duplicate_flags(rows)
        if is_kept
    }
    assert_same_rows(deduplicated, expected)


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
