"""Test manifests against pure-Python Merkle trees, using synthetic data corruption."""

import pytest

from linkcorpus.llm.manifest import Manifest
from linkcorpus.llm.midstates import MerkleNode
from tests.llm import slow_manifest
from tests.llm.support import EDGE_CASE_ROWS, prose
from tests.support.comparing import assert_same_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def make_corpus_df(spark, rows):
    conflicting_columns = [
        f"1 AS {name}"
        for name in ("tree", "digest", "place", "leaf", "root", "verified")
    ]
    return (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(2)
        .selectExpr("*", *conflicting_columns)
    )


def expected_row(entry, row):
    *_, root, proof = entry
    computed_root = slow_manifest.root_from_proof(slow_manifest.leaf_of(row), proof)
    return *row[:2], *entry, computed_root, computed_root == root


@pytest.mark.parametrize("size", [1, 2, 16])
def test_hash_resumed_from_midstate_matches_full_hash(size):
    children = [slow_manifest.digest(str(number)) for number in range(size)]
    parent = MerkleNode("".join(children).encode())
    replacement = slow_manifest.digest("other")
    for slot in [*range(size), 0]:
        payload = "".join([*children[:slot], replacement, *children[slot + 1 :]])
        assert parent.digest_with(
            slot, replacement.encode()
        ).decode() == slow_manifest.digest(payload)
        assert parent.siblings(slot).decode() == payload.replace(replacement, "")


def test_verification_passes_only_for_unmodified_documents(
    spark, tmp_path, as_if_large
):
    source_sizes = {None: 17, "": 1, "*": 16, "é": 256, "😀": 257, "￿": 2, "hot": 4097}
    source_sizes |= {f"s{number}": number % 3 + 1 for number in range(10)}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (7919 * n % 10_007 + 100, source, "en", n, f"Text {n}")
        for n, source in enumerate(sources)
    ]
    corrupted_rows = {row: (*row[:2], None, *row[3:]) for row in rows[::7]}
    corrupted_rows |= {row: (*row[:4], row[4].lower()) for row in rows[::5]}
    rows += [(doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    rows += [
        (8, "odd", "", 0, prose(0, 200_000)),
        *[(9, "hot", "en", 1, "a copy")] * 2500,
    ]

    entries = slow_manifest.manifest(rows)
    Manifest.build(make_corpus_df(spark, rows), str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert manifest.root == entries[rows[0]][2]
    unmatched_rows = [
        (99, "hot", "en", 1, "new"),
        (100, "new", "en", 1, "new"),
        (None,) * 5,
    ]
    actual = manifest.verify(
        make_corpus_df(
            spark, [corrupted_rows.get(row, row) for row in rows] + unmatched_rows
        )
    )
    expected = [
        expected_row(entries[row], corrupted_rows.get(row, row)) for row in rows
    ]
    assert sum(not row[-1] for row in expected) == len(corrupted_rows)
    assert_same_rows(
        actual, expected + [(*row[:2], *[None] * 5, False) for row in unmatched_rows]
    )
    assert_same_rows(manifest.verify(make_corpus_df(spark, rows[1:3])), expected[1:3])


def test_single_document_root_equals_leaf_hash(spark, tmp_path):
    row = (1, None, "", 2, "é")
    leaf = slow_manifest.digest("1:1-0:1:22:é")
    actual = Manifest.build(make_corpus_df(spark, [row]), str(tmp_path)).verify(
        make_corpus_df(spark, [row])
    )
    assert_same_rows(actual, [(1, None, leaf, leaf, leaf, [], leaf, True)])


def test_empty_corpus_has_no_root(spark, tmp_path):
    manifest = Manifest.build(make_corpus_df(spark, []), str(tmp_path))
    assert (
        manifest.root is None
        and manifest.verify(make_corpus_df(spark, [])).collect() == []
    )
