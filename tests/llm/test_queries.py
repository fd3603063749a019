"""Tests for the predefined queries on the sample tables."""

import html
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkcorpus.llm import queries
from linkcorpus.llm.fragments import tokenizer_path
from tests.support import tables
from tests.support.comparing import assert_same_rows

SQL_BY_QUERY = {
    queries.exact_dedup: queries.EXACT_DUPLICATES_SQL,
    queries.substring_dedup: queries.REPEATED_PASSAGES_SQL,
    queries.jaccard_join: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.decontamination: queries.BENCHMARK_LEAKS_SQL,
    queries.ranked_search: queries.BEST_MATCHES_SQL,
}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row.doc_id, row.text or "") for row in tables.read(sample_dir, "documents")
        )
    )


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    expected = tables.run_sql(sample_dir, SQL_BY_QUERY[query])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


def test_token_files(spark, sample_dir, texts):
    expected, offset = [], 0
    for doc_id, ids in reference_token_ids("byte_bpe_50k.json", texts).items():
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.token_files(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir, texts):
    ids = reference_token_ids("word_bpe_49k.json", texts)
    expected = [
        (n, len(text.encode()), len(ids[n]), len(ids[n]) > 2048)
        for n, text in texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_sentence_pieces_match_reference_and_round_trip(spark, sample_dir, texts):
    processor = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    result_df = queries.sentence_pieces(spark, sample_dir).select(
        "doc_id", "ids", "round_trip"
    )
    assert_same_rows(
        result_df, [(n, processor.encode(text), True) for n, text in texts.items()]
    )


def test_toxicity_on_held_out_documents(spark, sample_dir, texts):
    rows = {row.doc_id: row for row in queries.toxicity(spark, sample_dir).collect()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts}
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == held_out
    test_set = [
        label for label in tables.read(sample_dir, "labels") if held_out[label.doc_id]
    ]
    toxic_preds, non_toxic_preds = (
        [rows[t.doc_id].predicted for t in test_set if t.toxic == target]
        for target in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.8 and np.mean(non_toxic_preds) <= 0.02


def test_quality_on_held_out_documents(spark, sample_dir, texts):
    rows = {row.doc_id: row for row in queries.quality(spark, sample_dir).collect()}
    assert rows.keys() == texts.keys()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    test_set = [
        label
        for label in tables.read(sample_dir, "labels")
        if rows[label.doc_id].held_out
    ]
    high_quality_preds, low_quality_preds = (
        [rows[t.doc_id].predicted for t in test_set if t.quality == target]
        for target in (1, 0)
    )
    assert np.mean(high_quality_preds) >= 0.95 and np.mean(low_quality_preds) <= 0.3


def test_only_documents_with_pii_are_modified(spark, sample_dir, texts):
    pii_regex = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b[0-9a-fA-F]{40}\b"
    )
    with pytest.warns(UserWarning, match="public key"):
        rows = queries.pii_surrogates(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    raw_pii = {value for text in texts.values() for value in pii_regex.findall(text)}
    assert raw_pii and not raw_pii & {
        value for row in rows for value in pii_regex.findall(row.text)
    }
    for row in rows:
        original = texts[row.doc_id]
        assert (row.text != original) == (row.n_replaced > 0)
        assert (
            row.text == original
            or pii_regex.search(original)
            or re.search(r"\d{16}", original)
        )


def test_html_extraction_returns_article_text(spark, sample_dir):
    expected = []
    for page in tables.read(sample_dir, "pages"):
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, sample_dir), expected)
