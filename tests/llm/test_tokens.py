"""Tests for token counts and token files against full-text encoding by the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from linkcorpus.llm.arrays import Ragged
from linkcorpus.llm.fragments import load_tokenizer, tokenizer_path
from linkcorpus.llm.memo import MemoCache
from linkcorpus.llm.token_counts import count_tokens
from linkcorpus.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, documents, id_order, prose
from tests.support.comparing import assert_same_rows

PIECES = (
    *(
        "a",
        "Word",
        "ΟΔΟΣ",
        "İ",
        "é",
        "́",
        "😀",
        "語",
        "12",
        "²",
        "'s",
        "'",
        "'LL",
        "ﬁ",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        " ",
        "　",
        "\x1c",
        "\x00",
    ),
    *(
        ".",
        ",",
        "!?",
        "-",
        "$#",
        "ß",
        "×",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
    ),
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    random_rows = [
        (rng.randrange(10, 10**9), "".join(rng.choices(PIECES, k=n % 12)))
        for n in range(4000)
    ]
    return [*random_rows, (8, prose(0, 120_000)), (9, "ab" * 20_000), *EDGE_CASE_ROWS]


def reference_token_ids(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    ("name", "broadcast_rows"), [("word_bpe_49k.json", 50), ("byte_bpe_50k.json", 0)]
)
def test_token_counts_match_reference_tokenizer(spark, rows, name, broadcast_rows):
    docs_df = documents(spark, rows, "n_tokens", "pre_token", "uses", "text_hash")
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, reference_token_ids(name, rows))
    ]
    assert_same_rows(
        count_tokens(docs_df, tokenizer_path(name), broadcast_rows), expected
    )


@pytest.mark.parametrize(
    ("name", "block_ids"), [("byte_bpe_50k.json", 1 << 20), ("word_bpe_49k.json", 9000)]
)
def test_token_files_round_trip_in_document_order(
    spark, rows, tmp_path, name, block_ids
):
    docs_df = documents(spark, rows, "shard", "start", "ids")
    write_token_files(
        docs_df, f"{tmp_path}/ids", tokenizer_path(name), end_id=7, block_ids=block_ids
    )
    sorted_rows = sorted(rows, key=lambda row: (id_order(row[0]), row[1] or ""))
    expected, offset = [], 0
    for (doc_id, _), ids in zip(sorted_rows, reference_token_ids(name, sorted_rows)):
        expected.append((doc_id, offset, len(ids) + 1, [*ids, 7]))
        offset += len(ids) + 1
    assert_same_rows(read_token_files(spark, f"{tmp_path}/ids"), expected)

    files = sorted(tmp_path.glob("ids/frames/*.parquet"))
    stored_doc_ids = [
        n
        for file in files
        for frame in pq.read_table(file)["doc_ids"].to_pylist()
        for n in frame
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in sorted_rows]


def test_handles_empty_input(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    assert count_tokens(documents(spark, []), path).collect() == []
    write_token_files(documents(spark, []), f"{tmp_path}/ids", path, end_id=0)
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []


def test_rejects_tokenizer_that_crosses_word_boundaries(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(f"{tmp_path}/spanning.json")
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(f"{tmp_path}/spanning.json")


@pytest.mark.parametrize(("bits", "forgets"), [(6, True), (14, False)])
def test_cache_returns_correct_rows_and_recomputes_only_when_over_capacity(
    bits, forgets
):
    rng, computed_keys = random.Random(0), []

    def reverse(strings):
        computed_keys.extend(strings)
        return Ragged.from_rows([string[::-1] for string in strings], np.uint8)

    cache = MemoCache(reverse, np.uint8, bits)
    key_pool = [bytes(rng.choices(b"\x00\x01\xff", k=n % 20)) for n in range(900)]
    for _ in range(5):
        strings = rng.choices(key_pool, k=2000)
        actual = cache.rows(Ragged.from_binary(pa.array(strings)))
        assert actual.to_binary().to_pylist() == [string[::-1] for string in strings]
    assert (len(computed_keys) > len(set(computed_keys))) == forgets
