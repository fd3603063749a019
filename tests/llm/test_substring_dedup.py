"""Tests for substring deduplication and its count-min sketch prefilter against exact counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkcorpus.llm.count_min import BLOCK_BYTES, DocumentBlocks, CountMin
from linkcorpus.llm.relay import Relay
from linkcorpus.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_ROWS, documents, id_order, prose, split_words
from tests.support.comparing import assert_same_rows
from tests.support.sessions import physical_plan


def expected_removals(rows, width):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate_ngrams(words):
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id:
                removed_positions.update(range(start, start + width))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions), sorted(
            removed_positions
        )


@pytest.mark.parametrize(
    ("width", "fan_out"), [(1, 512), (4, 512), (13, 512), (4, 3), (13, 4)]
)
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark, width, fan_out):
    rng = random.Random(width)
    passages = [prose(n, length) for n, length in enumerate([3, 12, 13, 14, 60])]
    rows = [
        (
            rng.randrange(10**6),
            "".join(rng.choice([*passages, prose(n, 20)]) for _ in range(n % 5)),
        )
        for n in range(300)
    ]
    rows += [(500 + n, passages[-1]) for n in range(200)] + EDGE_CASE_ROWS
    docs_df = documents(spark, rows, "block", "n_words", "removed")
    deduped_df = remove_repeated_passages(docs_df, width, 9000, fan_out)
    actual = [
        (
            doc_id,
            split_words(text),
            n_words,
            n_removed,
            [n for span in spans for n in range(*span)],
        )
        for doc_id, text, n_words, n_removed, spans in deduped_df.collect()
    ]
    assert_same_rows(actual, expected_removals(rows, width))


def test_preserves_remaining_whitespace_and_shuffles_text_once(spark):
    long_text = " ".join(map(str, range(300_000)))
    rows = [
        (1, long_text),
        (2, f" a\n\nb {long_text}\tc  d\n"),
        (3, "x\ny " + long_text[-99:]),
        (4, None),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduped_df.collect(),
        [(1, long_text), (2, " a\n\nb c  d\n"), (3, "x\ny 5 "), (4, None)],
    )
    assert physical_plan(deduped_df).count("ReusedExchange") == 2


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    assert_same_rows(
        remove_repeated_passages(documents(spark, [(1, None)])), [(1, None, 0, 0, [])]
    )


@pytest.mark.parametrize(
    ("width_bits", "fan_out", "least_exact"), [(6, 512, 0), (16, 512, 0.98), (47, 3, 1)]
)
def test_merged_sketches_never_underestimate(spark, width_bits, fan_out, least_exact):
    rng = random.Random(0)
    keys = [int(rng.paretovariate(0.2)) % 10**9 for _ in range(5000)]
    blocks = DocumentBlocks(
        documents(spark, enumerate(map(str, keys))), 20_000, fan_out
    )
    sketch = CountMin(width_bits, ceiling=300)

    def count_keys(docs):
        return np.unique(docs["text"].cast(pa.uint64()), return_counts=True)

    def estimate_counts(docs, counters):
        block_keys, _ = count_keys(docs)
        return pa.table(
            {
                "key": block_keys.astype(int),
                "count": sketch.estimates(block_keys, counters).astype(int),
            }
        )

    estimates = blocks.apply_with(
        sketch.count(blocks, count_keys), estimate_counts, "key long, count long"
    ).collect()
    true_counts = {key: min(count, 300) for key, count in Counter(keys).items()}
    assert len(set(estimates)) == len(true_counts)
    assert all(count >= true_counts[key] for key, count in estimates)
    assert (
        np.mean([count == true_counts[key] for key, count in estimates]) >= least_exact
    )


def test_message_count_scales_near_linearly_with_block_count(spark):
    def count_keys(docs):
        return np.arange(2000, dtype=np.uint64), np.ones(2000, np.uint8)

    def count_messages(block_count):
        docs_df = documents(spark, [(n, "x" * 68) for n in range(20 * block_count)])
        blocks = DocumentBlocks(docs_df, block_bytes=2000, fan_out=8)
        assert (blocks.count, blocks.relay.levels) == (block_count, 3)
        return CountMin(width_bits=20, ceiling=2).count(blocks, count_keys).count()

    assert (count_messages(108), count_messages(216)) == (108 * 5, 216 * 6)


def test_relay_for_100_tb_uses_three_levels_and_tasks_under_128_mib():
    relay = Relay.between(10**14 // BLOCK_BYTES, least_tasks=200)
    assert relay.levels == 3 and relay.fan <= 512 and 10**14 / relay.tasks < 128 << 20
