"""Tests for the range coder: round trips, compression by context order and simulated corruption."""

import numpy as np
import pytest

from linkcorpus.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)


@pytest.fixture
def rng():
    return np.random.default_rng(0)


def bits_per_id(ids):
    block = encode_block(np.array(ids))
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def test_blocks_of_varied_length_and_content_round_trip(rng):
    rows = [
        rng.zipf(1.2, length) % 200_000 for length in (1, 2, 255, 256, 257, 512, 70_001)
    ]
    for ids in [
        *rows,
        [0],
        [5] * 50_000,
        np.arange(MAX_ID + 1),
        [1] * 9000 + [0],
        [9, 8] * 2000,
    ]:
        bits_per_id(ids)


@pytest.mark.parametrize("ids", [[], [-1], [MAX_ID + 1]])
def test_rejects_empty_blocks_and_out_of_range_ids(ids):
    with pytest.raises(ValueError, match="a block holds"):
        encode_block(np.array(ids, int))


def test_order_0_learns_frequencies(rng):
    entropy = 2
    assert bits_per_id(rng.geometric(0.5, 100_000)) < 1.15 * entropy


def test_order_1_learns_bigrams(rng):
    first_ids = rng.integers(0, 64, 50_000)
    order_0_entropy = 7
    assert (
        bits_per_id(np.column_stack([first_ids, first_ids + 64]).ravel())
        < order_0_entropy - 2
    )


def test_order_2_learns_trigrams(rng):
    cycle = [1, 2]
    while len(cycle) < 1000:
        cycle.append((cycle[-1] + 14 * cycle[-2]) % 17)
    # Any ID can follow any other, so the lower-order models need four bits per ID.
    assert len(set(zip(cycle, cycle[1:]))) == 17 * 17 - 1
    assert (
        bits_per_id(
            np.concatenate([cycle[offset:] for offset in rng.integers(0, 288, 120)])
        )
        < 1
    )


def test_model_keeps_adapting_until_end_of_each_lane(rng):
    lanes = rng.integers(0, 1000, (100, 256))
    baseline_bits = bits_per_id(lanes.ravel())
    # End each lane with a 32-ID sequence unique to that lane, followed by three repeats of it.
    lanes[:, 128:] = np.tile(lanes[:, 128:160], 4)
    assert bits_per_id(lanes.ravel()) < 0.8 * baseline_bits
    lanes[:, 100:] = rng.integers(0, 32, (100, 156))
    assert bits_per_id(lanes.ravel()) < 0.87 * baseline_bits


def test_detects_bit_flips_and_truncation(rng):
    block = encode_block(rng.zipf(1.5, 60) % 99)
    # Skip the trailing bytes: only the lowest bits of the last digit carry no information.
    flipped = (
        block[:pos] + bytes([block[pos] ^ 0x10]) + block[pos + 1 :]
        for pos in range(len(block) - 4)
    )
    for corrupted in (*flipped, block[:-1], block[:-8], block[:5], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)
