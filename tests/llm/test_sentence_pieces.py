"""Tests for n-best segmentation against exhaustive path enumeration and SentencePiece."""

import random
from functools import partial
from itertools import accumulate
from math import inf
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from linkcorpus.llm.fragments import tokenizer_path
from linkcorpus.llm.lattice import Lattice
from linkcorpus.llm.merges import merged_starts
from linkcorpus.llm.sentence_pieces import (
    STRAY_PENALTY,
    decode_pieces,
    encode_pieces,
    get_scored_pieces,
    explode_segmentations,
)
from linkcorpus.llm.word_lattices import NO_OTHER_PATH, WordLattices
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support.comparing import assert_same_rows
from tests.support.sessions import physical_plan
from tests.support.slow_wiki import group_by_key


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def all_paths(text, pieces):
    if not text:
        yield 0, []
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            id_, score = pieces[text[:end]]
            yield from (
                (score + rest, [id_, *ids])
                for rest, ids in all_paths(text[end:], pieces)
            )


def count_mismatched_pieces(processor, text, ids):
    """Count the pieces that are not at the same offset in the SentencePiece encoding."""

    def with_end_offsets(path):
        return set(zip(accumulate(map(len, processor.id_to_piece(path))), path))

    return len(with_end_offsets(ids) - with_end_offsets(processor.encode(text)))


def collect_ranked_paths(spark, texts, model_file, n_best):
    paths_df = explode_segmentations(
        encode_pieces(documents(spark, enumerate(texts)), model_file, n_best)
    )
    return group_by_key(
        (row.text, row) for row in sorted(paths_df.collect(), key=lambda row: row.rank)
    )


def test_lattice_search_finds_best_paths_with_tied_scores():
    rng = random.Random(0)
    for _ in range(300):
        vocab = {
            "a",
            "b",
            *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(25)),
        }
        pieces = {
            piece: (n, -rng.randint(1, 5)) for n, piece in enumerate(sorted(vocab))
        }
        lattice = Lattice(pieces, lambda _: (1, -9, (99,)))
        text = "".join(rng.choices("abc", k=11))
        paths = sorted(all_paths(text, pieces | {"c": (99, -9)}), reverse=True)

        actual = lattice.n_best(text, 6)
        assert [score for score, _ in actual] == [score for score, _ in paths[:6]]
        assert all(path in paths and actual.count(path) == 1 for path in actual)
        score, margin, ids = lattice.best(text)
        assert (score, ids) in paths and score == paths[0][0]
        assert margin == (score - paths[1][0] if paths[1:] else inf)


@pytest.mark.parametrize("penalty", [0, 100])
def test_batched_search_matches_per_word_search(penalty):
    rng = random.Random(0)
    for _ in range(50):
        multi_char_pieces = (
            "".join(rng.choices("ab\0", k=rng.randint(2, 4))) for _ in range(25)
        )
        vocab = sorted({*"ab\0", *multi_char_pieces})
        pieces = {piece: (n, -rng.randint(1, 5)) for n, piece in enumerate(vocab)}
        ranks = {piece: rng.randrange(6) for piece in pieces} if penalty else None
        lattice = Lattice(
            pieces, None, ranks and partial(merged_starts, ranks), penalty
        )
        words = ["".join(rng.choices("ab\0", k=rng.randint(1, 48))) for _ in range(40)]
        batch_results = WordLattices(pieces, ranks, penalty).best(words)
        for row, (score, margin, ids) in enumerate(map(lattice.best, words)):
            assert batch_results[row].tolist() == [
                score,
                min(margin, NO_OTHER_PATH),
                *ids,
            ]


def test_n_best_paths_across_words_match_exhaustive_search(spark, model_file, library):
    texts = ["a cat sat", "no  no no", "über 12.", "I"]
    pieces = get_scored_pieces(library)
    for text, rows in collect_ranked_paths(spark, texts, model_file, 12).items():
        paths = [
            (score - STRAY_PENALTY * count_mismatched_pieces(library, text, ids), ids)
            for score, ids in all_paths(f" {text}", pieces)
        ]
        paths.sort(reverse=True)
        actual = [(round(row.score * 1e6), row.ids) for row in rows]
        assert [score for score, _ in actual] == [score for score, _ in paths[:12]]
        assert all(path in paths and actual.count(path) == 1 for path in actual)


def test_bpe_top_segmentation_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(0)
    pieces = sorted(get_scored_pieces(library))
    texts = [
        prose(0, 20_000),
        *(char * length for char in "a =-\n𓀀" for length in (*range(1, 40), 5001)),
        *("".join(rng.choices(pieces, k=30)) for _ in range(1000)),
        *("".join(rng.choices("aelnrst  ", k=60)) for _ in range(1000)),
    ]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    actual = encode_pieces(docs_df, model_file).toArrow().to_pylist()
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    for row in actual:
        assert row["ids"] == library.encode(row["text"] or "")
        assert all(
            alternative["score"] < row["score"] for alternative in row["alternatives"]
        )


def test_unigram_n_best_matches_sentencepiece(spark, model_file, tmp_path):
    # Append a trainer setting so SentencePiece loads the same pieces and scores as a unigram model.
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(model_file).read_bytes() + b"\x12\x02\x18\x01")
    processor = SentencePieceProcessor(model_file=str(unigram_path))
    texts = ["the quick brown fox", "segmentation lattices", "one"]
    for text, rows in collect_ranked_paths(spark, texts, str(unigram_path), 3).items():
        assert [row.ids for row in rows] == processor.nbest_encode(text, nbest_size=3)


def test_every_segmentation_round_trips(spark, model_file, library):
    rows = [
        (20, prose(0, 100_000)),
        (21, "a" * 30_000),
        (22, " " * 999),
        (23, "𓀀<s>\r\n"),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = encode_pieces(
        documents(spark, rows, "ids", "rank", "path", "decoded"), model_file, 3
    )
    decoded_df = decode_pieces(explode_segmentations(encoded_df), model_file)
    assert "Exchange" not in physical_plan(decoded_df)
    actual = decoded_df.toArrow().to_pylist()
    assert all(
        row["decoded"] == library.decode(row["ids"]) == (row["text"] or "")
        for row in actual
    )
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in actual if row["rank"] == 1], rows
    )
    assert len({tuple(row["ids"]) for row in actual if row["doc_id"] == 20}) == 3
    assert {row["path"] for row in actual} == {"path"}


def test_decoding_special_and_invalid_ids_matches_sentencepiece(
    spark, model_file, library
):
    id_sequences = [
        [1, 272, 272, 2],
        [0, 272],
        [35, 272],
        [3 + 0xFF, 272],
        [28705, 28705],
        [],
    ]
    expected = [(ids, library.decode(ids)) for ids in id_sequences]
    expected += [(None, None), ([None, -1, 32_000], library.decode([0, 0, 0]))]
    ids_df = spark.createDataFrame(
        [row[:1] for row in expected], "ids array<int>"
    ).coalesce(1)
    assert_same_rows(decode_pieces(ids_df, model_file), expected)


def test_handles_empty_input(spark, model_file):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_file), model_file
        ).collect()
        == []
    )
