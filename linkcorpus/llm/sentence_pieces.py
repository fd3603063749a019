"""Encode texts into their N best SentencePiece segmentations, and decode ids into text.

A text's lattice splits into independent fragments wherever no piece can span two adjacent
characters, mostly at word boundaries. The best path is therefore the concatenation of each
fragment's best path, computed once per distinct fragment. The other N - 1 paths can differ from it
only in the N - 1 fragments with the smallest margin between their best and second-best scores.
Those fragments are searched with A*, and their paths are combined.

A unigram model scores pieces by log probability. A BPE model only ranks them, so each piece gets
the Zipf probability of its rank, with a penalty wherever the model's merge order would not produce
it. For both model types, the best path matches SentencePiece's own encoding. With BPE, alternatives
are ordered by fewest penalised pieces, and then by probability.
"""

from functools import lru_cache, partial
from itertools import batched, compress
from math import log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linkcorpus.llm.arrays import Ragged, concat_ranges
from linkcorpus.llm.fragments import Fragments
from linkcorpus.llm.lattice import Arc, Lattice
from linkcorpus.llm.memo import MemoCache
from linkcorpus.llm.merges import merged_starts
from linkcorpus.llm.rows import unique_column_name
from linkcorpus.llm.tasks import kept_in_worker, with_computed_columns
from linkcorpus.llm.word_lattices import NO_OTHER_PATH, WordLattices

_SPACE_MARK = "▁"
_SCORE_SCALE = 1_000_000
"""Fixed-point scale: scores are natural logarithms stored as integer millionths."""

STRAY_PENALTY = 10_000 * _SCORE_SCALE
"""Penalty for a BPE piece that violates merge order; exceeds any gain over the pieces it spans."""

_UNKNOWN_PENALTY = 10 * _SCORE_SCALE
_WORD_BATCH_SIZE = 2048

_CHANGE_TYPE = pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE_TYPE))])
)
_ENCODED_SCHEMA = """ids array<int>, score double, alternatives array<struct<
    score: double, changes: array<struct<start: int, stop: int, ids: array<int>>>>>"""


def _is_unigram(model: SentencePieceProcessor) -> bool:
    try:
        model.nbest_encode("a", nbest_size=1)
    except RuntimeError:  # Only unigram models support n-best encoding.
        return False
    return True


def _get_log_probabilities(
    model: SentencePieceProcessor, ids: list[int]
) -> list[float]:
    if _is_unigram(model):
        return model.get_score(ids)
    harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
    return [-log(rank * harmonic) for rank in range(1, len(ids) + 1)]


def get_scored_pieces(model: SentencePieceProcessor) -> dict[str, tuple[int, int]]:
    """Map each non-reserved piece to its id and integer score, replacing U+2581 with a space."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in reserved_checks)
    ]
    return {
        model.id_to_piece(id_).replace(_SPACE_MARK, " "): (
            id_,
            round(score * _SCORE_SCALE),
        )
        for id_, score in zip(ids, _get_log_probabilities(model, ids))
    }


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])


class _Encoder:
    def __init__(self, model_file: str) -> None:
        self._model = SentencePieceProcessor(model_file=model_file)
        pieces = get_scored_pieces(self._model)
        self._unknown_score = (
            min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY
        )
        if _is_unigram(self._model):
            ranks, merge_fn, penalty = None, None, 0
        else:
            ranks = {
                piece: -self._model.get_score(id_) for piece, (id_, _) in pieces.items()
            }
            merge_fn = partial(merged_starts, ranks)
            penalty = STRAY_PENALTY
        self._lattice = Lattice(pieces, self._unknown, merge_fn, penalty)
        self._words = WordLattices(pieces, ranks, penalty)
        self._best_paths = MemoCache(self._search_best, np.int64)
        self._n_best = lru_cache(maxsize=1 << 14)(self._lattice.n_best)

        # Text can be split at a character boundary if no piece contains the byte pair spanning it.
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
        }
        self._cuts[tuple(zip(*byte_pairs))] = False

    def _unknown(self, char: str) -> Arc:
        ids = self._model.piece_to_id([f"<0x{byte:02X}>" for byte in char.encode()])
        return (
            1,
            self._unknown_score,
            tuple(ids if self._model.is_byte(ids[0]) else ids[:1]),
        )

    def _search_best(self, fragments: list[bytes]) -> Ragged:
        """Return each fragment's best path as its score, margin over the second best, and ids."""
        texts = [fragment.decode() for fragment in fragments]
        is_word = np.fromiter(map(self._words.takes, texts), bool)
        paths = map(self._lattice.best, compress(texts, ~is_word))
        other_rows = [
            [score, min(margin, NO_OTHER_PATH), *ids] for score, margin, ids in paths
        ]
        word_batches = map(
            self._words.best, batched(compress(texts, is_word), _WORD_BATCH_SIZE)
        )
        rows = Ragged.concatenate(
            [Ragged.from_rows(other_rows, np.int64), *word_batches]
        )
        order = (
            np.where(is_word, len(other_rows) + np.cumsum(is_word), np.cumsum(~is_word))
            - 1
        )
        lengths = rows.lengths[order]
        return Ragged.from_lengths(
            rows.values[concat_ranges(rows.offsets[order], lengths)], lengths
        )

    def _fragments(self, texts: pa.Array) -> Fragments:
        normalized = [
            self._model.normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        rows = Ragged.from_binary(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(rows.values), bool)
        is_boundary[1:] = self._cuts.take(
            rows.values[:-1].astype(np.uint16) << 8 | rows.values[1:]
        )
        return Fragments(rows, is_boundary)

    def _detours(
        self, strings: Ragged, best_paths: Ragged, margins: np.ndarray, k: int
    ) -> list[tuple[int, list]]:
        """Return the top ``k`` alternatives to a text's best path as (score loss, changes)."""
        candidates = _smallest_k_indices(margins, k)
        beam = [(0, [])]
        for index in candidates[margins[candidates] < NO_OTHER_PATH].tolist():
            text, best_ids = (
                strings[index].tobytes().decode(),
                best_paths[index].tolist(),
            )
            paths = (self._n_best if len(text) < 100 else self._lattice.n_best)(
                text, k + 1
            )
            span = best_paths.offsets[index : index + 2].tolist()
            edits = [
                (paths[0][0] - score, (*span, ids))
                for score, ids in paths
                if ids != best_ids
            ]
            beam += [
                (loss + extra_loss, [*changes, change])
                for loss, changes in beam
                for extra_loss, change in edits
            ]
            beam = sorted(beam, key=itemgetter(0))[: k + 1]
        return beam[1:]

    def encode(self, texts: pa.Array, n_best: int) -> dict:
        fragments = self._fragments(texts)
        rows = self._best_paths.rows(fragments.strings)
        row_starts = rows.offsets[:-1]
        scores = Ragged(rows.values[row_starts], fragments.offsets).sums()
        margins = rows.values[row_starts + 1]
        ids = np.delete(
            rows.values, np.concatenate([row_starts, row_starts + 1])
        ).astype(np.int32)
        best_paths = Ragged.from_lengths(ids, rows.lengths - 2)

        alternatives = []
        bounds = fragments.offsets.tolist()
        for score, start, stop in zip(scores.tolist(), bounds, bounds[1:]):
            strings = fragments.strings.part(start, stop)
            paths = self._detours(
                strings, best_paths.part(start, stop), margins[start:stop], n_best - 1
            )
            alternatives.append(
                [((score - loss) / _SCORE_SCALE, changes) for loss, changes in paths]
            )
        return {
            "ids": best_paths.joined(fragments.offsets).to_lists(),
            "score": scores / _SCORE_SCALE,
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
        }


class _Decoder:
    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        self._size = len(model)
        self._unknown = model.unk_id()
        piece_bytes = [self._spelling(model, id_) for id_ in range(len(model))]
        # Strip the dummy prefix (the space that encoding prepends) from a text's first piece.
        prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
        space_mask = (
            piece.startswith(_SPACE_MARK)
            for piece in model.id_to_piece(list(range(len(model))))
        )
        first_piece_bytes = [
            text.removeprefix(prefix) if has_space else text
            for text, has_space in zip(piece_bytes, space_mask)
        ]
        self._spellings = pa.array(piece_bytes + first_piece_bytes, pa.binary())
        self._silent = np.array([not text for text in piece_bytes])

    @staticmethod
    def _spelling(model: SentencePieceProcessor, id_: int) -> bytes:
        if model.is_byte(id_):
            return bytes.fromhex(model.id_to_piece(id_)[3:5])
        if model.is_control(id_) or model.is_unknown(id_):
            return model.decode([id_]).encode()
        return model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode()

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        rows = Ragged.from_lengths(
            ids, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        rows = rows.keep(~self._silent[ids])
        rows.values[rows.offsets[:-1][rows.lengths > 0]] += self._size
        texts = Ragged.from_binary(self._spellings.take(rows.values)).joined(
            rows.offsets
        )
        return pc.if_else(id_lists.is_valid(), texts.to_binary(), None)


_get_decoder = lru_cache(maxsize=1)(_Decoder)


def _encode_batch(model_file: str, n_best: int, verify: bool, texts: pa.Array) -> dict:
    encoded = kept_in_worker(_Encoder, model_file).encode(texts, n_best)
    if verify:
        decoded = _get_decoder(model_file).decode(encoded["ids"])
        encoded["round_trip"] = pc.equal(
            decoded, texts.cast(pa.binary()).fill_null(b"")
        )
    return encoded


def _decode_batch(model_file: str, ids: pa.ListArray) -> dict:
    return {"decoded": _get_decoder(model_file).decode(ids)}


def encode_pieces(
    docs: DataFrame, model_file: str, n_best: int = 4, verify: bool = False
) -> DataFrame:
    """Add the top ``n_best`` segmentations of each full text, after the model's normalisation.

    ``ids`` and ``score`` hold the best segmentation. ``alternatives`` holds the rest, best first,
    each as a ``score`` and the ``changes`` that replace ``ids[start:stop]``; see
    :func:`explode_segmentations`. Ties are broken deterministically. An out-of-vocabulary character
    falls back to its bytes, or to one unknown id if the model has no byte pieces. With ``verify``,
    the best ids are decoded in the same pass, and ``round_trip`` is true if they match the text.

    A null or empty text has no ids, score 0 and no alternatives. Rows are encoded independently,
    with no shuffle. Output columns replace existing columns of the same name; others pass through.
    Executors must be able to open ``model_file``.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    schema = f"{_ENCODED_SCHEMA}, round_trip boolean" if verify else _ENCODED_SCHEMA
    return with_computed_columns(
        docs, ["text"], partial(_encode_batch, model_file, n_best, verify), schema
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode :func:`encode_pieces` output into rows of 1-based ``rank``, ``score`` and ``ids``."""
    path_col = unique_column_name(encoded, "path")
    apply_change_sql = """concat(
        slice(kept, 1, change.start), change.ids, slice(kept, change.stop + 1, size(kept)))"""
    alternatives_sql = f"""transform(alternatives, (other, number) -> (
        number + 2 AS rank, other.score AS score,
        aggregate(reverse(other.changes), ids, (kept, change) -> {apply_change_sql}) AS ids))"""
    paths = encoded.withColumn(
        path_col,
        F.expr(f"explode(concat(array((1 AS rank, score, ids)), {alternatives_sql}))"),
    )
    return (
        paths.drop("rank", "score", "ids", "alternatives")
        .select("*", f"{path_col}.*")
        .drop(path_col)
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A null list decodes to null. Control ids are skipped, null and out-of-range ids become the
    unknown token, and invalid UTF-8 becomes U+FFFD. As in SentencePiece, U+2581 becomes a space.
    """
    decoded = with_computed_columns(
        encoded, ["ids"], partial(_decode_batch, model_file), "decoded binary"
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
