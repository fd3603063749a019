"""Count the tokens in each document without producing token ids.

A tokenizer splits text into pre-tokens, roughly words, and encodes each independently. The piece
count of each distinct pre-token is therefore computed once for the whole corpus, joined to the
per-document pre-token frequencies, and summed.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from linkcorpus.llm.fragments import MemoCache, load_tokenizer, split_word_fragments
from linkcorpus.llm.tasks import (
    iter_chunks,
    kept_in_worker,
    map_batches,
    with_computed_columns,
)
from linkcorpus.runtime.scratch import materialize
from linkcorpus.runtime.skew import skew_join

_END_MARKER = b"\xff"
"""Terminator for cached pre-tokens; this byte never occurs in UTF-8."""

_MAX_COMMON_LENGTH = 64


class _PreTokenizer:
    """Runs a tokenizer's normalizer and pre-tokenizer. Each special token is one pre-token."""

    def __init__(self, path: str) -> None:
        tokenizer = load_tokenizer(path)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        self._special = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._memo = MemoCache(self._split_all, np.uint8)

    def _split(self, fragment: str) -> Iterator[str]:
        for part in self._at_special.split(fragment):
            if part in self._special:
                yield part
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                yield from (
                    pre_token
                    for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
                )

    def _split_all(self, fragments: list[bytes]) -> Ragged:
        delimited = [
            b"".join(p.encode() + _END_MARKER for p in self._split(f.decode()))
            for f in fragments
        ]
        return Ragged.from_binary(pa.array(delimited, pa.binary()))

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, Ragged]:
        """Dictionary-encode texts, returning the distinct pre-tokens and each text's indices."""
        delimited = split_word_fragments(texts).looked_up(self._memo)
        bounds = np.append(0, np.flatnonzero(delimited.values == _END_MARKER[0]) + 1)
        encoded = Ragged(delimited.values, bounds).to_binary().dictionary_encode()
        indices = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(bounds, delimited.offsets)
        )
        return pc.binary_slice(encoded.dictionary, 0, -1).cast(pa.string()), indices

    def count_pieces(self, pre_token: str) -> int:
        return 1 if pre_token in self._special else len(self._model.tokenize(pre_token))


_get_pre_tokenizer = partial(kept_in_worker, _PreTokenizer)


def _count_batch_pre_tokens(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, size=4 << 20):
        pre_tokens, indices = _get_pre_tokenizer(path).split(batch["text"])
        yield pa.record_batch(
            {"pre_token": pre_tokens, "uses": np.bincount(indices.values)}
        )


def _count_document_pre_tokens(path: str, column: pa.Array) -> dict:
    pre_tokens, indices = _get_pre_tokenizer(path).split(column)
    pairs, counts = np.unique(indices.owners << 32 | indices.values, return_counts=True)
    entries = to_struct_array(
        pre_token=pre_tokens.take(pairs & 0xFFFFFFFF), uses=counts
    )
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(indices)))
    return {"frequencies": to_list_array(entries, offsets)}


def _count_pieces(path: str, pre_tokens: pa.Array) -> dict:
    counts = map(_get_pre_tokenizer(path).count_pieces, pre_tokens.to_pylist())
    return {"n_pieces": np.fromiter(counts, np.int64)}


def build_pre_token_vocabulary(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and ``n_pieces``."""
    count_pre_tokens = partial(_count_batch_pre_tokens, tokenizer_file)
    frequencies = map_batches(
        docs.select("text"), count_pre_tokens, "pre_token string, uses bigint"
    )
    totals = frequencies.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return with_computed_columns(
        totals, ["pre_token"], partial(_count_pieces, tokenizer_file), "n_pieces bigint"
    )


def _select_most_common(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short pre-tokens, using a small histogram."""
    short_pre_tokens = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_COMMON_LENGTH
    )
    bucket_col = F.floor(4 * F.log2("uses"))
    cutoff = -1
    for bucket, count in sorted(
        short_pre_tokens.groupBy(bucket_col).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            cutoff = bucket
            break
    return short_pre_tokens.filter(bucket_col > cutoff)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_rows: int = 300_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching ``tokenizers``.

    No special tokens are added, and a special token in the text counts as one. Up to
    ``broadcast_rows`` of the most frequent pre-tokens use a broadcast join, which resolves nearly
    all occurrences map-side. The rest use a shuffle join, with salting for long but frequent keys.

    Null and empty texts have no tokens. Rows with null or duplicate ids each get the count of their
    own text. Other columns are ignored. Executors must be able to open ``tokenizer_file``.
    """
    vocabulary = materialize(
        build_pre_token_vocabulary(docs, tokenizer_file), "pre-tokens"
    )
    common = _select_most_common(vocabulary, broadcast_rows).drop("uses")

    doc_keys = ["doc_id", "text_hash", "n_bytes"]
    texts = docs.selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "text",
    )
    frequencies = with_computed_columns(
        texts,
        ["text"],
        partial(_count_document_pre_tokens, tokenizer_file),
        "frequencies array<struct<pre_token: string, uses: bigint>>",
    )
    # Each document yields one row for all its common pre-tokens and one row per rare pre-token.
    partial_sums = materialize(
        frequencies.selectExpr(
            *doc_keys, "posexplode_outer(frequencies) AS (place, entry)"
        )
        .select(*doc_keys, "place", "entry.*")
        .join(F.broadcast(common), "pre_token", "left")
        .groupBy(
            *doc_keys, F.expr("if(n_pieces IS NULL, pre_token, NULL) AS pre_token")
        )
        .agg(
            F.expr("count_if(nvl(place, 0) = 0) AS n_rows"),
            F.expr("sum(uses) AS uses"),
            F.expr("nvl(sum(uses * n_pieces), 0) AS n_tokens"),
        ),
        "token-sums",
    )
    matched = partial_sums.filter("pre_token IS NULL").select(
        *doc_keys, "n_rows", "n_tokens"
    )
    unmatched = partial_sums.filter("pre_token IS NOT NULL")
    rare = skew_join(unmatched, vocabulary.drop("uses"), "pre_token")
    return (
        matched.union(rare.selectExpr(*doc_keys, "n_rows", "uses * n_pieces"))
        .groupBy(*doc_keys)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_tokens) DIV sum(n_rows) AS n_tokens"),
        )
        .selectExpr("*", "explode(sequence(1, n_rows))")
        .select("doc_id", "n_bytes", "n_tokens")
    )
