"""Rank documents for many queries at once using BM25 with exact integer arithmetic.

Documents are indexed in blocks within their partitions, so no text is shuffled. Query terms are
joined to the index, and each task searches one block for one query batch using presence masks.
Each term has one row per block, so even the most frequent term does not become a hot key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import Ragged, to_list_array, lengths_to_offsets
from linkcorpus.llm.presence_masks import BlockSearch
from linkcorpus.llm.tasks import CHUNK_SIZE, iter_chunks, map_batches, ship_package
from linkcorpus.llm.words import Words, byte_class
from linkcorpus.runtime.scratch import (
    ScratchTable,
    materialize,
    scratch_path,
    write_and_read,
)
from linkcorpus.runtime.skew import top_n_per_group, prefilter_by_keys, skew_join

BLOCK_BYTES = 32 << 20

_WORD_BYTE_TABLE = byte_class(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_BLOCK_DOCS = 20_000
_VOCABULARY_BYTES = 1 << 20

# A block has one row per term, plus a header row (the empty term) whose counts are the document
# lengths. `places` (block-local document indices) and `counts` share one unsigned integer dtype.
_POSTINGS_SCHEMA = (
    "block bigint, term string, n_docs bigint, n_uses bigint, places binary, counts binary, "
    "doc_ids array<bigint>"
)


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 parameters, with ``k1 = saturation / 10`` and ``b = length_percent / 100``.

    Let N be the number of documents with terms, L their total length, n the document length, df
    the document frequency and tf the term frequency. Each distinct query term contributes to the
    score as follows, where ``div`` is floor division::

        w = floor(1000 ln((2 N + 2) / (2 df + 1)))
        m = 100 - length_percent + (length_percent n N) div L
        score += w ((10^9 tf) div (1000 tf + saturation m))
    """

    saturation: int = 20
    length_percent: int = 50

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError("need saturation >= 0 and 0 <= length_percent <= 100")

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, num_tokens: int
    ) -> np.ndarray:
        """Return ``saturation * m`` for each length, using Python integers to avoid overflow."""
        relative_lengths = (
            self.length_percent * num_docs * doc_lengths.astype(object)
        ) // num_tokens
        return self.saturation * (
            100 - self.length_percent + relative_lengths.astype(np.int64)
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words(texts, _WORD_BYTE_TABLE, lower=True)


class _PostingsBlock:
    """A buffer of postings for the documents a task has read since it last flushed a block."""

    def __init__(self, vocabulary: pa.Array | None) -> None:
        self._vocabulary = vocabulary
        self._documents: list[pa.RecordBatch] = []
        self._postings: list[pa.RecordBatch] = []
        self.n_docs = self.n_bytes = 0

    def add(self, docs: pa.RecordBatch) -> None:
        words = _tokenize(docs["text"])
        has_terms = words.counts > 0
        doc_indices = self.n_docs + np.cumsum(has_terms) - 1
        occurrences = words.codes.astype(np.int64) << 32 | doc_indices[words.owners]
        if self._vocabulary is not None:
            occurrences = occurrences[
                np.asarray(pc.is_in(words.distinct, self._vocabulary))[words.codes]
            ]
        pairs, counts = np.unique(occurrences, return_counts=True)
        postings = [words.distinct.take(pairs >> 32), pairs & 0xFFFFFFFF, counts]
        self._postings.append(pa.record_batch(postings, ["term", "place", "count"]))
        documents = pa.record_batch({"doc_id": docs["doc_id"], "length": words.counts})
        self._documents.append(documents.filter(has_terms))
        self.n_docs += np.count_nonzero(has_terms)
        self.n_bytes += len(words.bytes.values)

    def rows(self, block_id: int) -> pa.RecordBatch:
        documents = pa.concat_batches(self._documents)
        postings = pa.concat_batches(self._postings)
        terms = postings["term"].dictionary_encode()
        doc_lengths = documents["length"].to_numpy()
        order = np.argsort(terms.indices.to_numpy(), kind="stable")
        doc_freqs = np.append(self.n_docs, np.bincount(terms.indices.to_numpy()))
        dtype = np.min_scalar_type(max(self.n_docs, doc_lengths.max()))
        doc_indices, counts = (
            Ragged(
                np.append(header, postings[name].take(order)).astype(dtype),
                lengths_to_offsets(doc_freqs),
            )
            for header, name in (
                (np.arange(self.n_docs), "place"),
                (doc_lengths, "count"),
            )
        )
        doc_id_offsets = np.append(0, np.full(len(doc_freqs), self.n_docs))
        return pa.record_batch(
            {
                "block": np.full(len(doc_freqs), block_id),
                "term": pa.concat_arrays(
                    [pa.array([""]), terms.dictionary.view(pa.string())]
                ),
                "n_docs": doc_freqs,
                "n_uses": np.add.reduceat(
                    counts.values, counts.offsets[:-1], dtype=np.int64
                ),
                "places": doc_indices.to_binary(),
                "counts": counts.to_binary(),
                "doc_ids": to_list_array(documents["doc_id"], doc_id_offsets),
            }
        )


def _build_index_blocks(
    vocabulary: pa.Array | None, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 32
    block = _PostingsBlock(vocabulary)
    for docs in iter_chunks(batches, size=min(block_bytes, CHUNK_SIZE)):
        block.add(docs)
        if block.n_docs >= _BLOCK_DOCS or block.n_docs and block.n_bytes >= block_bytes:
            yield block.rows(block_id)
            block_id = block_id + 1
            block = _PostingsBlock(vocabulary)
    if block.n_docs:
        yield block.rows(block_id)


def _extract_query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items in iter_chunks(batches):
        words = _tokenize(items["text"])
        pairs = np.unique(words.owners << 32 | words.codes)
        terms = words.distinct.take(pairs & 0xFFFFFFFF).view(pa.string())
        yield pa.record_batch(
            {"item_id": items["item_id"].take(pairs >> 32), "term": terms}
        )


class Queries:
    """The distinct ``terms`` per ``item_id``, extracted from a ``text`` column and materialized.

    Rows with the same id, including null, form a single query with the union of their terms.
    """

    def __init__(self, items_df: DataFrame) -> None:
        schema = items_df.selectExpr("item_id", "text AS term").schema.toNullable()
        table = ScratchTable("query-terms")
        self.terms = table.save(
            map_batches(
                items_df.select("item_id", "text"), _extract_query_terms, schema
            ).distinct(),
            n_terms=F.count("*"),
            n_bytes=F.expr("nvl(sum(octet_length(term)), 0)"),
        )
        self.n_terms: int = table.metrics["n_terms"]
        self._n_bytes: int = table.metrics["n_bytes"]

    def vocabulary(self) -> pa.Array | None:
        """Return the distinct query terms, or None if they are too large to send to every task."""
        if self._n_bytes > _VOCABULARY_BYTES:
            return None
        return self.terms.select("term").toArrow()["term"].unique().cast(pa.binary())


def _search_block(
    scoring: BM25Scoring, corpus_stats: tuple[int, int], count: int, postings: pa.Table
) -> pa.Table:
    """Return a block's top ``count`` documents for each query that shares a term with it."""
    is_header = pc.equal(postings["term"], "")
    header = postings.filter(is_header)
    postings = postings.filter(pc.invert(is_header))
    doc_ids = header["doc_ids"][0].values
    dtype = np.dtype(f"<u{len(header['counts'][0].as_py()) // len(doc_ids)}")
    damping = scoring.damping(
        Ragged.from_binary(header["counts"], dtype).values, *corpus_stats
    )
    doc_indices = Ragged.from_binary(postings["places"], dtype)
    tf = Ragged.from_binary(postings["counts"], dtype).values.astype(np.int64)
    idf = np.repeat(postings["weight"].to_numpy(), doc_indices.lengths)
    impacts = idf * (10**9 * tf // (1000 * tf + damping[doc_indices.values]))
    searcher = BlockSearch(doc_indices, impacts, pc.rank(doc_ids).to_numpy())

    items_by_term = postings["askers"].combine_chunks()
    item_ids = items_by_term.flatten().field("item_id").dictionary_encode("encode")
    item_codes = item_ids.indices.to_numpy()
    term_indices = items_by_term.value_parent_indices().to_numpy()[
        np.argsort(item_codes, kind="stable")
    ]
    terms_by_item = Ragged(
        term_indices.astype(np.int64), lengths_to_offsets(np.bincount(item_codes))
    )
    hits = [np.empty((3, 0), np.int64)]
    for item_idx in range(len(terms_by_item)):
        top_docs, scores = searcher.best(terms_by_item[item_idx], count)
        hits.append(np.stack([np.full(len(top_docs), item_idx), top_docs, scores]))
    item_idx, top_docs, scores = np.hstack(hits)
    return pa.table(
        {
            "item_id": item_ids.dictionary.take(item_idx),
            "doc_id": doc_ids.take(top_docs),
            "score": scores,
        }
    )


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index of a corpus, backed by the stored ``postings``.

    Terms are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """

    postings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load an index saved by :meth:`build`."""
        return cls(spark.read.parquet(path))

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        path: str,
        only_for: Queries | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> "SearchIndex":
        """Index every row and save the index to ``path``, overwriting any existing index.

        If ``only_for`` is given, terms that do not appear in those queries may be omitted.
        """
        vocabulary = None if only_for is None else only_for.vocabulary()
        input_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
        postings_df = map_batches(
            input_df,
            partial(_build_index_blocks, vocabulary, block_bytes),
            _POSTINGS_SCHEMA,
        )
        return cls(write_and_read(postings_df, path))

    def search(
        self,
        queries: Queries,
        count: int = 50,
        scoring: BM25Scoring = BM25Scoring(),
        batch_terms: int = 50_000,
    ) -> DataFrame:
        """Run queries in batches of about ``batch_terms`` terms. See :func:`rank_documents`."""
        if count < 1:
            raise ValueError("count must be at least 1")
        spark = self.postings.sparkSession
        ship_package(spark)
        num_blocks, *corpus_stats = (
            self.postings.filter("term = ''")
            .selectExpr("count(*)", "nvl(sum(n_docs), 0)", "nvl(sum(n_uses), 0)")
            .first()
        )
        idf_expr = f"floor(1000 * ln({2 * corpus_stats[0] + 2}D / (2 * sum(n_docs) + 1))) AS weight"
        weights_df = (
            prefilter_by_keys(self.postings, queries.terms, "term")
            .groupBy("term")
            .agg(F.expr(idf_expr))
        )

        num_batches = max(ceil(queries.n_terms / batch_terms), 1)
        headers_df = spark.range(num_batches, numPartitions=1).selectExpr(
            "'' AS term", "id AS batch"
        )
        query_terms_df = materialize(
            queries.terms.groupBy(
                "term", F.expr(f"pmod(xxhash64(item_id), {num_batches}) AS batch")
            )
            .agg(F.expr("collect_list(struct(item_id)) AS askers"))
            .join(weights_df, "term")
            .unionByName(headers_df, allowMissingColumns=True),
            "wanted-terms",
        )
        hit_schema = queries.terms.selectExpr(
            "item_id", "0L AS doc_id", "0L AS score"
        ).schema.toNullable()
        hits_df = (
            skew_join(self.postings, query_terms_df, "term")
            .repartition(max(num_blocks, num_batches), "batch", "block")
            .groupBy("batch", "block")
            .applyInArrow(
                lambda group: _search_block(scoring, tuple(corpus_stats), count, group),
                hit_schema,
            )
        )
        order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
        return top_n_per_group(hits_df, ["item_id"], order_by, count, "rank").select(
            "item_id", "rank", "doc_id", "score"
        )


def rank_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    count: int = 50,
    scoring: BM25Scoring = BM25Scoring(),
) -> DataFrame:
    """Return each item's top ``count`` documents scoring above 0: ``item_id, rank, doc_id, score``.

    Ranks start at 1, with ties broken by ascending ``doc_id``, nulls last. Documents with null or
    empty text are excluded from corpus statistics, and such items return no results. Rows of
    ``docs_df`` are not deduplicated; rows of ``items_df`` with the same id form one query. Other
    columns are ignored. To search a corpus more than once, build a :class:`SearchIndex`.
    """
    queries = Queries(items_df)
    index = SearchIndex.build(
        docs_df, scratch_path(docs_df.sparkSession, "postings"), only_for=queries
    )
    return index.search(queries, count, scoring)
