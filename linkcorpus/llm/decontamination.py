"""Find and remove passages of benchmark items in training documents.

Normalised items are indexed in generalised suffix automata. Streaming a document's words through
the automata gives the length of the longest item match ending at each word. A match counts as a
leak if it reaches the minimum length or covers a large enough fraction of an item.

Automata that fit in a task together are applied in a single scan. The rest need additional scans,
which materialize only their hits. Document text is never materialized.
"""

import pickle
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import Ragged, span_coverage_mask
from linkcorpus.llm.item_index import batch_by_size, index_items, tokenize_normalized
from linkcorpus.llm.rows import document_key, unique_column_name
from linkcorpus.llm.tasks import with_computed_columns
from linkcorpus.llm.words import SPANS_SCHEMA
from linkcorpus.runtime.scratch import ScratchTable, materialize
from linkcorpus.runtime.skew import skew_join

_LEAKS_SCHEMA = (
    f"n_words bigint, n_hit bigint, hits {SPANS_SCHEMA}, item_ids array<string>, "
    "longest_leak bigint, clean_text string"
)


def _scan_for_leaks(
    indexes: Broadcast, texts: pa.Array, earlier: pa.ListArray | None = None
) -> dict:
    """Find leaks in a batch of texts and merge them with the results of ``earlier`` scans."""
    words = tokenize_normalized(texts)
    starts, stops = [], []
    item_ids = [set() for _ in range(len(texts))]
    longest_leaks = [0] * len(texts)
    for row_idx, prior_results in enumerate(
        [] if earlier is None else earlier.to_pylist()
    ):
        for result in prior_results or ():
            starts += [
                words.offsets[row_idx] + span["start"] for span in result["hits"]
            ]
            stops += [words.offsets[row_idx] + span["stop"] for span in result["hits"]]
            item_ids[row_idx].update(result["item_ids"])
            longest_leaks[row_idx] = max(longest_leaks[row_idx], result["longest_leak"])
    for index in indexes.value:
        windows_by_row = defaultdict(set)
        for window, start, stop, length in index.leaks(words):
            row_idx = words.owners[start]
            starts.append(start)
            stops.append(stop)
            windows_by_row[row_idx].add(window)
            longest_leaks[row_idx] = max(longest_leaks[row_idx], length)
        for row_idx, matched_windows in windows_by_row.items():
            item_ids[row_idx].update(index.item_ids(matched_windows))

    hit_mask = span_coverage_mask(
        np.array(starts, np.int64), np.array(stops, np.int64), len(words)
    )
    n_hit = Ragged(hit_mask, words.offsets).sums()
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "hits": words.spans(hit_mask),
        "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        "longest_leak": np.array(longest_leaks, np.int64),
        "clean_text": pc.if_else(n_hit > 0, words.without(hit_mask), None),
    }


def _scan_and_store_hits(docs: DataFrame, indexes: Broadcast) -> DataFrame:
    """Scan the documents, materialize the hits by document key, and destroy the broadcast."""
    contaminated_df = with_computed_columns(
        docs, ["text"], partial(_scan_for_leaks, indexes), _LEAKS_SCHEMA
    ).filter("n_hit > 0")
    result_struct = F.struct("hits", "item_ids", "longest_leak").alias("found")
    hits_df = materialize(
        contaminated_df.select(document_key().alias("key"), result_struct), "hits"
    )
    indexes.destroy()
    return hits_df


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    item_coverage: float = 1.0,
    part_bytes: int = 1 << 20,
    scan_bytes: int = 128 << 20,
) -> DataFrame:
    """Flag and remove the word spans in each text that match a passage of a ``benchmark`` item.

    Words are runs of ASCII letters, digits and characters of any other script, compared with A-Z
    lowercased. A match needs at least ``min_words`` words, or the fraction ``item_coverage`` of its
    item if that is fewer. Adds ``n_words``, ``n_hit``, ``hits`` (word spans), ``item_ids`` (distinct
    sorted strings), ``longest_leak`` (in words) and ``clean_text`` (the text without the spans).

    Each automaton indexes up to ``part_bytes`` of items, or a single window, and takes about ten
    times that size. Longer items are split into overlapping windows; the only effect is that
    ``longest_leak`` is truncated at the window boundary. Each scan broadcasts up to ``scan_bytes``
    of automata. A single scan needs no shuffle; with several, the hits are joined back once.

    Null or empty texts and items have no words, and a null text gives a null ``clean_text``. Items
    with a null id still match but are omitted from ``item_ids``. Rows are processed independently.
    Existing columns named like the output columns are replaced; all others pass through.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError("need min_words >= 1 and 0 < item_coverage <= 1")

    def broadcast_indexes(pickled_indexes: list[bytes]) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(
            [*map(pickle.loads, pickled_indexes)]
        )

    with ScratchTable("automata") as table:
        indexes_df = table.save(
            index_items(benchmark, min_words, item_coverage, part_bytes)
        )
        index_batches = batch_by_size(
            (row.part for row in indexes_df.toLocalIterator()), len, scan_bytes
        )
        final_scan = partial(
            _scan_for_leaks, broadcast_indexes(next(index_batches, []))
        )
        hit_dfs = [
            _scan_and_store_hits(docs, broadcast_indexes(batch))
            for batch in index_batches
        ]

    key_col = unique_column_name(docs, "document_key")
    prior_hits_col = unique_column_name(docs, "earlier")
    if hit_dfs:
        prior_hits_df = (
            reduce(DataFrame.union, hit_dfs).groupBy("key").agg(F.collect_set("found"))
        )
        prior_hits_df = materialize(prior_hits_df.toDF(key_col, prior_hits_col), "hits")
        docs = skew_join(
            docs.withColumn(key_col, document_key()), prior_hits_df, key_col, "left"
        )
    leaks_df = with_computed_columns(
        docs,
        ["text", prior_hits_col] if hit_dfs else ["text"],
        final_scan,
        _LEAKS_SCHEMA,
    )
    return leaks_df.drop(key_col, prior_hits_col).withColumn(
        "clean_text", F.coalesce("clean_text", "text")
    )
