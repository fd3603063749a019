"""Exact text deduplication by deterministic block naming, unaffected by hash collisions.

Texts are split into fixed-size blocks, which are sorted globally and given their dense rank as a
``name``. Adjacent ranks are then paired and the pairs ranked, level by level, until each document
has a single rank. Two texts are equal if and only if they end at the same level with the same rank.

The text is shuffled only once, in the first sort. Each later level has at most half the rows.
"""

import json
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkcorpus.llm.rows import (
    COLLECT_SALTS_EXPR,
    document_key,
    join_salted,
    keep_documents,
    add_salt,
    unique_column_name,
)
from linkcorpus.llm.tasks import map_batches
from linkcorpus.runtime.scratch import materialize

_DOCUMENT_COLUMNS = ["key", "doc_id", "n_chars", "n_blocks"]
_RANKED_SCHEMA = (
    "key string, doc_id bigint, n_chars int, n_blocks int, place int, n_rows bigint, "
    "range int, rank bigint, first_value binary, last_value binary, is_mixed boolean"
)
_BOUNDARY_FIELDS = {
    "first_value": pa.binary(),
    "last_value": pa.binary(),
    "is_mixed": pa.bool_(),
}


def remove_whitespace(text: Column) -> Column:
    """Return the text as UTF-8 bytes with ASCII whitespace removed, treating null as empty."""
    for char in " \t\n\v\f\r":
        text = F.replace(text, F.lit(char))
    return F.coalesce(text, F.lit("")).cast("binary")


def _short_order(value: Column) -> Column:
    """Build a sort key that is cheap to sample by reducing long values to a prefix and a hash."""
    prefix_and_hash = F.concat(
        F.substring(value, 1, 24), F.hex(F.xxhash64(value)).cast("binary")
    )
    return F.when(F.length(value) <= 40, value).otherwise(prefix_and_hash)


def _rank_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank a sorted range partition from 1, then append a row with its boundary values.

    ``is_mixed`` is set if distinct values collide on the partition's first or last sort key.
    """
    first_row, last_row, last_rank, colliding_keys = None, {}, 0, set()
    for batch in batches:
        is_new_value, is_new_key = (
            np.append(
                batch[c][0].as_py() != last_row.get(c),
                pc.not_equal(batch[c][1:], batch[c][:-1]),
            )
            for c in ("value", "order")
        )
        colliding_keys.update(
            batch["order"].filter(is_new_value & ~is_new_key).to_pylist()
        )
        ranks = last_rank + np.cumsum(is_new_value, dtype=np.int64)
        first_row, last_row, last_rank = (
            first_row or batch[:1].to_pylist()[0],
            batch[-1:].to_pylist()[0],
            ranks[-1],
        )
        ranked_batch = batch.drop_columns(["value", "order"]).append_column(
            "rank", pa.array(ranks)
        )
        for name, dtype in _BOUNDARY_FIELDS.items():
            ranked_batch = ranked_batch.append_column(name, pa.nulls(len(batch), dtype))
        yield ranked_batch
    if last_rank:
        boundary_values = (
            first_row["value"],
            last_row["value"],
            bool(colliding_keys & {first_row["order"], last_row["order"]}),
        )
        boundary_row = ranked_batch[-1:].to_pylist()[0] | dict(
            zip(_BOUNDARY_FIELDS, boundary_values)
        )
        yield pa.RecordBatch.from_pylist([boundary_row], ranked_batch.schema)


def _rank_values(pieces: DataFrame, whole_keys: bool = False) -> DataFrame:
    """Replace ``value`` with ``name``, its global dense rank.

    The partitioning key includes the document, so a skewed value is spread over several partitions.
    If a partition starts with the previous partition's last value, that value keeps the same rank.

    Range partitioning uses a shortened sort key. If distinct values collide on a key at a partition
    boundary, equal values may not be adjacent, so the sort is retried on the full values.
    """

    def sort_key(value: Column) -> Column:
        return value if whole_keys else _short_order(value)

    sorted_df = (
        pieces.withColumn("order", sort_key(F.col("value")))
        .repartitionByRange("order", "key", "place")
        .sortWithinPartitions("order", "value")
        .withColumn("range", F.spark_partition_id())
    )
    ranked_df = materialize(
        map_batches(sorted_df, _rank_range, _RANKED_SCHEMA), "block-names"
    )

    window = Window.orderBy("range")
    prev_value = F.lag("last_value").over(window)
    first_value = F.col("first_value")
    boundaries_df = ranked_df.filter("last_value IS NOT NULL").withColumns(
        {
            "new_names": F.col("rank") - prev_value.eqNullSafe(first_value).cast("int"),
            "clash": F.col("is_mixed")
            | (sort_key(prev_value) == sort_key(first_value))
            & (prev_value != first_value),
        }
    )
    rank_offset = F.sum("new_names").over(window) - F.col("rank")
    partition_stats = boundaries_df.select("range", rank_offset, "clash").collect()
    if any(row.clash for row in partition_stats):
        return _rank_values(pieces, whole_keys=True)

    partition_offsets = dict(row[:2] for row in partition_stats)
    offsets_json = json.dumps(
        [
            partition_offsets.get(i, 0)
            for i in range(max(partition_offsets, default=0) + 1)
        ]
    )
    global_rank = F.from_json(F.lit(offsets_json), "array<bigint>")[
        F.col("range")
    ] + F.col("rank")
    global_ranks_df = ranked_df.filter("last_value IS NULL").withColumn(
        "name", global_rank
    )
    return global_ranks_df.select(*pieces.drop("value").columns, "name")


def _rank_adjacent_pairs(names: DataFrame) -> DataFrame:
    """Pair adjacent ranks and rank the pairs. An unpaired trailing rank is ranked on its own."""
    left_expr, right_expr = (
        f"max(name) FILTER (WHERE place % 2 = {parity})" for parity in (0, 1)
    )
    pairs_df = names.groupBy(
        *_DOCUMENT_COLUMNS, F.shiftright("place", 1).alias("pair")
    ).agg(
        F.expr("sum(n_rows) FILTER (WHERE place % 2 = 0) AS n_rows"),
        F.expr(f"binary(concat_ws(',', {left_expr}, {right_expr})) AS value"),
    )
    return _rank_values(pairs_df.withColumnRenamed("pair", "place"))


def assign_text_identities(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Assign each distinct ``key`` (id and text) an ``identity`` that uniquely identifies its text.

    Also returns ``doc_id``, ``n_chars`` and ``n_rows``, the row count for that key. Comparison
    ignores ASCII whitespace and treats null as empty. Identities depend only on the set of texts,
    not on row order or partitioning.
    """
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    block_expr = f"substring(bytes, place * {block_bytes} + 1, {block_bytes})"
    blocks_df = (
        docs.select(
            document_key().alias("key"),
            F.col("doc_id").cast("bigint"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            remove_whitespace(F.col("text")).alias("bytes"),
        )
        .withColumn(
            "n_blocks", F.expr(f"int(greatest(ceil(length(bytes) / {block_bytes}), 1))")
        )
        .selectExpr("*", "explode_outer(sequence(0, n_blocks - 1)) AS place")
        .selectExpr(
            *_DOCUMENT_COLUMNS, "place", "1L AS n_rows", f"{block_expr} AS value"
        )
    )
    ranks_df = _rank_values(blocks_df)
    max_level = ((ranks_df.agg(F.max("n_blocks")).first()[0] or 1) - 1).bit_length()

    identity_dfs = []
    for level in range(max_level + 1):
        is_fully_reduced = F.col("n_blocks") <= 1 << level
        identity_dfs.append(
            ranks_df.filter(is_fully_reduced).withColumn(
                "identity", F.col("name") * 32 + level
            )
        )
        if level < max_level:
            ranks_df = _rank_adjacent_pairs(ranks_df.filter(~is_fully_reduced))
    return (
        reduce(DataFrame.unionByName, identity_dfs)
        .groupBy("key", "doc_id", "n_chars", "identity")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _groups(identities_df: DataFrame) -> DataFrame:
    """Return the document to keep and the row count for each identity."""
    priority_expr = "struct(-n_chars, doc_id IS NULL, doc_id, key)"
    grouped = add_salt(identities_df, "key").groupBy("identity")
    return grouped.agg(
        F.expr(f"min({priority_expr}).doc_id AS keep_id"),
        F.expr(f"min({priority_expr}).key AS keep_key"),
        F.expr("sum(n_rows) AS group_size"),
        F.expr(COLLECT_SALTS_EXPR),
    )


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Add ``identity``, ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are duplicates if they match after removing ASCII whitespace; null counts as empty. Each
    group keeps the longest original text, with ties broken by smallest id, nulls last. Rows with
    the same id and text are treated as one document: all count towards ``group_size`` and get the
    same result. Existing columns named like the output columns are replaced; all others pass through.
    """
    identities_df = assign_text_identities(docs, block_bytes)
    key_col = unique_column_name(docs, "document_key")
    flags_df = join_salted(
        add_salt(identities_df, "key"), _groups(identities_df), "identity"
    ).selectExpr(
        f"key AS {key_col}",
        "identity",
        "keep_id",
        "group_size",
        "key = keep_key AS kept",
    )
    return (
        docs.drop(*flags_df.columns)
        .withColumn(key_col, document_key())
        .join(flags_df, key_col)
        .drop(key_col)
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Deduplicate to one row per :func:`mark_exact_duplicates` group, preserving all columns."""
    return keep_documents(
        docs, _groups(assign_text_identities(docs, block_bytes)).select("keep_key")
    )
