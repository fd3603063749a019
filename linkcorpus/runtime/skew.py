"""Joins and rankings that handle data skew.

Wiki data is heavily skewed: one page can be the target of a third of all links. Adaptive query
execution splits a skewed join only when both sides come directly from a shuffle and nothing
downstream reuses their partitioning, which is rare here. It never splits a window partition.
"""

from collections.abc import Sequence
from functools import cached_property
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from linkcorpus.functions.sql import identifier
from linkcorpus.runtime.scratch import materialize
from linkcorpus.runtime.sizes import (
    fits_broadcast,
    estimate_input_bytes,
    is_small,
    get_shuffle_partitions,
)

_SAMPLE_BYTES = 256 << 20
_MIN_SAMPLE_FRACTION = 0.001

# Salt buckets hash to arbitrary tasks and may collide, so size them smaller than a task.
_PIECES_PER_TASK = 4

_BROADCAST_KEYS = 100_000


def _salt_expr(rows: DataFrame) -> str:
    """Build a SQL expression for a per-row salt that is deterministic across task retries.

    The partition ID distinguishes duplicate rows in different partitions. Floats are excluded
    because their sums can be nondeterministic.
    """
    hash_cols = [
        f.name for f in rows.schema if isinstance(f.dataType, IntegralType | StringType)
    ]
    row_hash = f"hash({', '.join(map(identifier, hash_cols))})" if hash_cols else "0"
    return f"bigint({row_hash}) + spark_partition_id()"


class HotKeys:
    """Detect and salt join keys that are too frequent for a single task.

    Hot keys are detected lazily, then reused for every join on the table or on DataFrames derived
    from it. They affect only partitioning, never the join result.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._rows = rows
        self._keys = list(keys)

    def join(self, facts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys, broadcasting ``other`` if it is a small stored table."""
        if fits_broadcast(other):
            return facts.join(F.broadcast(other), self._keys, how)
        return self.shuffle_join(facts, other, how)

    def shuffle_join(
        self, facts: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join two large tables on the keys: inner, left, left_semi or left_anti.

        Rows of ``facts`` with a hot key are salted across several buckets, and only that key's
        rows in ``other`` are replicated to each bucket.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would keep the copied rows")
        if self._shares is None:
            return facts.join(other, self._keys, how)
        facts = self._salted(facts, f"pmod({_salt_expr(facts)}, coalesce(_pieces, 1))")
        other = self._salted(other, "explode(sequence(0, coalesce(_pieces, 1) - 1))")
        return facts.join(other, [*self._keys, "_salt"], how).drop("_salt")

    def _salted(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        # Cast the keys first: equal values hash the same only if their types match.
        keys = [
            F.col(key).try_cast(self._rows.schema[key].dataType) for key in self._keys
        ]
        return (
            rows.withColumn("_key_hash", F.xxhash64(*keys))
            .join(F.broadcast(self._shares), "_key_hash", "left")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_key_hash", "_pieces")
        )

    @cached_property
    def _shares(self) -> DataFrame | None:
        """The number of salt buckets per hot key, or ``None`` if salting is skipped.

        A key is hot if it has more than half the rows of an average task, so there are at most
        twice as many hot keys as shuffle partitions.
        """
        if self._rows.isStreaming or is_small(self._rows):
            return None
        spark = self._rows.sparkSession
        fraction = max(
            _SAMPLE_BYTES / max(estimate_input_bytes(self._rows), 1),
            _MIN_SAMPLE_FRACTION,
        )
        num_partitions = get_shuffle_partitions(spark)
        key_counts = dict(
            self._rows.select(F.xxhash64(*self._keys).alias("key_hash"))
            .sample(min(fraction, 1.0), seed=0)
            .rollup("key_hash")
            .count()
            .orderBy(F.desc("count"))
            .take(2 * num_partitions + 1)
        )
        rows_per_task = key_counts.pop(None, 0) / num_partitions
        hot_key_loads = {
            key: n / rows_per_task
            for key, n in key_counts.items()
            if n > rows_per_task / 2
        }
        if not hot_key_loads:
            return None
        bucket_counts = [
            ceil(_PIECES_PER_TASK * load) for load in hot_key_loads.values()
        ]
        return spark.createDataFrame(
            pa.table({"_key_hash": list(hot_key_loads), "_pieces": bucket_counts})
        )


def skew_join(
    facts: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``facts``. See :class:`HotKeys`."""
    return HotKeys(facts, key).join(facts, other, how)


def lookup_join(facts: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join a materialized fact table with a lookup table that has one row per key.

    Lookup rows for a bounded number of the most frequent keys are broadcast, so only fact rows
    with infrequent keys are shuffled.
    """
    if fits_broadcast(other):
        return facts.join(F.broadcast(other), key)
    top_keys_df = (
        facts.groupBy(key).count().orderBy(F.desc("count"), key).limit(_BROADCAST_KEYS)
    )
    top_keys_df = F.broadcast(materialize(top_keys_df.select(key), "frequent-keys"))
    broadcast_joined_df = facts.join(
        F.broadcast(other.join(top_keys_df, key, "left_semi")), key
    )
    return broadcast_joined_df.union(
        facts.join(top_keys_df, key, "left_anti").join(other, key)
    )


def prefilter_by_keys(table_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys of a small batch to reduce the shuffle when joining them.

    Filtering is best effort, so the result may include rows with other keys.
    """
    if is_small(table_df) or not fits_broadcast(batch_df):
        return table_df
    return table_df.join(F.broadcast(batch_df.select(key)), key, "left_semi")


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Keep the first ``count`` rows of each group, numbered from 1 in column ``name``.

    Spark limits each group to ``count`` rows before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= count)


def add_group_row_numbers(
    rows: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    name: str,
    dtype: str = "int",
) -> DataFrame:
    """Add 1-based row numbers within each group, without sorting a whole group in one task.

    The table is range-partitioned by (group_col, order). Rows are numbered within each partition,
    then offset by the group's row count in preceding partitions. ``group_col`` must not contain
    nulls, and ``order`` must break all ties. Set ``dtype`` to bigint for groups with billions of
    rows.
    """
    if is_small(rows):
        row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
        return rows.withColumn(name, row_number.cast(dtype))

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned_df = rows.repartitionByRange(num_partitions, group_col, *order)
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one offset per partition: only its first group can start in an earlier partition.
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .count()
        .select(
            group_col, "_range", F.sum("count").over(offset_window).alias("_before")
        )
        .filter("_before IS NOT NULL")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*order)
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), [group_col, "_range"], "left")
        .withColumn(
            name, (F.coalesce("_before", F.lit(0)) + local_row_number).cast(dtype)
        )
        .select(*rows.columns, name)
    )
