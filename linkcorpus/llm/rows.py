"""Join helpers for matching documents after a shuffle, even with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkcorpus.runtime.sizes import get_shuffle_partitions
from linkcorpus.runtime.skew import top_n_per_group


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a non-null string join key shared by rows with the same ``doc_id`` and ``text``.

    The hash only needs to distinguish texts that have the same id.
    """
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def keep_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep one row of ``docs_df`` per :func:`document_key` in the single-column ``keys_df``.

    Deduplication is deterministic: the same row is kept on every run.
    """
    key_col = unique_column_name(docs_df, "document_key")
    rank_col = unique_column_name(docs_df, "place")
    tiebreaker = F.to_json(F.struct(docs_df.colRegex("`(?!text$).*`")))
    deduped_df = top_n_per_group(
        docs_df.withColumn(key_col, document_key()),
        [key_col],
        [tiebreaker],
        1,
        rank_col,
    )
    return deduped_df.join(keys_df.toDF(key_col), key_col, "left_semi").drop(
        key_col, rank_col
    )


COLLECT_SALTS_EXPR = "collect_set(salt) AS salts"
"""Aggregate that collects each group's salts from :func:`add_salt`, for :func:`join_salted`."""


def add_salt(df: DataFrame, column: str) -> DataFrame:
    """Add a ``salt`` hashed from ``column``, with one possible value per shuffle partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.withColumn("salt", F.pmod(F.hash(column), F.lit(num_partitions)))


def join_salted(salted_df: DataFrame, totals_df: DataFrame, join_key: str) -> DataFrame:
    """Join group totals to salted rows without shuffling a whole group into one partition."""
    exploded_df = totals_df.withColumn("salt", F.explode("salts")).drop("salts")
    # Force a sort-merge join: the planner cannot size exploded rows and might broadcast either side.
    return salted_df.join(exploded_df.hint("merge"), [join_key, "salt"])
