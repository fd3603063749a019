"""Readers for the input tables of the built-in queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.runtime.session import SMALL_ARROW_BATCHES

IS_HELD_OUT = "nvl(crc32(string(doc_id)) % 5 = 0, false)"
"""Predicate for the 20% holdout set, which is scored as usual but excluded from training labels."""


def prefer_small_batches(spark: SparkSession) -> None:
    """Configure small Arrow batches for the rest of the session, unless a size is already set.

    The built-in jobs set this session-wide because their results are evaluated lazily, after they
    return. The operators themselves never change the configuration.
    """
    for key, value in SMALL_ARROW_BATCHES.items():
        spark.conf.set(key, spark.conf.get(key, value))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    prefer_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document labels, excluding the holdout set."""
    return table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
