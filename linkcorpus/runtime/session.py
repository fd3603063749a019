"""Create a Spark session and temporarily override its configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
"""Arrow batch limit for jobs that send long texts to Python workers. Each batch is copied several
times outside the JVM heap, and full texts fill Spark's default 64 MB batches."""


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Settings not specified here come from ``spark-submit``."""
    builder = SparkSession.builder.appName("linkcorpus").config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=conf or {}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark SQL settings inside the ``with`` block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
