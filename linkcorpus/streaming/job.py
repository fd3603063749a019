"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkcorpus.runtime.scratch import scratch_scope
from linkcorpus.schemas import DEFAULT_PREFIX
from linkcorpus.sources.keyed_table import KeyedTable

DEFAULT_BUCKETS = 8


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory. Jobs also accept any other streaming source."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint and tables in one directory.

    Batch n becomes version n + 1 of the tables. On restart, Spark replays the uncommitted batch
    with the same batch id, so each batch takes effect exactly once.

    A new job hash-partitions its tables by key into ``buckets`` partitions, and a batch reads and
    compacts only the affected ones. Choose a bucket count that keeps each partition to one or two
    small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str = DEFAULT_PREFIX,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._prefix = prefix
        self._buckets = buckets

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        """The versioned tables that the job maintains."""
        return ()

    def obsolete_folders(self) -> list[str]:
        """List directories no longer needed to read the result or replay the last batch."""
        oldest_version = (
            min((table.version or 0 for table in self.tables), default=0) - 1
        )
        return [
            folder
            for table in self.tables
            for folder in table.obsolete_folders(oldest_version)
        ]

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Merge one micro-batch into the stored result. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def follow(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint."""
        return self._start(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        return (
            stream.writeStream.foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self._spark):
            self.apply(batch, batch_id + 1)

    def _table(
        self, name: str, schema: str, *keys: str, part_by: str | None = None
    ) -> KeyedTable:
        path = f"{self._folder}/{name}"
        return KeyedTable(
            self._spark, path, schema, keys, buckets=self._buckets, part_by=part_by
        )
