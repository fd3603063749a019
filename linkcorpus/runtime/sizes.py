"""Size estimates and checks that do not trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession

_MIN_FILE_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 32 << 10


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source table of ``rows``; very large if any is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(rows: DataFrame) -> bool:
    """Return whether every source table of ``rows`` is within the broadcast threshold.

    This means the sources are cheap to rescan, but does not bound the size of ``rows`` itself.
    """
    return estimate_input_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` only projects or filters one table within the broadcast threshold.

    The output size of an explode, aggregation or join is unknown until adaptive query execution
    measures it.
    """
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.child()
    return node.children().isEmpty() and is_small(rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for this session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that uses all cores and averages at most ``max_per_task`` per task."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // max_per_task))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition, round-robin or by ``keys``, if too few input splits leave most cores idle.

    Intended for inputs to expensive per-row transformations. Large tables are returned unchanged.
    """
    input_bytes = estimate_input_bytes(rows)
    num_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_TASK_BYTES,
    )
    num_splits = input_bytes // _MIN_FILE_SPLIT_BYTES + 1
    return rows.repartition(num_tasks, *keys) if num_tasks >= 2 * num_splits else rows
