"""Intermediate tables on the cluster's shared storage.

Reused results and the state of iterative jobs are written as Parquet under
``spark.checkpoint.dir``. This truncates the lineage, tolerates executor loss, enables column
pruning for each reader, and gives the planner actual sizes instead of estimates.

Each application writes to its own new subdirectory, and nothing outside that subdirectory is
ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkcorpus.runtime.files import hadoop_path
from linkcorpus.runtime.session import settings
from linkcorpus.runtime.sizes import is_small

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create the application's scratch directory, which is deleted on exit."""
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _run_folders:
        file_system, jvm_path = hadoop_path(
            spark, f"{scratch_root}/linkcorpus-{uuid.uuid4().hex}"
        )
        file_system.mkdirs(jvm_path)
        file_system.deleteOnExit(jvm_path)
        _run_folders[key] = jvm_path.toString()
    return _run_folders[key]


def app_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the application ends."""
    return f"{_get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the enclosing :func:`scratch_scope` or application ends."""
    return f"{_scope.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class _ScratchFolder:
    """A unique scratch directory that can be deleted before its scope ends."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.path = scratch_path(spark, label)

    def remove(self) -> None:
        file_system, jvm_path = hadoop_path(self._spark, self.path)
        file_system.delete(jvm_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit."""
    scratch_dir = _ScratchFolder(spark, "scope")
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting ``path``, and read the result back.

    Spark cleans up the shuffle files immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    with settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.parquet(path, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation."""
    return write_and_read(rows, scratch_path(rows.sparkSession, label))


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` for reuse, unless its inputs are small enough to recompute cheaply."""
    return rows if is_small(rows) else materialize(rows, label)


class ScratchTable:
    """A scratch table that retains only the latest state of an iterative job."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._folder: _ScratchFolder | None = None
        self.metrics: dict[str, Any] = {}

    def save(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Write ``rows``, which may depend on the previous version, then delete that version.

        ``metrics`` are aggregates computed in the same pass and exposed in :attr:`metrics`.
        """
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        scratch_dir = _ScratchFolder(rows.sparkSession, self._label)
        materialized_df = write_and_read(rows, scratch_dir.path)
        self.drop()
        self._folder = scratch_dir
        self.metrics = observation.get if metrics else {}
        return materialized_df

    def drop(self) -> None:
        """Delete the files that the last :meth:`save` wrote."""
        if self._folder is not None:
            self._folder.remove()
            self._folder = None

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop()
