"""Path and file listing utilities for Hadoop-compatible file systems."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(jvm_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def _glob_statuses(spark: SparkSession, file_system, jvm_path) -> list:
    """List matching file statuses. Try ``globStatus`` last, as it fails on names with colons."""
    if file_system.exists(jvm_path):
        return [file_system.getFileStatus(jvm_path)]
    if file_system.isDirectory(jvm_path.getParent()):
        glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(jvm_path.getName())
        return list(file_system.listStatus(jvm_path.getParent(), glob_filter))
    return list(file_system.globStatus(jvm_path) or [])


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    matches = _glob_statuses(spark, *hadoop_path(spark, pattern))
    return sorted(status.getPath().toString() for status in matches)


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob or directly in a matching directory.

    An existing path is treated literally, not as a glob. Makes one request per directory and none
    per file. Raises ``FileNotFoundError`` if nothing matches.
    """
    file_system, jvm_path = hadoop_path(spark, pattern)
    matches = _glob_statuses(spark, file_system, jvm_path)
    if not matches:
        raise FileNotFoundError(pattern)
    return {
        status.getPath().toString(): status.getLen()
        for match in matches
        for status in (
            file_system.listStatus(match.getPath()) if match.isDirectory() else [match]
        )
        if status.isFile()
    }


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths are equal or nested. Call before overwriting any."""
    directories = sorted(
        hadoop_path(spark, path)[1].toString().rstrip("/") + "/" for path in paths
    )
    for parent, child in zip(directories, directories[1:]):
        if child.startswith(parent):
            raise ValueError(f"{child} must not be or lie inside {parent}")
