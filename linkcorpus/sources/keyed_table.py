"""A versioned Parquet table that supports upserts and deletes, for incremental jobs."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkcorpus.runtime.files import hadoop_path, list_matching_paths
from linkcorpus.runtime.skew import top_n_per_group

REMOVED = "_removed"
"""Optional boolean tombstone column in a change set; true deletes the row with that key."""

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class _Folder(NamedTuple):
    version: int
    kind: str
    part: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned, partitioned directories::

        snapshot-0/part=0/ part=1/   all rows in these partitions as of version 0
        changes-1/part=1/            the rows upserted or deleted by version 1

    Rows are hash-partitioned into ``buckets`` by the first key column, unless ``part_by`` gives an
    integer expression over the keys. The bucket count is fixed when the table is created.

    An update writes only the changed rows, then compacts each partition that has accumulated
    ``compact_after`` change sets into a new snapshot. A directory becomes visible once its write
    commits and is immutable afterwards, so readers see only complete versions and an interrupted
    job can safely be rerun. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 32
    buckets: int = 1
    part_by: str | None = None
    only_parts: Sequence[int] | None = None

    @property
    def version(self) -> int | None:
        """The latest version, or ``None`` if nothing has been committed yet."""
        return max((version for version, _ in self._finished()), default=None)

    def near(self, df: DataFrame) -> "KeyedTable":
        """Return a view pruned to the partitions that the rows of ``df`` belong to."""
        partitions = df.selectExpr(self._part()).distinct().collect()
        return replace(self, only_parts=[part for (part,) in partitions])

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already exists."""
        if self.version is None:
            self._write(df, _SNAPSHOT, 0)

    def update(self, changes: DataFrame, version: int | None = None) -> int:
        """Apply ``changes``, at most one row per key, as ``version`` (by default the next one).

        An existing version is not rewritten, so replaying a batch is idempotent.
        """
        latest = self.version or 0
        version = latest + 1 if version is None else version
        if version > latest:
            self._write(changes, _CHANGES, version)
            if version >= self.compact_after:
                change_set_counts = Counter(
                    f.part for f in self._current(version) if f.kind == _CHANGES
                )
                if to_compact := [
                    part
                    for part, count in change_set_counts.items()
                    if count >= self.compact_after
                ]:
                    self._write(
                        replace(self, only_parts=to_compact).read(version),
                        _SNAPSHOT,
                        version,
                    )
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, by default the latest."""
        folders = self._current(version)
        snapshots, change_sets = (
            [f for f in folders if f.kind == k] for k in (_SNAPSHOT, _CHANGES)
        )
        base = self._load(snapshots).drop(REMOVED, "_version")
        if not change_sets:
            return base
        latest = changes = self._load(change_sets)
        if len({folder.version for folder in change_sets}) > 1:
            latest = top_n_per_group(
                changes, self.keys, [F.desc("_version")], 1, "_age"
            )
        upserts = latest.filter(~F.col(REMOVED)).select(*base.columns)
        if not snapshots:
            return upserts
        return upserts.unionByName(
            base.join(changes.select(*self.keys), list(self.keys), "left_anti")
        )

    def written(self, version: int | None = None) -> DataFrame:
        """Scan the rows as of ``version`` without the cost of merging changes.

        May include superseded rows. Equivalent to :meth:`read` for insert-only tables.
        """
        df = self._load(self._current(version))
        return df.filter(f"{REMOVED} IS NOT TRUE").drop(REMOVED, "_version")

    def changes(self, version: int) -> DataFrame:
        """Return the change set for ``version``, including its ``_removed`` column."""
        return self._load(self._folders(f"{_CHANGES}-{version}")).drop("_version")

    def obsolete_folders(self, oldest_version: int) -> list[str]:
        """List directories that can be deleted without affecting ``oldest_version`` or later."""
        older = {
            folder for folder in self._folders() if folder.version < oldest_version
        }
        return sorted(map(self._path_of, older - set(self._current(oldest_version))))

    def _part(self) -> str:
        if self.part_by is not None:
            return self.part_by
        markers = list_matching_paths(self.spark, f"{self.path}/buckets=*")
        buckets = int(markers[0].rpartition("=")[2]) if markers else self.buckets
        if buckets == 1:
            return "0"
        return f"pmod(xxhash64(string({self.keys[0]})), {buckets})"

    def _finished(self) -> set[tuple[int, str]]:
        markers = list_matching_paths(
            self.spark, f"{self.path}/{{{_SNAPSHOT},{_CHANGES}}}-*/_SUCCESS"
        )
        names = (path.split("/")[-2].split("-") for path in markers)
        return {(int(version), kind) for kind, version in names}

    def _folders(
        self, version_glob: str = f"{{{_SNAPSHOT},{_CHANGES}}}-*"
    ) -> list[_Folder]:
        part_glob = (
            "*"
            if self.only_parts is None
            else f"{{{','.join(map(str, self.only_parts))}}}"
        )
        committed, folders = self._finished(), []
        for path in list_matching_paths(
            self.spark, f"{self.path}/{version_glob}/part={part_glob}"
        ):
            *_, name, part = path.split("/")
            kind, version = name.split("-")
            folders.append(_Folder(int(version), kind, int(part.removeprefix("part="))))
        return [folder for folder in folders if folder[:2] in committed]

    def _current(self, version: int | None) -> list[_Folder]:
        """List each partition's latest snapshot and subsequent change sets as of ``version``."""
        folders = sorted(
            f for f in self._folders() if version is None or f.version <= version
        )
        snapshots = {
            folder.part: folder for folder in folders if folder.kind == _SNAPSHOT
        }
        return [
            folder for folder in folders if folder >= snapshots.get(folder.part, folder)
        ]

    def _path_of(self, folder: _Folder) -> str:
        return f"{self.path}/{folder.kind}-{folder.version}/part={folder.part}"

    def _load(self, folders: Iterable[_Folder]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, {REMOVED} boolean, _version bigint"
        )
        return reader.parquet(*map(self._path_of, folders))

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        part_expr = self._part()
        if not list_matching_paths(self.spark, f"{self.path}/buckets=*"):
            file_system, marker = hadoop_path(
                self.spark, f"{self.path}/buckets={self.buckets}"
            )
            file_system.mkdirs(marker)
        removed = REMOVED if REMOVED in df.columns else "false"
        metadata_exprs = [
            f"{removed} AS {REMOVED}",
            f"{version}L AS _version",
            f"{part_expr} AS part",
        ]
        df = df.selectExpr(*StructType.fromDDL(self.schema).names, *metadata_exprs)
        writer = (
            df if part_expr == "0" else df.hint("rebalance", "part")
        ).write.partitionBy("part")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{kind}-{version}", mode="overwrite")
