"""List dump files and read them as delimited records, regardless of file name.

The driver only lists directories. All file contents are read on executors.
"""

import hashlib
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from linkcorpus.functions.sql import literal
from linkcorpus.runtime.files import get_file_sizes

# Pickle this module by value so executors can inspect files without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Suffixes that Spark uses to select a codec, and file names that its readers skip or fail on.
_CODEC_SUFFIX = re.compile(r"\.(?:bz2|gz|gzip|zst|zstd|lz4|snappy|deflate)\Z", re.I)
_UNSUPPORTED_FILE_NAME = re.compile(r"\A[_.]|\._COPYING_\Z|:")

# Magic bytes keyed by codec suffix, and end markers for uncompressed dumps and bzip2 streams.
_SIGNATURES = {
    ".bz2": rb"BZh[1-9]",
    ".gz": rb"\x1f\x8b",
    ".zst": rb"\x28\xb5\x2f\xfd",
    "": rb"(?:\xef\xbb\xbf)?\s*<",
}
_VALID_END_TAGS = (b"</mediawiki>", b"</page>")
_BZIP2_END, _BZIP2_END_BITS = 0x177245385090, 48

# Hadoop's default local file system cannot build a checksum path for a file name with a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_PROBE_BYTES = 4096
_INSPECTION_SCHEMA = pa.schema(
    {"path": pa.string(), "codec": pa.string(), "seems_cut_off": pa.bool_()}
)
_SPLIT_EXPR = (
    "(_metadata.file_path AS file, _metadata.file_block_start AS start) AS split"
)


class DumpFile(NamedTuple):
    """A dump file and its ``codec`` suffix, which is empty if the file is uncompressed."""

    path: str
    codec: str
    seems_cut_off: bool = False


def file_name(file: str) -> str:
    """Return the base name of a path."""
    return file.rpartition("/")[2]


def _infer_codec_from_name(file: str) -> str:
    return "".join(_CODEC_SUFFIX.findall(file)).lower()


def list_dump_files(spark: SparkSession, path: str | Sequence[str]) -> dict[str, int]:
    """Map each non-empty file in the given files, directories or globs to its size.

    A Hadoop checksum file ``.NAME.crc`` is excluded if its data file ``NAME`` is also listed.
    """
    sizes: dict[str, int] = {}
    for pattern in [path] if isinstance(path, str) else path:
        sizes |= get_file_sizes(spark, pattern)
    checksum_paths = {
        f"{file.rpartition('/')[0]}/.{file_name(file)}.crc" for file in sizes
    }
    return {
        file: size
        for file, size in sizes.items()
        if size and file not in checksum_paths
    }


def _has_bzip2_end_marker(tail: bytes) -> bool:
    """Check for the bzip2 end-of-stream marker.

    The marker is not byte-aligned and is followed by a 32-bit checksum and up to 7 padding bits.
    """
    bits = int.from_bytes(tail.rstrip(b"\0 \t\r\n"))
    return any(
        (bits >> shift) % 2**_BZIP2_END_BITS == _BZIP2_END for shift in range(40)
    )


def _inspect_file(path: str, size: int) -> DumpFile:
    codec = _infer_codec_from_name(path)
    try:
        file_system, location = fs.FileSystem.from_uri(quote(path, safe=":/@"))
        with file_system.open_input_file(location) as stream:
            length = min(size, _PROBE_BYTES)
            head = stream.read_at(length, 0)
            tail = stream.read_at(length, size - length)
    except (OSError, pa.ArrowException):
        return DumpFile(path, codec, seems_cut_off=not codec)
    codec = next(
        (suffix for suffix, magic in _SIGNATURES.items() if re.match(magic, head)),
        codec,
    )
    if codec:
        return DumpFile(
            path, codec, codec == ".bz2" and not _has_bzip2_end_marker(tail)
        )
    return DumpFile(path, codec, not tail.rstrip().endswith(_VALID_END_TAGS))


def _inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [_inspect_file(**row)._asdict() for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(results, _INSPECTION_SCHEMA)


def inspect_files(spark: SparkSession, sizes: dict[str, int]) -> list[DumpFile]:
    """Detect compression and truncation by reading each file's head and tail on executors.

    Content takes precedence over the file name, since download tools add numeric suffixes to
    copies and may decompress them. Truncation is detectable only for uncompressed and bzip2 files.
    If Arrow cannot open a file, the codec is inferred from its name, and an uncompressed file is
    treated as truncated.
    """
    if not sizes:
        return []
    files = spark.createDataFrame(
        pa.table({"path": [*sizes], "size": [*sizes.values()]})
    )
    results = files.mapInArrow(_inspect_batches, from_arrow_schema(_INSPECTION_SCHEMA))
    return sorted(DumpFile(*row) for row in results.collect())


def _read_directly(reader: DataFrameReader, files: Sequence[DumpFile]) -> DataFrame:
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]
    name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    return reader.text(escaped_paths).selectExpr(name_expr, _SPLIT_EXPR, "*")


def _read_via_viewfs(reader: DataFrameReader, files: Sequence[DumpFile]) -> DataFrame:
    """Read files through numbered Hadoop ViewFs aliases, without copying them."""
    mount_table = "dump" + hashlib.sha256(repr(files).encode()).hexdigest()[:24]
    aliases = [f"{index}{file.codec}" for index, file in enumerate(files)]
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": quote(
            file.path, safe=":/@"
        )
        for alias, file in zip(aliases, files)
    }
    names = [file_name(file.path) for file in files]
    options = links | _NO_CHECKSUM_OPTIONS if ":" in "".join(names) else links
    index_expr = "int(substring_index(_metadata.file_name, '.', 1))"
    name_expr = f"array({', '.join(map(literal, names))})[{index_expr}] AS file_name"
    paths = [f"viewfs://{mount_table}/{alias}" for alias in aliases]
    return reader.options(**options).text(paths).selectExpr(name_expr, _SPLIT_EXPR, "*")


def read_records(
    spark: SparkSession, files: Iterable[DumpFile], separator: str, **options: str
) -> DataFrame:
    """Read records delimited by ``separator`` as rows of ``file_name, split, value``.

    Uncompressed and bzip2 files are split across tasks. ``split`` identifies the input split by
    its ``file`` and ``start`` offset, and records within a split are in file order. ``options``
    are passed to Spark's text reader.
    """
    direct, aliased = [], []
    for file in files:
        name = file_name(file.path)
        needs_alias = (
            _UNSUPPORTED_FILE_NAME.search(name)
            or _infer_codec_from_name(name) != file.codec
        )
        (aliased if needs_alias else direct).append(file)
    options["lineSep"] = separator
    records = _read_directly(spark.read.options(**options), direct)
    if aliased:
        records = records.union(
            _read_via_viewfs(spark.read.options(**options), aliased)
        )
    return records
