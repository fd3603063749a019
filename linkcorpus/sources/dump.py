"""Split MediaWiki XML dump files into their pages."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkcorpus.runtime.files import exists, list_matching_paths
from linkcorpus.sources.dump_files import (
    DumpFile,
    file_name,
    inspect_files,
    list_dump_files,
    read_records,
)

DEFAULT_WIKI = "enwiki"

# Matches a shard's file name after the wiki name, capturing the date, first id and last id.
_SHARD_NAME_PATTERN = (
    r"-(latest|[0-9]{8})-pages-articles[0-9]*\.xml-p([0-9]+)p([0-9]+)\.bz2"
)


class Shard(NamedTuple):
    """A dump file containing the current pages for a range of page ids."""

    path: str
    file_name: str
    dump_date: str
    first_id: int
    last_id: int


def list_shards(
    spark: SparkSession, folder: str, wiki: str = DEFAULT_WIKI
) -> list[Shard]:
    """List the shards for all dump dates in a download directory, sorted by name.

    Combined, multistream and history files are excluded because they duplicate the same pages.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    pattern = re.compile(re.escape(wiki) + _SHARD_NAME_PATTERN)
    return [
        Shard(path, match[0], match[1], int(match[2]), int(match[3]))
        for path in list_matching_paths(spark, f"{folder}/*.bz2")
        if (match := pattern.fullmatch(path.rpartition("/")[2]))
    ]


def require_shards(
    spark: SparkSession, folder: str, date: str, wiki: str = DEFAULT_WIKI
) -> None:
    """Raise ``FileNotFoundError`` if the directory has no shards for ``date``."""
    available_dates = sorted(
        {shard.dump_date for shard in list_shards(spark, folder, wiki)}
    )
    if date not in available_dates:
        raise FileNotFoundError(
            f"{folder} has no {wiki} shards for {date}; it has {available_dates}"
        )


def _read_complete_files(
    spark: SparkSession, files: Iterable[DumpFile], **options: str
) -> DataFrame:
    page_expr = (
        "concat(substring(value, instr(value, '<page>')), '</page>') AS page_xml"
    )
    records = read_records(spark, files, "</page>", **options)
    return records.filter("contains(value, '<page>')").selectExpr(
        "file_name", page_expr
    )


def _read_truncated_files(spark: SparkSession, files: Iterable[DumpFile]) -> DataFrame:
    """Split on opening tags so that a page with no closing tag can be detected."""
    is_closed = "contains(value, '</page>')"
    page_expr = f"concat('<page>', substring_index(value, '</page>', 1), IF({is_closed}, '</page>', ''))"
    return (
        read_records(spark, files, "<page>")
        .filter(rf"{is_closed} OR value RLIKE '\\A\\s*+<((title|ns|id)>|[a-z]*+\\z)'")
        .selectExpr("file_name", f"{page_expr} AS page_xml")
    )


def _read_corrupt_files(spark: SparkSession, files: Sequence[DumpFile]) -> DataFrame:
    """Read pages from all decompressible blocks, adding one malformed placeholder per file."""
    names = [file_name(file.path) for file in files]
    placeholders = spark.createDataFrame(pa.table({"file_name": names})).selectExpr(
        "*", "'<page>'"
    )
    return _read_complete_files(spark, files, ignoreCorruptFiles="true").union(
        placeholders
    )


def scan_dump(
    spark: SparkSession, path: str | Sequence[str], salvage: bool = False
) -> DataFrame:
    """Read every page of the given files, directories or globs as ``file_name, page_xml``.

    Files are read as text with ``</page>`` as the line separator. This lets Spark split both
    uncompressed and bzip2 files across tasks, whereas its XML reader uses one task per file. If an
    uncompressed file is truncated mid-page, that page has no closing tag and parses as malformed.
    A truncated bzip2 file raises ``EOFError`` before any page is read. With ``salvage``, it instead
    yields the pages that can still be decompressed, plus one malformed placeholder page.

    Files whose names Spark would skip or misinterpret, such as ``_a.xml`` and ``b.xml.bz2.1``, are
    also read. Subdirectories are read only if a glob matches them. A path that matches nothing
    raises ``FileNotFoundError``.
    """
    complete, truncated, corrupt = [], [], []
    for file in inspect_files(spark, list_dump_files(spark, path)):
        (
            complete if not file.seems_cut_off else corrupt if file.codec else truncated
        ).append(file)
    if corrupt and not salvage:
        raise EOFError(f"cut off: {', '.join(file.path for file in corrupt)}")
    pages = _read_complete_files(spark, complete)
    if truncated:
        pages = pages.union(_read_truncated_files(spark, truncated))
    return pages.union(_read_corrupt_files(spark, corrupt)) if corrupt else pages


def scan_shards(
    spark: SparkSession, folder: str, date: str = "latest", wiki: str = DEFAULT_WIKI
) -> DataFrame:
    """Read the pages of one dump date from a download directory; other files are never opened."""
    shards = (
        shard for shard in list_shards(spark, folder, wiki) if shard.dump_date == date
    )
    return _read_complete_files(
        spark, [DumpFile(shard.path, ".bz2") for shard in shards]
    )
