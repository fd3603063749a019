"""Read a full-history dump by revision, so that a page never has to fit in one row or task.

Files are split on ``</revision>`` and parsed in the JVM. Each task forward-fills page headers onto
the revisions that follow them. Revisions at the start of an input split have their header in an
earlier split, so each split also records the page open at its end, and a small join fills in the
missing headers afterwards. The files are read and decompressed once.

Most jobs need little of the historical text. They supply a reducer, ``condense``, that streams over
consecutive revisions of a page, and only its output is stored.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkcorpus.functions.sql import literal
from linkcorpus.runtime.scratch import ScratchTable
from linkcorpus.runtime.session import SMALL_ARROW_BATCHES, settings
from linkcorpus.sources.dump_files import inspect_files, list_dump_files, read_records
from linkcorpus.sources.page_xml import page_fields

# Pickle this module by value so executors can scan records without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVISION = "rev_id bigint, edited_at timestamp, author string, author_id bigint"

RevisionReducer = Callable[[Iterator[dict]], Iterable[dict]]

_REVISIONS_XML_SCHEMA = """
    revision array<struct<
        id: string, timestamp: string,
        contributor: struct<username: array<string>, ip: array<string>, id: string>,
        text: struct<_VALUE: string, _deleted: string>>>, `not xml` string"""
_XML_OPTIONS = (
    "map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', 'not xml')"
)

# ``from_xml`` drops whitespace-only content. To preserve it, the closing bracket of these start
# tags is doubled (outside CDATA sections) and stripped from the content after parsing.
_START_TAGS = r"<(?:!\[CDATA\[(?s:.*?)\]\]>|(?:text|username|ip)(?:\s[^>]*+)?(?<!/)(>))"

_SPLIT_METADATA_SCHEMA = """page struct<page_id: bigint, title: string, ns: string>,
    split struct<file: string, start: bigint>, left_open int"""
_NO_OPEN_PAGE = {"page_id": None}
_ROWS_PER_BATCH = 64


def _element_text_expr(element: str, value: str) -> str:
    return f"IF({element} IS NULL, NULL, coalesce(substring({value}, 2), ''))"


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse the content between consecutive ``</revision>`` tags.

    A record contains, in order: an optional page end tag (flagged by ``closes``), any pages
    without revisions, an optional ``page`` header, and a revision. Every header is validated.
    """
    revision = "nvl(concat('<revision', body, '</revision>'), '')"
    page_xml = f"""concat('<page>', CASE
        WHEN closes THEN substring_index(lead, '</page>', 1)
        WHEN size(headers) = 0 AND body IS NOT NULL THEN lead ELSE '' END, {revision}, '</page>')"""
    padded_xml = f"regexp_replace({page_xml}, {literal(_START_TAGS)}, '$0$1')"
    pages_expr = f"""flatten(transform(
        transform(headers, header -> concat(header, '</page>')), xml -> {page_fields('xml')}))"""
    parse_expr = (
        f"from_xml({padded_xml}, {literal(_REVISIONS_XML_SCHEMA)}, {_XML_OPTIONS})"
    )
    author_exprs = (
        _element_text_expr(f"r.contributor.{c}", f"r.contributor.{c}[0]")
        for c in ("username", "ip")
    )
    parts_expr = r"split(value, '<revision(?=[\\s>])', 2)"
    return (
        # Generators are evaluated once per row, whereas a projection would be inlined at each use.
        records.selectExpr("split", f"explode(array({parts_expr})) AS two")
        .selectExpr("split", "two[0] AS lead", "get(two, 1) AS body")
        .selectExpr(
            "*",
            "contains(substring_index(lead, '<page>', 1), '</page>') AS closes",
            "contains(substring_index(lead, '</page>', -1), '<page>') AS opens",
            r"regexp_extract_all(lead, '(?s)<page>.*?(?=</page>|\\z)', 0) AS headers",
        )
        .selectExpr(
            "*", f"inline(array(({pages_expr} AS pages, {parse_expr} AS parsed)))"
        )
        .selectExpr("*", "get(parsed.revision, 0) AS r")
        .selectExpr(
            "split",
            "closes",
            "IF(opens, element_at(pages, -1), NULL) AS page",
            "body IS NOT NULL AS has_revision",
            "parsed.`not xml` IS NULL AND get(parsed.revision, 1) IS NULL AS is_xml",
            "try_cast(r.id AS bigint) AS rev_id",
            "try_cast(r.timestamp AS timestamp) AS edited_at",
            f"coalesce({', '.join(author_exprs)}) AS author",
            "try_cast(r.contributor.id AS bigint) AS author_id",
            f"IF(r.text._deleted IS NULL, {_element_text_expr('r.text', 'r.text._VALUE')}, NULL) AS wikitext",
        )
    )


class _SplitScanner:
    """Track the open page in one split. ``_page`` is None while it depends on an earlier split."""

    def __init__(self, split: dict) -> None:
        self._split = split
        self._page = None if split["start"] else _NO_OPEN_PAGE
        self._left_open = 0

    def _revisions(self, records: Iterable[dict]) -> Iterator[dict]:
        for record in records:
            was_in_page = self._page is not _NO_OPEN_PAGE
            self._left_open += bool(record["page"]) - (record["closes"] and was_in_page)
            self._page = record["page"] or (
                _NO_OPEN_PAGE if record["closes"] else self._page
            )
            is_page_revision = (
                record["has_revision"] and self._page is not _NO_OPEN_PAGE
            )
            has_missing_fields = is_page_revision and None in (
                record["rev_id"],
                record["edited_at"],
            )
            if (
                has_missing_fields
                or (was_in_page or is_page_revision)
                and not record["is_xml"]
            ):
                raise ValueError(
                    f"malformed page: a revision in {self._split} is damaged"
                )
            if is_page_revision:
                yield record | {"page": self._page}

    def rows(
        self, records: Iterable[dict], condense: RevisionReducer
    ) -> Iterator[dict]:
        """Yield the reduced revisions, followed by an end-of-split marker row.

        Each reduced row is tagged with its page, or with its split if the page is not yet known.
        """
        for page, revisions in groupby(self._revisions(records), itemgetter("page")):
            metadata = {"page": page, "split": None if page else self._split}
            yield from (row | metadata for row in condense(revisions))
        yield {"page": self._page, "split": self._split, "left_open": self._left_open}


def _reduce_splits(
    condense: RevisionReducer, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for split, split_records in groupby(records, itemgetter("split")):
        for rows in batched(
            _SplitScanner(split).rows(split_records, condense), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)


def _fill_missing_pages(staged: DataFrame) -> DataFrame:
    """Fill each missing page with the page that was open at the start of the row's split."""
    open_pages = staged.where("left_open IS NOT NULL").selectExpr(
        "split",
        "lag(page) IGNORE NULLS OVER (PARTITION BY split.file ORDER BY split.start) AS page",
    )
    unresolved = staged.where("split IS NOT NULL AND left_open IS NULL").drop("page")
    return staged.where("split IS NULL").unionByName(
        unresolved.join(
            open_pages.where("page.page_id IS NOT NULL").hint("shuffle_hash"), "split"
        )
    )


def reduce_history(
    spark: SparkSession,
    path: str,
    condense: RevisionReducer,
    schema: str,
    **derived_columns: str,
) -> DataFrame:
    """Reduce revisions with ``condense`` and materialise the result.

    Output rows have ``page_id, title, ns`` plus the columns of ``schema``.

    ``condense`` is called for each group of consecutive revisions of a page, in file order and
    including duplicates; a page may span any number of groups. A revision has the fields of
    :data:`REVISION` plus ``wikitext``, which is null only if it is missing or hidden. If
    ``derived_columns`` are given, these SQL expressions replace the text, which then never leaves
    the JVM.

    A malformed or truncated page fails the job, as does one without a title, namespace and id
    before its revisions. As in MediaWiki's dumps, a literal ``</revision>`` in the text must have
    its ``<`` escaped; wrapping it in CDATA is not enough. Revisions outside any page are skipped.
    """
    files = inspect_files(spark, list_dump_files(spark, path))
    records = _parse_records(read_records(spark, files, "</revision>"))
    if derived_columns:
        records = records.withColumns(
            {name: F.expr(sql) for name, sql in derived_columns.items()}
        )
        records = records.drop("wikitext")
    full_schema = StructType.fromDDL(f"{_SPLIT_METADATA_SCHEMA}, {schema}")
    reduced = records.mapInArrow(
        partial(_reduce_splits, condense, to_arrow_schema(full_schema)), full_schema
    )
    table = ScratchTable("revisions")
    with settings(spark, SMALL_ARROW_BATCHES):
        staged = table.save(
            reduced,
            left_open=F.sum("left_open"),
            waiting=F.expr("count_if(split IS NOT NULL AND left_open IS NULL)"),
        )
    if table.metrics["left_open"]:
        files = staged.groupBy("split.file").agg(
            F.expr("sum(left_open) != 0 AS is_damaged")
        )
        malformed_file = files.where("is_damaged").first().file
        raise ValueError(f"malformed page: one in {malformed_file} has no end")
    resolved = (
        _fill_missing_pages(staged)
        if table.metrics["waiting"]
        else staged.where("split IS NULL")
    )
    return resolved.select("page.*", *StructType.fromDDL(schema).names)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Read all revisions, with ``text_length`` and ``text_sha256`` in place of the text.

    Duplicates are retained.
    """
    schema = f"{REVISION}, text_length bigint, text_sha256 string"
    return reduce_history(
        spark,
        path,
        iter,
        schema,
        text_length="length(wikitext)",
        text_sha256="sha2(wikitext, 256)",
    )


def edit_order(revision: dict) -> tuple[datetime, int]:
    """Return the sort key for a page's revisions; neither file order nor id alone is reliable."""
    return revision["edited_at"], revision["rev_id"]


def read_last_revisions(spark: SparkSession, path: str, as_of: datetime) -> DataFrame:
    """Read candidates for each page's latest visible revision at ``as_of``, with their text.

    A page may have several candidates; the latest visible revision is always among them.
    """
    cutoff = as_of.astimezone()

    def select_latest_visible(revisions: Iterator[dict]) -> Iterator[dict]:
        visible = (
            r
            for r in revisions
            if r["wikitext"] is not None and r["edited_at"] <= cutoff
        )
        if latest := max(visible, key=edit_order, default=None):
            yield latest

    return reduce_history(
        spark, path, select_latest_visible, f"{REVISION}, wikitext string"
    )
