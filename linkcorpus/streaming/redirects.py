"""Incrementally update the redirect lookup table from a stream of page edits."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.operators.edits import (
    VERSION_SCHEMA,
    as_versions,
    clear_deleted_content,
    get_latest_edits,
)
from linkcorpus.operators.pages import redirect_urls
from linkcorpus.runtime.skew import skew_join
from linkcorpus.schemas import REDIRECT
from linkcorpus.sources.keyed_table import REMOVED, KeyedTable
from linkcorpus.streaming.job import StreamingJob


def _build_lookup(redirects: DataFrame) -> DataFrame:
    return redirects.groupBy("source").agg(
        F.expr("min(destination) AS destination"),
        F.expr("count(destination) AS page_count"),
    )


class RedirectTable(StreamingJob):
    """One row per ``source``, with its minimum ``destination`` and number of redirect pages.

    In addition to the lookup, each page's redirect is stored twice, keyed by page and by source.
    This lets a batch recompute only the previous and current sources of its edited pages.
    """

    @cached_property
    def _pages(self) -> KeyedTable:
        return self._table("pages", f"{VERSION_SCHEMA}, {REDIRECT}", "page_id")

    @cached_property
    def _sources(self) -> KeyedTable:
        return self._table(
            "sources", f"page_id bigint, {REDIRECT}", "source", "page_id"
        )

    @cached_property
    def _lookup(self) -> KeyedTable:
        return self._table("lookup", f"{REDIRECT}, page_count bigint", "source")

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        return self._pages, self._sources, self._lookup

    def create(self, pages: DataFrame) -> None:
        """Initialize state from a page dump, unless it already exists."""
        self._pages.create(
            self._with_urls(as_versions(pages.filter("redirect IS NOT NULL")))
        )
        self._sources.create(self._pages.read(0))
        self._lookup.create(_build_lookup(self._pages.read(0)))

    def apply(self, batch: DataFrame, version: int) -> None:
        pruned_pages = self._pages.near(batch)
        latest_edits = get_latest_edits(batch, pruned_pages.written(version - 1))
        self._pages.update(
            self._with_urls(clear_deleted_content(latest_edits)), version
        )

        updated_pages = self._pages.changes(version).select(
            "page_id", "source", "destination"
        )
        previous_pages = pruned_pages.read(version - 1).join(
            updated_pages, "page_id", "left_semi"
        )
        source_updates = (
            updated_pages.union(previous_pages.selectExpr("page_id", "source", "NULL"))
            .filter("source IS NOT NULL")
            .groupBy("page_id", "source")
            .agg(F.expr("max(destination) AS destination"))
        )
        self._sources.update(
            source_updates.withColumn(REMOVED, F.isnull("destination")), version
        )

        affected_sources = self._sources.changes(version).select("source")
        current_redirects = skew_join(
            self._sources.near(affected_sources).read(version),
            affected_sources,
            "source",
            "left_semi",
        )
        lookup_updates = _build_lookup(
            current_redirects.unionByName(affected_sources, allowMissingColumns=True)
        )
        self._lookup.update(
            lookup_updates.withColumn(REMOVED, F.expr("page_count = 0")), version
        )

    def result(self) -> DataFrame:
        return self._lookup.read()

    def _with_urls(self, versions: DataFrame) -> DataFrame:
        source, destination = redirect_urls(self._prefix)
        return versions.selectExpr(
            "*",
            f"IF(redirect IS NULL, NULL, {source}) AS source",
            f"{destination} AS destination",
        )
