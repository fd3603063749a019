"""Incrementally update a page table from batches of edits."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.operators.edits import VERSION_SCHEMA, as_versions, get_latest_edits
from linkcorpus.sources.keyed_table import KeyedTable

_STORED_PAGE_SCHEMA = f"{VERSION_SCHEMA}, is_deleted boolean, title string, ns string, redirect string, wikitext string"
_SECONDS_PER_DAY = 24 * 60 * 60


class PageStore:
    """A table holding the latest version of every page.

    Each page converges to its latest edit regardless of late arrivals, duplicates or batching. A
    merge reads only the table's version columns and writes only the changed pages.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _STORED_PAGE_SCHEMA, ["page_id"])

    def create(self, pages: DataFrame) -> None:
        """Initialize the table from dump pages, unless it already exists."""
        self._table.create(as_versions(pages))

    def merge(self, edits: DataFrame) -> None:
        """Apply one batch of edits as upserts and deletes."""
        self._table.update(get_latest_edits(edits, self._table.written()))

    def merge_daily(self, edits: DataFrame) -> None:
        """Backfill edits in one batch per UTC day of ``received_at``."""
        epoch_day_expr = f"floor(unix_seconds(received_at) / {_SECONDS_PER_DAY})"
        epoch_days = edits.selectExpr(epoch_day_expr).distinct().collect()
        for (epoch_day,) in sorted(epoch_days):
            day_start = epoch_day * _SECONDS_PER_DAY
            self.merge(
                edits.filter(
                    f"received_at >= timestamp_seconds({day_start})"
                    f" AND received_at < timestamp_seconds({day_start + _SECONDS_PER_DAY})"
                )
            )

    def pages(self) -> DataFrame:
        """Return all non-deleted pages. ``rev_id`` is null for pages that were never edited."""
        active_pages = self._table.read().filter("NOT is_deleted")
        return active_pages.select(
            "page_id", "title", "ns", "redirect", "wikitext", "rev_id"
        )
