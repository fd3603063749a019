"""Streaming jobs that track wiki links from new articles and edits."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.operators.edits import (
    VERSION_SCHEMA,
    as_versions,
    clear_deleted_content,
)
from linkcorpus.operators.link_reports import article_target_counts
from linkcorpus.operators.pages import IS_ARTICLE, convert_pages
from linkcorpus.runtime.scratch import materialize
from linkcorpus.runtime.sizes import spread
from linkcorpus.runtime.skew import add_group_row_numbers, prefilter_by_keys, skew_join
from linkcorpus.schemas import DEFAULT_PREFIX
from linkcorpus.sources.keyed_table import KeyedTable
from linkcorpus.streaming.job import DEFAULT_BUCKETS, StreamingJob


class TargetCounts(StreamingJob):
    """Running counts of links and linking articles per target, from a stream of new articles."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        redirects: DataFrame,
        prefix: str = DEFAULT_PREFIX,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder, prefix, buckets)
        self._redirects = redirects
        self._counts = self._table(
            "counts", "target string, link_count bigint, article_count bigint", "target"
        )

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        return (self._counts,)

    def apply(self, batch: DataFrame, version: int) -> None:
        batch_counts = materialize(
            article_target_counts(batch, self._redirects, self._prefix), "counts"
        )
        previous_counts = prefilter_by_keys(
            self._counts.near(batch_counts).read(version - 1), batch_counts, "target"
        )
        previous_counts = previous_counts.toDF("target", "links", "articles")
        totals = batch_counts.join(previous_counts, "target", "left").selectExpr(
            "target",
            "link_count + coalesce(links, 0) AS link_count",
            "article_count + coalesce(articles, 0) AS article_count",
        )
        self._counts.update(totals, version)

    def result(self) -> DataFrame:
        return self._counts.read()


class LinkChangeLog(StreamingJob):
    """A log of the link targets that each edit added to and removed from its page.

    Each revision is cleaned once and its targets are stored. A late-arriving edit is inserted into
    the page's history in event-time order, and the next edit's log entry is recomputed.
    """

    @cached_property
    def _versions(self) -> KeyedTable:
        return self._table(
            "versions", f"{VERSION_SCHEMA}, targets array<string>", "page_id", "rev_id"
        )

    @cached_property
    def _log(self) -> KeyedTable:
        schema = (
            "rev_id bigint, page_id bigint, added array<string>, removed array<string>"
        )
        return self._table("log", schema, "rev_id")

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        return self._versions, self._log

    def create(self, pages: DataFrame) -> None:
        """Initialize state from a page dump, unless it already exists."""
        self._versions.create(self._with_targets(as_versions(pages.filter(IS_ARTICLE))))

    def apply(self, batch: DataFrame, version: int) -> None:
        stored_revisions = prefilter_by_keys(
            self._versions.near(batch).written(version - 1), batch, "page_id"
        )
        new_edits = batch.dropDuplicates(["rev_id"]).join(
            stored_revisions, ["page_id", "rev_id"], "left_anti"
        )
        self._versions.update(
            self._with_targets(clear_deleted_content(new_edits)), version
        )

        new_revisions = self._versions.changes(version).select(
            *stored_revisions.columns
        )
        stored_history = skew_join(
            stored_revisions,
            new_revisions.select("page_id").distinct(),
            "page_id",
            "left_semi",
        )
        history = new_revisions.selectExpr("*", "true AS is_new").union(
            stored_history.selectExpr("*", "false")
        )
        history = add_group_row_numbers(
            history, "page_id", ["edited_at", "rev_id"], "place"
        )
        previous_revisions = history.selectExpr(
            "page_id", "place + 1 AS place", "(targets, is_new) AS previous"
        )
        previous_targets = "coalesce(previous.targets, array())"
        log_entries = (
            history.join(previous_revisions, ["page_id", "place"], "left")
            .filter("is_new OR previous.is_new")
            .selectExpr(
                "rev_id",
                "page_id",
                f"array_except(targets, {previous_targets}) AS added",
                f"array_except({previous_targets}, targets) AS removed",
            )
        )
        self._log.update(log_entries, version)

    def result(self) -> DataFrame:
        return (
            self._log.read()
            .unpivot(
                ["rev_id", "page_id"], ["added", "removed"], "change_type", "targets"
            )
            .selectExpr(
                "rev_id", "page_id", "explode(targets) AS target", "change_type"
            )
        )

    def _with_targets(self, versions: DataFrame) -> DataFrame:
        converted = convert_pages(spread(versions), self._prefix)
        return converted.selectExpr("*", "array_distinct(links.target) AS targets")
