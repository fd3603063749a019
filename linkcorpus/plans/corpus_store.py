"""Incrementally update a converted, redirect-resolved corpus without reprocessing the wiki."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.operators.edits import (
    VERSION_SCHEMA,
    as_versions,
    clear_deleted_content,
    get_latest_edits,
)
from linkcorpus.operators.pages import convert_pages, select_redirects
from linkcorpus.operators.redirects import retarget_articles
from linkcorpus.runtime.scratch import materialize, scratch_scope
from linkcorpus.runtime.sizes import spread
from linkcorpus.runtime.skew import skew_join
from linkcorpus.schemas import DEFAULT_PREFIX, LINKS
from linkcorpus.sources.keyed_table import KeyedTable

_STORED_PAGE_SCHEMA = f"{VERSION_SCHEMA}, title string, redirect string, text string, written_links {LINKS}, links {LINKS}"
_UNRESOLVED_COLUMNS = (
    "page_id",
    "edited_at",
    "rev_id",
    "title",
    "redirect",
    "text",
    "written_links",
)


class CorpusStore:
    """A versioned corpus table with the state needed for incremental updates.

    Every page has a row, but only articles have text. Both original and resolved links are stored,
    so when a redirect changes, the affected articles are re-resolved without being cleaned again.
    Each refresh is a single commit to a single table.
    """

    def __init__(
        self, spark: SparkSession, path: str, prefix: str = DEFAULT_PREFIX
    ) -> None:
        self._table = KeyedTable(spark, path, _STORED_PAGE_SCHEMA, ["page_id"])
        self._prefix = prefix

    def create(self, pages: DataFrame) -> None:
        """Convert dump pages and write them as version 0, unless the corpus already exists."""
        if self._table.version is not None:
            return
        with scratch_scope(pages.sparkSession):
            converted = self._converted(as_versions(pages))
            self._table.create(self._resolved(converted, all_pages=converted))

    def refresh(self, edits: DataFrame) -> int:
        """Apply edits, which may be late or duplicated, and return the new version number."""
        stored = self._table.read().select(*_UNRESOLVED_COLUMNS)
        with scratch_scope(edits.sparkSession):
            edited = self._converted(
                clear_deleted_content(get_latest_edits(edits, self._table.written()))
            )
            unedited = stored.join(edited.select("page_id"), "page_id", "left_anti")
            superseded = stored.join(edited.select("page_id"), "page_id", "left_semi")
            changed_redirects = select_redirects(edited.union(superseded), self._prefix)
            stale = materialize(
                self._linking_to(unedited, changed_redirects), "stale-pages"
            )
            resolved = self._resolved(
                edited.union(stale), all_pages=edited.union(unedited)
            )
            return self._table.update(resolved)

    def articles(self, version: int | None = None) -> DataFrame:
        """Read the articles at ``version`` (default: latest) as ``page_id, title, text, links``."""
        articles = self._table.read(version).filter("text IS NOT NULL")
        return articles.select("page_id", "title", "text", "links")

    def report(self, version: int) -> DataFrame:
        """Classify each article in this or the prior version as added, removed, changed or same."""
        article_struct = "(title, text, links)"
        previous = self.articles(version - 1).selectExpr(
            "page_id", f"{article_struct} AS old"
        )
        changes = self._table.changes(version).selectExpr(
            "page_id", f"IF(text IS NULL, NULL, {article_struct}) AS new"
        )
        changed_keys = changes.select("page_id")
        unaffected = previous.join(changed_keys, "page_id", "left_anti").withColumn(
            "new", F.col("old")
        )
        affected = previous.join(changed_keys, "page_id", "left_semi").join(
            changes, "page_id", "full"
        )
        return (
            affected.filter("old IS NOT NULL OR new IS NOT NULL")
            .union(unaffected)
            .selectExpr(
                "page_id",
                """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                        WHEN old = new THEN 'same' ELSE 'changed' END AS change_type""",
                "new.*",
            )
        )

    def _converted(self, versions: DataFrame) -> DataFrame:
        converted = convert_pages(spread(versions), self._prefix)
        converted = converted.withColumnRenamed("links", "written_links").select(
            *_UNRESOLVED_COLUMNS
        )
        return materialize(converted, "converted-pages")

    def _resolved(self, pages: DataFrame, all_pages: DataFrame) -> DataFrame:
        redirects = select_redirects(all_pages, self._prefix)
        with_links = pages.withColumn("links", F.col("written_links"))
        return retarget_articles(with_links, redirects, "page_id")

    @staticmethod
    def _linking_to(pages: DataFrame, redirects: DataFrame) -> DataFrame:
        targets = pages.selectExpr("page_id", "explode(written_links.target) AS source")
        matched_links = skew_join(
            targets, redirects.select("source").distinct(), "source", "left_semi"
        )
        return pages.join(
            matched_links.select("page_id").distinct(), "page_id", "left_semi"
        )
