"""Determine the current version of each page.

Versions are ordered by ``(edited_at, rev_id)``. A page loaded from the dump has null for
both, which sorts before every edit. Deletions are kept as tombstone versions, which is the only
thing that prevents a late-arriving edit from restoring a deleted page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.runtime.skew import top_n_per_group, prefilter_by_keys

VERSION_SCHEMA = "page_id bigint, edited_at timestamp, rev_id bigint"


def as_versions(pages: DataFrame) -> DataFrame:
    """Convert dump pages to baseline versions that sort before all edits."""
    return pages.selectExpr(
        "*",
        "timestamp(NULL) AS edited_at",
        "bigint(NULL) AS rev_id",
        "false AS is_deleted",
    )


def clear_deleted_content(edits: DataFrame) -> DataFrame:
    """Null out the content of deletions so they count as neither articles nor redirects."""
    return edits.withColumns(
        {
            name: F.expr(f"IF(is_deleted, NULL, {name})")
            for name in ("redirect", "wikitext")
        }
    )


def get_latest_edits(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each page's latest edit if it is newer than all ``stored`` versions of the page."""
    newest_first = [F.desc("edited_at"), F.desc("rev_id")]
    latest_edits = top_n_per_group(edits, ["page_id"], newest_first, 1, "_place").drop(
        "_place"
    )
    stored_versions = prefilter_by_keys(
        stored.filter("rev_id IS NOT NULL"), edits, "page_id"
    ).selectExpr("page_id AS _page_id", "(edited_at, rev_id) AS _stored")
    is_outdated = F.expr("page_id = _page_id AND (edited_at, rev_id) <= _stored")
    return latest_edits.join(stored_versions, is_outdated, "left_anti")
