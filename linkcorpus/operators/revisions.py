"""Revision history operators for the output of :mod:`linkcorpus.sources.history`.

Only the lengths and hashes of old revision texts are shuffled.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.sql import literal
from linkcorpus.runtime.scratch import materialize, materialize_if_large
from linkcorpus.runtime.skew import HotKeys, top_n_per_group, add_group_row_numbers

_REDIRECT = (
    r"\A[ \t\n]*+(?i:#REDIRECT)[ \t\n]*+:?[ \t\n]*+\[\[:?+([^\[\]|]*+)[^\[\]]*+\]\]"
)

_FANOUT_BITS = 4


def _deduplicate_and_number_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct revisions with the given columns and a per-page ``revision_no``."""
    deduplicated = revisions.selectExpr(
        "page_id", "rev_id", "edited_at", *columns
    ).distinct()
    stored = materialize(deduplicated, "revisions")
    return materialize_if_large(
        add_group_row_numbers(
            stored, "page_id", ["edited_at", "rev_id"], "revision_no"
        ),
        "histories",
    )


def page_revisions(revisions: DataFrame) -> DataFrame:
    """Number each page's revisions chronologically and report text length and length change."""
    history = _deduplicate_and_number_revisions(
        revisions, "title", "ns", "author", "author_id", "text_length"
    )
    previous = history.selectExpr(
        "page_id", "revision_no + 1 AS revision_no", "text_length AS before"
    )
    return history.join(previous, ["page_id", "revision_no"], "left").selectExpr(
        *(
            "rev_id",
            "page_id",
            "title",
            "ns",
            "revision_no",
            "edited_at",
            "author",
            "author_id",
        ),
        "text_length",
        "text_length - IF(revision_no = 1, 0, before) AS length_change",
    )


def _find_first_reverts(history: DataFrame, reverts: DataFrame) -> DataFrame:
    """Find the earliest revert whose range contains each reverted revision.

    Enumerating the revisions that each revert undoes could be quadratic in the length of a page's
    history. Instead, each range is covered by a few aligned blocks of 1, 16, 256, ... revisions,
    and a revision is joined only to the block that contains it at each level.
    """
    levels_expr = (
        f"explode(sequence(0, int(log2(revision_no)), {_FANOUT_BITS})) AS level"
    )
    max_block_offset = (1 << _FANOUT_BITS) - 2
    boundary_blocks_expr = f"""array_union(
        sequence(first, least(first + {max_block_offset}, last)),
        sequence(greatest(last - {max_block_offset}, first), last))"""
    revert_blocks = (
        reverts.selectExpr("*", levels_expr)
        .withColumn("first", F.expr("shiftright(restored_no, level) + 1"))
        .withColumn("last", F.expr("shiftright(revision_no, level) - 1"))
        .filter("first <= last")
        .withColumn("block", F.expr(f"explode({boundary_blocks_expr})"))
        .groupBy("page_id", "level", "block")
        .agg(F.expr("min((revision_no, rev_id)) AS revert"))
    )
    revision_blocks = history.selectExpr(
        "page_id", "rev_id", "revision_no", levels_expr
    ).withColumn("block", F.expr("shiftright(revision_no, level)"))
    return (
        HotKeys(revision_blocks, "page_id", "level", "block")
        .join(revision_blocks, revert_blocks)
        .groupBy("rev_id", "page_id")
        .agg(F.expr("min(revert).rev_id AS undone_by"))
    )


def find_reverts(revisions: DataFrame) -> DataFrame:
    """Find revisions that restore an earlier text of their page, and the revisions they undo."""
    history = _deduplicate_and_number_revisions(
        revisions, "concat(page_id, ':', text_sha256) AS content"
    )
    with_content = history.filter("content IS NOT NULL")
    occurrences = add_group_row_numbers(
        with_content, "content", ["revision_no"], "use_no"
    )
    previous = occurrences.selectExpr(
        "content",
        "use_no + 1 AS use_no",
        "rev_id AS restored_rev_id",
        "revision_no AS restored_no",
    )
    reverts = occurrences.join(previous, ["content", "use_no"]).filter(
        "revision_no > restored_no + 1"
    )
    reverts = materialize(reverts.drop("content"), "reverts")
    return reverts.join(
        _find_first_reverts(history, reverts), ["rev_id", "page_id"], "full"
    ).selectExpr(
        "rev_id",
        "page_id",
        "restored_rev_id",
        "bigint(coalesce(revision_no - restored_no - 1, 0)) AS undone_count",
        "undone_by",
    )


def pages_as_of(revisions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each page's latest visible revision at ``as_of``, parsing redirects from its text."""
    visible = revisions.filter(
        F.col("wikitext").isNotNull() & (F.col("edited_at") <= as_of)
    )
    latest = top_n_per_group(
        visible, ["page_id"], [F.desc("edited_at"), F.desc("rev_id")], 1, "age"
    )
    redirect_expr = (
        f"get(regexp_extract_all(wikitext, {literal(_REDIRECT)}), 0) AS redirect"
    )
    return latest.selectExpr(
        "page_id", "rev_id", "title", "ns", redirect_expr, "wikitext"
    )
