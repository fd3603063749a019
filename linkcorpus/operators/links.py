"""Extract links from text, and convert between nested link arrays and one row per link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions import links as link_rules
from linkcorpus.functions.sql import identifier
from linkcorpus.functions.text import excerpt, is_valid_span, split_text_blocks
from linkcorpus.functions.titles import canonical_target, canonical_title
from linkcorpus.operators.cleaning import apply_rules
from linkcorpus.runtime.skew import HotKeys, skew_join
from linkcorpus.schemas import DEFAULT_PREFIX


def mark_external_links(rows: DataFrame, column: str = "text") -> DataFrame:
    """Mark each ``[scheme://address label]``. Drop the scheme; keep the label's leading space."""
    return apply_rules(rows, link_rules.EXTERNAL_LINKS, column)


def mark_piped_links(rows: DataFrame, column: str = "text") -> DataFrame:
    """Mark each ``[[Title|label]]``, split at its last pipe."""
    return apply_rules(rows, link_rules.PIPED_LINKS, column)


def mark_plain_links(rows: DataFrame, column: str = "text") -> DataFrame:
    """Mark each ``[[Title]]``."""
    return apply_rules(rows, link_rules.PLAIN_LINKS, column)


def _with_text_and_links(rows: DataFrame, column: str, parse_expr: str) -> DataFrame:
    # A generator is evaluated once per row; a projection would be inlined into downstream filters.
    passthrough_cols = [
        identifier(name) for name in rows.columns if name not in (column, "links")
    ]
    return rows.selectExpr(
        *passthrough_cols,
        f"inline(array({parse_expr})) AS ({identifier(column)}, links)",
    )


def extract_link_spans(
    rows: DataFrame, column: str = "text", prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Replace marked links with their anchor text and add a ``links`` array of targets and spans.

    Links are in text order, and internal targets are ``prefix`` plus the canonical title. The
    array is empty rather than null when there are no links.
    """
    parse_expr = link_rules.parse_marked_links(identifier(column), prefix)
    return _with_text_and_links(rows, column, parse_expr)


def extract_tagged_links(
    rows: DataFrame, column: str = "text", prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Like :func:`extract_link_spans`, for links written ``<a href="target">anchor</a>``."""
    parse_expr = link_rules.parse_tagged_links(identifier(column), prefix)
    return _with_text_and_links(rows, column, parse_expr)


def canonical_titles(rows: DataFrame, column: str = "title") -> DataFrame:
    """Normalize a column of raw titles to the canonical form used to match pages."""
    return rows.withColumn(column, F.expr(canonical_title(identifier(column))))


def canonical_targets(
    rows: DataFrame, column: str = "target", prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Normalize the title in each URL that starts with ``prefix``; other URLs are unchanged."""
    return rows.withColumn(column, F.expr(canonical_target(identifier(column), prefix)))


def hot_targets(articles: DataFrame) -> HotKeys:
    """Return the hot link targets of a corpus, detected by scanning only ``links.target``."""
    return HotKeys(articles.selectExpr("explode(links.target) AS target"), "target")


def unnest_links(articles: DataFrame) -> DataFrame:
    """Explode ``links`` into one row of ``pos, target, start, stop`` per link."""
    passthrough_cols = [
        identifier(name) for name in articles.columns if name != "links"
    ]
    return articles.selectExpr(
        *passthrough_cols, "posexplode(links) AS (pos, link)"
    ).selectExpr(*passthrough_cols, "pos", "link.target", "link.start", "link.stop")


def explode_links(articles: DataFrame, context_chars: int | None = None) -> DataFrame:
    """Replace ``text`` and ``links`` with one row of ``pos, target, start, stop, anchor`` per link.

    ``anchor`` is null if the span is empty or out of bounds. With ``context_chars``, add
    ``left_context`` and ``right_context``: up to that many characters on each side of the
    anchor, within the same line.
    """
    excerpts = {"anchor": excerpt("_blocks", "start", "stop")}
    if context_chars is not None:
        left_expr = excerpt("_blocks", f"greatest(start - {context_chars}, 0)", "start")
        right_expr = excerpt("_blocks", "stop", f"stop + {context_chars}")
        excerpts["left_context"] = f"substring_index({left_expr}, '\\n', -1)"
        excerpts["right_context"] = f"substring_index({right_expr}, '\\n', 1)"
    is_valid = is_valid_span("start", "stop", "_length")
    return (
        articles.selectExpr(
            "*", f"{split_text_blocks('text')} AS _blocks", "length(text) AS _length"
        )
        .drop("text")
        .transform(unnest_links)
        .selectExpr(
            "*",
            *(
                f"IF({is_valid}, {expr}, NULL) AS {name}"
                for name, expr in excerpts.items()
            ),
        )
        .drop("_blocks", "_length")
    )


def collect_links(
    link_rows: DataFrame, key: str = "title", order: str = "pos"
) -> DataFrame:
    """Aggregate link rows into one ``links`` array per key, sorted by the expression ``order``.

    Ties are broken by target, start and stop, so the result does not depend on input order.
    """
    sorted_links_expr = f"sort_array(collect_list(struct({order} AS place, (target, start, stop) AS link)))"
    return link_rows.groupBy(key).agg(
        F.expr(f"{sorted_links_expr}.link").alias("links")
    )


def attach_links(
    articles: DataFrame,
    link_lists: DataFrame,
    key: str = "title",
    keep_linkless: bool = False,
    key_is_unique: bool = False,
) -> DataFrame:
    """Set each article's ``links`` by joining to ``link_lists`` on ``key``.

    Unmatched articles are dropped, or get an empty array with ``keep_linkless``. If no two
    articles share a join key, set ``key_is_unique`` to skip hot key detection.
    """
    base_articles = articles.drop("links")
    how = "left" if keep_linkless else "inner"
    joined = (
        base_articles.join(link_lists, key, how)
        if key_is_unique
        else skew_join(base_articles, link_lists, key, how)
    )
    return joined.selectExpr(
        *map(identifier, base_articles.columns), "coalesce(links, array()) AS links"
    )
