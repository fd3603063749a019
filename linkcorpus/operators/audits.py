"""Data quality reports for a wiki and its conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.markup import plain_text
from linkcorpus.functions.templates import unclosed_template_length
from linkcorpus.functions.text import count_occurrences
from linkcorpus.functions.titles import page_url, strip_fragment
from linkcorpus.operators.pages import select_articles
from linkcorpus.runtime.scratch import ScratchTable, materialize_if_large
from linkcorpus.runtime.skew import HotKeys
from linkcorpus.schemas import DEFAULT_PREFIX

# Markup tokens that should not remain after cleaning.
_RESIDUAL_MARKUP = ("}}", "{|", "|}", "==", "<!--", "''")


def count_pages_by_namespace(pages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Count the pages in each namespace, split into redirects, empty pages and pages with text."""
    counts = (
        pages.selectExpr(
            "ns",
            "redirect IS NOT NULL AS is_redirect",
            "IF(redirect IS NULL AND wikitext != '', length(wikitext), NULL) AS length",
        )
        .groupBy("ns")
        .agg(
            F.expr("count(*) AS page_count"),
            F.expr("count_if(is_redirect) AS redirect_count"),
            F.expr("count_if(NOT is_redirect AND length IS NULL) AS empty_count"),
            F.expr("count(length) AS text_count"),
            F.expr("sum(length) AS total_length"),
            F.expr("max(length) AS max_length"),
        )
    )
    return namespaces.join(counts, "ns", "full").fillna(
        0, ["page_count", "redirect_count", "empty_count", "text_count", "total_length"]
    )


def markup_audit(pages: DataFrame) -> DataFrame:
    """Find the articles that are empty, truncated or still contain markup after cleaning."""
    metrics_expr = f"""
        inline(transform(array({plain_text("text")}), prose -> named_struct(
            'raw_length', length(text),
            'text_length', length(prose),
            'unclosed_length', {unclosed_template_length("text")},
            'residue_count', {" + ".join(count_occurrences("prose", token) for token in _RESIDUAL_MARKUP)})))"""
    return (
        select_articles(pages)
        .selectExpr("page_id", "title", metrics_expr)
        .filter("text_length = 0 OR unclosed_length > 0 OR residue_count > 0")
    )


def redirect_audit(
    redirects: DataFrame,
    articles: DataFrame,
    link_rows: DataFrame,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Classify each distinct redirect as ``self``, ``double``, ``ok`` or ``no_article``.

    Also reports how often it occurs, whether its source has conflicting destinations, and how many
    links use it. Each input is reduced to one row per key before it is joined.
    """
    pairs = redirects.groupBy("source", "destination").agg(F.expr("count(*) AS copies"))
    pairs = materialize_if_large(pairs, "redirects").withColumn(
        "url", F.expr(strip_fragment("destination"))
    )
    link_counts = link_rows.groupBy(F.col("target").alias("source")).count()
    sources = pairs.groupBy("source").agg(F.expr("count(*) > 1 AS has_conflict"))
    chained_destinations = sources.selectExpr(
        "source AS destination", "true AS leads_on"
    )
    article_urls = articles.selectExpr(
        f"{page_url('title', prefix)} AS url", "true AS is_article"
    )

    audited = HotKeys(pairs, "source").join(
        pairs, sources.join(link_counts, "source", "left")
    )
    audited = HotKeys(pairs, "destination").join(audited, chained_destinations, "left")
    audited = HotKeys(pairs, "url").join(audited, article_urls.distinct(), "left")
    return audited.selectExpr(
        "source",
        "destination",
        """CASE WHEN destination = source THEN 'self' WHEN leads_on THEN 'double'
                WHEN is_article THEN 'ok' ELSE 'no_article' END AS status""",
        "copies",
        "has_conflict",
        "coalesce(count, 0) AS link_count",
    )


def _page_summary_expr(page: str) -> str:
    """Build the SQL struct used to compare pages, with the text reduced to a length and SHA-256."""
    return f"""(
        {page}.title AS title, {page}.redirect AS redirect,
        coalesce(length({page}.wikitext), 0) AS length,
        coalesce(unhex(sha2({page}.wikitext, 256)), X'') AS digest)"""


def pair_page_summaries(versions: DataFrame) -> DataFrame:
    """Return each page's ``old`` and ``new`` summary; ``is_unclear`` flags conflicts in a dump."""
    side_filters = {"old": "NOT is_new", "new": "is_new"}
    min_exprs, max_exprs = (
        {
            side: f"{agg_func}(summary) FILTER (WHERE {predicate})"
            for side, predicate in side_filters.items()
        }
        for agg_func in ("min", "max")
    )
    conflict_expr = " OR ".join(
        f"NOT {min_exprs[side]} <=> {max_exprs[side]}" for side in side_filters
    )
    return (
        versions.selectExpr(
            "page_id", "is_new", f"{_page_summary_expr('page')} AS summary"
        )
        .groupBy("page_id")
        .agg(
            *(F.expr(min_exprs[side]).alias(side) for side in side_filters),
            F.expr(f"{conflict_expr} AS is_unclear"),
        )
    )


def dump_diff(old_pages: DataFrame, new_pages: DataFrame) -> DataFrame:
    """List the pages added, removed, renamed, redirected or edited between two dumps.

    If a dump has duplicate rows for a page, the minimum (title, redirect, wikitext) is used. Only
    summaries are shuffled. The dumps are re-read only if duplicates conflict, to fetch the texts of
    just those pages.
    """
    page_expr = "(title, redirect, wikitext) AS page"
    versions = old_pages.selectExpr("page_id", "false AS is_new", page_expr).union(
        new_pages.selectExpr("page_id", "true", page_expr)
    )
    table = ScratchTable("changed-pages")
    changed = pair_page_summaries(versions).filter("is_unclear OR NOT old <=> new")
    changed = table.save(changed, unclear=F.expr("count_if(is_unclear)"))
    pairs = changed.filter("NOT is_unclear").drop("is_unclear")
    if table.metrics["unclear"]:
        deduplicated = (
            versions.join(
                changed.filter("is_unclear").select("page_id"), "page_id", "left_semi"
            )
            .groupBy("page_id")
            .agg(
                F.expr("min(page) FILTER (WHERE NOT is_new) AS old"),
                F.expr("min(page) FILTER (WHERE is_new) AS new"),
            )
        )
        summary_exprs = (
            f"IF({side} IS NULL, NULL, {_page_summary_expr(side)})"
            for side in ("old", "new")
        )
        pairs = pairs.union(
            deduplicated.filter("NOT old <=> new").selectExpr("page_id", *summary_exprs)
        )
    return pairs.selectExpr(
        "page_id",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN old.title != new.title THEN 'renamed'
                WHEN NOT old.redirect <=> new.redirect THEN 'redirected'
                ELSE 'edited' END AS change_type""",
        "old.title AS old_title",
        "new.title AS new_title",
        "bigint(coalesce(new.length, 0) - coalesce(old.length, 0)) AS length_change",
    )
