"""Resolve link targets one hop through a redirect table of ``source, destination`` URLs.

Targets are matched exactly, so a link with a ``#fragment`` matches no redirect. A popular target
can account for a large share of all links, so every lookup here is a skew join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.titles import page_url
from linkcorpus.operators.links import (
    attach_links,
    collect_links,
    hot_targets,
    unnest_links,
)
from linkcorpus.runtime.skew import HotKeys, skew_join
from linkcorpus.schemas import DEFAULT_PREFIX


def build_redirect_lookup(redirects: DataFrame) -> DataFrame:
    """Deduplicate redirects by source, keeping the lexicographically smallest destination."""
    return redirects.groupBy("source").agg(F.min("destination").alias("destination"))


def resolve_links(
    link_rows: DataFrame, redirects: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Replace each redirected ``target`` with its destination, one row per matching redirect.

    Pass the ``hot`` targets if they are known, or cheaper to detect outside ``link_rows``.
    """
    lookup = redirects.selectExpr("source AS target", "destination AS _destination")
    return (
        (hot or HotKeys(link_rows, "target"))
        .join(link_rows, lookup, "left")
        .withColumn("target", F.coalesce("_destination", "target"))
        .select(*link_rows.columns)
    )


def follow_redirects(
    link_rows: DataFrame, redirects: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Like :func:`resolve_links`, but deduplicate redirects first to keep one row per link."""
    return resolve_links(link_rows, build_redirect_lookup(redirects), hot)


def apply_redirects(
    articles: DataFrame, redirects: DataFrame, keep_linkless: bool = False
) -> DataFrame:
    """Apply redirects to all links in a corpus, leaving text and spans unchanged.

    Articles are keyed by title, so those with the same title each get their combined links.
    Articles without links are dropped unless ``keep_linkless``. Only the final join carries text.
    """
    link_rows = articles.selectExpr("title", "inline(links)")
    resolved = resolve_links(link_rows, redirects, hot_targets(articles))
    link_lists = collect_links(resolved, order="(start, stop)")
    return attach_links(articles, link_lists, keep_linkless=keep_linkless)


def retarget_articles(articles: DataFrame, redirects: DataFrame, key: str) -> DataFrame:
    """Resolve link targets and change nothing else. ``key`` must be unique per article."""
    link_rows = unnest_links(articles.select(key, "links"))
    link_lists = collect_links(
        follow_redirects(link_rows, redirects, hot_targets(articles)), key
    )
    return attach_links(
        articles, link_lists, key, keep_linkless=True, key_is_unique=True
    )


def build_target_lookup(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """List every ``target`` that resolves to one of the pages, directly or through one redirect.

    ``pages`` has one row per ``url``; its columns are kept. Joining links to this lookup
    resolves and validates them in one step.
    """
    lookup = build_redirect_lookup(redirects).selectExpr(
        "source AS target", "destination AS url"
    )
    sources = redirects.selectExpr("source AS target")
    direct_targets = pages.withColumn("target", F.col("url")).join(
        sources, "target", "left_anti"
    )
    return direct_targets.unionByName(skew_join(lookup, pages, "url"))


def prune_dead_links(
    articles: DataFrame, redirects: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Keep only the links that point to an article in the corpus, with their resolved target."""
    urls = articles.selectExpr(f"{page_url('title', prefix)} AS url").distinct()
    link_rows = unnest_links(articles.select("article_id", "links"))
    valid_links = hot_targets(articles).join(
        link_rows, build_target_lookup(urls, redirects)
    )
    link_lists = collect_links(
        valid_links.withColumn("target", F.col("url")), "article_id"
    )
    return attach_links(
        articles, link_lists, "article_id", keep_linkless=True, key_is_unique=True
    )
