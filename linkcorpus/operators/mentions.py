"""Derive mention, anchor and entity statistics from a corpus's links for entity linking.

A *mention* is an internal link with a valid, non-empty span. Its *anchor* is the text of that
span and its *entity* is the target page after one redirect hop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.text import tokenize
from linkcorpus.functions.titles import is_page_url, page_title, page_url
from linkcorpus.operators.links import explode_links, hot_targets
from linkcorpus.operators.redirects import follow_redirects
from linkcorpus.runtime.scratch import materialize, materialize_if_large
from linkcorpus.runtime.skew import (
    HotKeys,
    top_n_per_group,
    add_group_row_numbers,
    skew_join,
)
from linkcorpus.schemas import DEFAULT_PREFIX


def unresolved_mentions(
    articles: DataFrame, prefix: str = DEFAULT_PREFIX, context_chars: int | None = None
) -> DataFrame:
    """Return the rows of ``explode_links`` that are mentions, without resolving redirects."""
    links = explode_links(articles.select("article_id", "text", "links"), context_chars)
    return links.filter(f"{is_page_url('target', prefix)} AND anchor IS NOT NULL")


def mentions(
    articles: DataFrame,
    redirects: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    context_chars: int | None = None,
) -> DataFrame:
    """Return one row per mention, with its target resolved to an ``entity``."""
    unresolved = unresolved_mentions(articles, prefix, context_chars)
    resolved = follow_redirects(unresolved, redirects, hot_targets(articles))
    return resolved.withColumnRenamed("target", "entity")


def mention_contexts(
    articles: DataFrame,
    redirects: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    context_chars: int = 100,
) -> DataFrame:
    """Return every mention with up to ``context_chars`` characters of its line on each side."""
    return mentions(articles, redirects, prefix, context_chars).select(
        "article_id", "pos", "entity", "anchor", "left_context", "right_context"
    )


def anchor_target_counts(
    articles: DataFrame, redirects: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Count mentions per anchor and entity, with the entity's share and rank for that anchor."""
    counts = materialize_if_large(
        mentions(articles, redirects, prefix)
        .groupBy("anchor", "entity")
        .agg(
            F.expr("count(*) AS link_count"),
            F.expr("count(DISTINCT article_id) AS article_count"),
        ),
        "anchor-counts",
    )
    totals = counts.groupBy("anchor").agg(F.expr("sum(link_count) AS anchor_total"))
    ranked = add_group_row_numbers(
        counts, "anchor", [F.desc("link_count"), "entity"], "entity_rank"
    )
    return (
        HotKeys(counts, "anchor")
        .join(ranked, totals)
        .selectExpr(
            *counts.columns, "link_count / anchor_total AS commonness", "entity_rank"
        )
    )


def entity_aliases(
    articles: DataFrame, redirects: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """List all aliases of each article: its title, its redirects and the anchors linking to it."""
    from_titles = articles.selectExpr(
        f"{page_url('title', prefix)} AS url",
        "replace(title, '_', ' ') AS alias",
        "'title' AS kind",
    )
    from_redirects = redirects.selectExpr(
        "destination",
        f"replace({page_title('source', prefix)}, '_', ' ')",
        "'redirect'",
    )
    from_anchors = mentions(articles, redirects, prefix).selectExpr(
        "entity", "anchor", "'anchor'"
    )
    aliases = (
        from_titles.union(from_redirects)
        .union(from_anchors)
        .groupBy("url", "alias")
        .agg(
            F.expr("bool_or(kind = 'title') AS is_title"),
            F.expr("bool_or(kind = 'redirect') AS is_redirect"),
            F.expr("count_if(kind = 'anchor') AS anchor_count"),
        )
    )
    article_urls = from_titles.select("url").distinct()
    return skew_join(
        materialize_if_large(aliases, "aliases"), article_urls, "url", "left_semi"
    ).selectExpr(
        f"{page_title('url', prefix)} AS title",
        "alias",
        "is_title",
        "is_redirect",
        "anchor_count",
    )


def explode_context_terms(contexts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode mention contexts into one row per lowercase ``term``, with ``passthrough_cols``."""
    tokens_expr = tokenize("concat(left_context, ' ', right_context)")
    return contexts.selectExpr(
        *passthrough_cols, f"explode({tokens_expr}) AS word"
    ).selectExpr(*passthrough_cols, "lower(word) AS term")


def entity_context_terms(
    articles: DataFrame,
    redirects: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` mention context terms for each entity, ranked by TF-IDF."""
    contexts = mention_contexts(articles, redirects, prefix)
    term_counts = materialize(
        explode_context_terms(contexts, "entity")
        .groupBy("entity", "term")
        .agg(F.expr("count(*) AS term_count")),
        "entity-terms",
    )
    doc_frequencies = term_counts.groupBy("term").agg(
        F.expr("count(*) AS entity_count")
    )
    total_entities = term_counts.agg(F.count_distinct("entity")).scalar()
    scored = skew_join(term_counts, doc_frequencies, "term").withColumn(
        "score", F.col("term_count") * F.log(total_entities / F.col("entity_count"))
    )
    # Treat scores that are equal to nine decimal places as ties.
    order = [F.expr("rint(score * 1e9)").desc(), "term"]
    return top_n_per_group(scored, ["entity"], order, top_n, "term_rank").select(
        "entity", "term_rank", "term", "term_count", "entity_count", "score"
    )
