"""Queries that apply, resolve and audit redirects."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.operators import audits, redirect_chains, redirects
from linkcorpus.queries.tables import (
    LINKS_CTE,
    REDIRECT_LOOKUP_CTE,
    PREFIX,
    table,
    tables,
)

RESOLVED_LINKS_SQL = """
SELECT title, pos, coalesce(destination, target) AS target, start, stop
FROM link_rows LEFT JOIN redirects ON target = source"""


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve links by one hop, with one row per matching redirect. Unmatched links are kept."""
    return redirects.resolve_links(*tables(spark, data_dir, "link_rows", "redirects"))


REDIRECTED_ARTICLES_SQL = f"""
WITH {LINKS_CTE},
moved AS (
    SELECT title, coalesce(destination, target) AS target, start, stop
    FROM links LEFT JOIN redirects ON target = source),
pooled AS (
    SELECT title, list(struct_pack(target, start, stop)
                       ORDER BY start NULLS FIRST, stop NULLS FIRST, target NULLS FIRST) AS links
    FROM moved GROUP BY title)
SELECT article_id, title, text, pooled.links FROM articles JOIN pooled USING (title)"""


def apply_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that have links, with each target resolved by one redirect hop."""
    return redirects.apply_redirects(*tables(spark, data_dir, "articles", "redirects"))


LIVE_LINKS_SQL = f"""
WITH {LINKS_CTE}, {REDIRECT_LOOKUP_CTE},
moved AS (
    SELECT article_id, pos, coalesce(destination, target) AS target, start, stop
    FROM links LEFT JOIN lookup ON target = source),
alive AS (
    SELECT article_id, list(struct_pack(target, start, stop) ORDER BY pos) AS links
    FROM moved WHERE target IN (SELECT '{PREFIX}' || title FROM articles) GROUP BY article_id)
SELECT article_id, title, text, coalesce(alive.links, []) AS links
FROM articles LEFT JOIN alive USING (article_id)"""


def prune_dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles, keeping only links that resolve to an article in the corpus."""
    return redirects.prune_dead_links(
        *tables(spark, data_dir, "articles", "redirects"), PREFIX
    )


REDIRECT_AUDIT_SQL = f"""
SELECT source, destination,
       CASE WHEN destination = source THEN 'self'
            WHEN destination IN (SELECT source FROM redirects) THEN 'double'
            WHEN split_part(destination, '#', 1) IN (SELECT '{PREFIX}' || title FROM articles)
                THEN 'ok'
            ELSE 'no_article' END AS status,
       copies, count(*) OVER (PARTITION BY source) > 1 AS has_conflict,
       (SELECT count(*) FROM link_rows WHERE target = source) AS link_count
FROM (SELECT source, destination, count(*) AS copies FROM redirects GROUP BY ALL)"""


def redirect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, conflict flag and inbound link count of each distinct redirect."""
    inputs = tables(spark, data_dir, "redirects", "articles", "link_rows")
    return audits.redirect_audit(*inputs, PREFIX)


_REDIRECT_PATHS_CTE = """
walks(source, url, seen) AS (
    SELECT source, destination, [source] FROM steps
    UNION ALL
    SELECT walks.source, steps.destination, list_append(seen, url)
    FROM walks JOIN steps ON url = steps.source WHERE NOT list_contains(seen, url)),
ends AS (
    SELECT source, url AS final_target, len(seen)::INT AS hops, url IS NULL AS never_ends
    FROM steps LEFT JOIN (FROM walks WHERE url NOT IN (SELECT source FROM steps)) USING (source))"""

RESOLVED_REDIRECT_CHAINS_SQL = f"WITH RECURSIVE {REDIRECT_LOOKUP_CTE}, steps AS (FROM lookup), {_REDIRECT_PATHS_CTE} FROM ends"


def resolve_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging chains that lead into a cycle."""
    return redirect_chains.resolve_redirect_chains(table(spark, data_dir, "redirects"))


FINAL_LINKS_SQL = f"""
WITH RECURSIVE {REDIRECT_LOOKUP_CTE},
steps AS (SELECT source, split_part(destination, '#', 1) AS destination FROM lookup), {_REDIRECT_PATHS_CTE}
SELECT title, pos, coalesce(final_target || target[length(source) + 1:], target) AS target,
       start, stop, CASE WHEN source IS NULL THEN 0 ELSE hops END AS hops
FROM link_rows LEFT JOIN ends ON source = split_part(target, '#', 1)"""


def apply_final_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each link through its full redirect chain, ignoring URL fragments when matching."""
    return redirect_chains.apply_final_redirects(
        *tables(spark, data_dir, "link_rows", "redirects")
    )
