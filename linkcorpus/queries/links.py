"""Queries that analyze the link targets of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.operators import link_reports, sketches
from linkcorpus.queries.tables import (
    LINKS_CTE,
    REDIRECT_LOOKUP_CTE,
    PREFIX,
    RESOLVED_CTE,
    table,
    tables,
)
from linkcorpus.runtime.scratch import scratch_path, write_and_read

TARGET_LINK_COUNTS_SQL = f"""
WITH {RESOLVED_CTE}
SELECT target, count(*) AS link_count, count(DISTINCT title) AS title_count,
       count(*) FILTER (target <> written) AS redirected_count,
       count(*) / sum(count(*)) OVER () AS link_share
FROM resolved WHERE starts_with(target, '{PREFIX}') GROUP BY target"""


def target_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound links to each wiki page after resolving redirects."""
    link_rows, redirects = tables(spark, data_dir, "link_rows", "redirects")
    return link_reports.target_link_counts(link_rows, redirects, PREFIX)


BACKLINK_INDEX_SQL = f"""
WITH {RESOLVED_CTE}
SELECT target, block_no, list(title ORDER BY title) AS titles
FROM (SELECT target, title,
             ((row_number() OVER (PARTITION BY target ORDER BY title) - 1) // 500)::INT AS block_no
      FROM (SELECT DISTINCT target, title FROM resolved WHERE starts_with(target, '{PREFIX}')))
GROUP BY target, block_no"""


def backlink_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write and return an index of the articles that link to each page."""
    link_rows, redirects = tables(spark, data_dir, "link_rows", "redirects")
    index = link_reports.backlink_index(link_rows, redirects, PREFIX)
    return write_and_read(index, path or scratch_path(spark, "backlinks"))


WANTED_PAGES_SQL = f"""
WITH {LINKS_CTE}, {REDIRECT_LOOKUP_CTE},
demand AS (
    SELECT article_id, title, split_part(coalesce(destination, target), '#', 1) AS url,
           url[{len(PREFIX) + 1}:] AS wanted_title
    FROM links LEFT JOIN lookup ON split_part(target, '#', 1) = source)
SELECT wanted_title, count(*) AS link_count, count(DISTINCT article_id) AS article_count,
       min(title) AS first_title
FROM demand
WHERE starts_with(url, '{PREFIX}') AND url NOT IN (SELECT source FROM redirects)
  AND wanted_title <> '' AND wanted_title NOT IN (SELECT title FROM articles)
  AND NOT EXISTS (FROM wiki_namespaces
                  WHERE ns_name <> '' AND starts_with(wanted_title, ns_name || ':'))
GROUP BY wanted_title"""


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article titles that are linked to but do not exist."""
    inputs = tables(spark, data_dir, "articles", "redirects", "wiki_namespaces")
    return link_reports.wanted_pages(*inputs, PREFIX)


EXTERNAL_HOSTS_SQL = f"""
WITH external AS (
    SELECT title, target, count(*) OVER (PARTITION BY target) AS uses,
           translate(regexp_split_to_array(target, '[/?#:]')[1],
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM link_rows WHERE NOT starts_with(target, '{PREFIX}'))
SELECT host, count(*) AS link_count, count(DISTINCT title) AS title_count,
       count(DISTINCT target) AS address_count,
       first(target ORDER BY uses DESC, target) AS top_address
FROM external WHERE host <> '' GROUP BY host"""


def external_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the external links in the corpus by host."""
    return link_reports.external_link_hosts(table(spark, data_dir, "link_rows"), PREFIX)


def approx_linking_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles that link to each target."""
    return sketches.approx_linking_titles(table(spark, data_dir, "link_rows"))
