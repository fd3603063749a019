"""Input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus import schemas

PREFIX = "https://wiki.example/wiki/"
"""The URL prefix of wiki pages in these tables."""

SCHEMAS = {
    "page_exports": schemas.PAGE_EXPORT,
    "wiki_pages": schemas.PAGE,
    "page_edits": schemas.PAGE_EDIT,
    "articles": schemas.ARTICLE,
    "article_labels": schemas.ARTICLE_LABEL,
    "redirects": schemas.REDIRECT,
    "link_rows": schemas.LINK_ROW,
    "corpus_lines": schemas.CORPUS_LINE,
    "tagged_texts": schemas.TAGGED_TEXT,
    "wiki_namespaces": schemas.NAMESPACE,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [table(spark, data_dir, name) for name in names]


REDIRECT_LOOKUP_CTE = "lookup AS (SELECT source, min(destination) AS destination FROM redirects GROUP BY 1)"

LINKS_CTE = """
links AS (
    SELECT article_id, title, text, (place - 1)::INT AS pos, link.target, link.start, link.stop,
           CASE WHEN 0 <= link.start AND link.start < link.stop AND link.stop <= length(text)
                THEN substring(text, link.start + 1, link.stop - link.start) END AS anchor
    FROM (SELECT *, unnest(links) AS link, generate_subscripts(links, 1) AS place FROM articles))"""

RESOLVED_CTE = f"""{REDIRECT_LOOKUP_CTE},
resolved AS (
    SELECT title, pos, target AS written, coalesce(destination, target) AS target
    FROM link_rows LEFT JOIN lookup ON target = source)"""

LATEST_EDITS_CTE = """
newest AS (
    SELECT * FROM page_edits
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY edited_at DESC, rev_id DESC) = 1)"""
