"""Queries that parse, classify, convert and profile wiki pages."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.graph import categories
from linkcorpus.operators import audits, page_metadata, pages, sections
from linkcorpus.operators import tables as wiki_tables
from linkcorpus.plans.conversion import EXPORTED_ARTICLE_SCHEMA, process_exports
from linkcorpus.plans.corpus_store import CorpusStore
from linkcorpus.plans.page_store import PageStore
from linkcorpus.queries.tables import LATEST_EDITS_CTE, PREFIX, table, tables
from linkcorpus.runtime.scratch import scratch_path
from linkcorpus.runtime.sizes import spread
from linkcorpus.sources import page_xml
from linkcorpus.sources.corpus import read_articles


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export and return its status and, if valid, its page fields."""
    exports_df = table(spark, data_dir, "page_exports").select("export_id", "page_xml")
    return page_xml.parse_pages(spread(exports_df), strict=False).drop("page_xml")


def process_exports_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the exports to a corpus, quarantine malformed ones, and read the corpus back."""
    output_dir = output_dir or scratch_path(spark, "exports")
    exports_df = spread(table(spark, data_dir, "page_exports"))
    process_exports(
        exports_df, f"{output_dir}/articles", f"{output_dir}/quarantine", PREFIX
    )
    return read_articles(spark, f"{output_dir}/articles", EXPORTED_ARTICLE_SCHEMA)


ARTICLE_PAGES_SQL = """
SELECT page_id, title, wikitext AS text
FROM wiki_pages WHERE ns = '0' AND redirect IS NULL AND wikitext <> ''"""


def select_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article pages with their raw markup."""
    return pages.select_articles(table(spark, data_dir, "wiki_pages"))


def select_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and destination URL of each redirect page."""
    return pages.select_redirects(table(spark, data_dir, "wiki_pages"), PREFIX)


def build_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert articles to plain text with the target and span of each link."""
    return pages.build_articles(spread(table(spark, data_dir, "wiki_pages")), PREFIX)


def article_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article into plain-text sections with link spans."""
    return sections.article_sections(
        spread(table(spark, data_dir, "wiki_pages")), PREFIX
    )


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories assigned to each page."""
    return page_metadata.category_members(table(spark, data_dir, "wiki_pages"))


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each category, with their depth."""
    return categories.category_ancestors(table(spark, data_dir, "wiki_pages"))


def template_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the templates used in articles and how much text is lost by stripping each one."""
    return page_metadata.template_usage(spread(table(spark, data_dir, "wiki_pages")))


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article table cells, by table and row, with plain-text values and links."""
    return wiki_tables.table_cells(
        spread(table(spark, data_dir, "wiki_pages"), "page_id"), PREFIX
    )


def template_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract infobox, citation and other template fields, with plain-text values and links."""
    return page_metadata.template_fields(
        spread(table(spark, data_dir, "wiki_pages")), PREFIX
    )


LANGUAGE_LINKS_SQL = r"""
WITH blocks AS (
    SELECT page_id, title,
           regexp_extract(wikitext, '(\n\[\[[a-z]{2}[\pL\pN_-]*:[^:\]]+\]\])+\n?$')
               .regexp_extract_all('\n\[\[([^\]]+)\]\]', 1) AS items
    FROM wiki_pages WHERE ns = '0' AND redirect IS NULL)
SELECT page_id, (generate_subscripts(items, 1) - 1)::INT AS pos, title,
       split_part(unnest(items), ':', 1) AS lang_code,
       split_part(unnest(items), ':', 2) AS foreign_title
FROM blocks"""


def language_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's titles in other languages."""
    return page_metadata.language_links(table(spark, data_dir, "wiki_pages"))


NAMESPACE_CENSUS_SQL = """
SELECT ns, any_value(ns_name) AS ns_name, count(page_id) AS page_count,
       count(redirect) AS redirect_count,
       count(page_id) - count(redirect) - count(size) AS empty_count,
       count(size) AS text_count, coalesce(sum(size), 0)::BIGINT AS total_length,
       max(size)::INT AS max_length
FROM (SELECT *, CASE WHEN redirect IS NULL THEN nullif(length(wikitext), 0) END AS size
      FROM wiki_pages)
FULL JOIN wiki_namespaces USING (ns)
GROUP BY ns"""


def namespace_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page counts by type and text length statistics for each namespace."""
    return audits.count_pages_by_namespace(
        *tables(spark, data_dir, "wiki_pages", "wiki_namespaces")
    )


def markup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that are empty, truncated or still contain markup after cleaning."""
    return audits.markup_audit(spread(table(spark, data_dir, "wiki_pages")))


MERGED_PAGES_SQL = f"""
WITH {LATEST_EDITS_CTE}
SELECT page_id, title, ns, redirect, wikitext, rev_id FROM newest WHERE NOT is_deleted
UNION ALL
SELECT page_id, title, ns, redirect, wikitext, NULL
FROM wiki_pages ANTI JOIN newest USING (page_id)"""


def merge_page_edits(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Create a page store, merge the edits in daily batches, and return the final snapshot."""
    store = PageStore(spark, path or scratch_path(spark, "pages"))
    store.create(table(spark, data_dir, "wiki_pages"))
    store.merge_daily(table(spark, data_dir, "page_edits"))
    return store.pages()


def refresh_articles(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Create a corpus store from the pages, apply the edits, and return a per-article report."""
    store = CorpusStore(spark, path or scratch_path(spark, "corpus"), PREFIX)
    store.create(table(spark, data_dir, "wiki_pages"))
    return store.report(store.refresh(table(spark, data_dir, "page_edits")))
