"""Queries that publish, load, reshape and profile a converted corpus."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.operators import links, pages, sections, sketches
from linkcorpus.plans import loading
from linkcorpus.queries.tables import LINKS_CTE, table
from linkcorpus.runtime.scratch import scratch_path
from linkcorpus.runtime.sizes import spread
from linkcorpus.sources import corpus

ARTICLE_RECORDS_SQL = "SELECT title, text, coalesce(links, []) AS links FROM articles"


def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles in the published record schema."""
    return pages.article_records(table(spark, data_dir, "articles"))


def to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each article as one line of JSON."""
    return corpus.to_json_lines(table(spark, data_dir, "articles"))


def write_articles(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the articles as gzipped JSON Lines and read them back."""
    path = path or scratch_path(spark, "articles")
    corpus.write_articles(spread(table(spark, data_dir, "articles")), path)
    return corpus.read_articles(spark, path)


def load_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid JSON lines as articles, quarantine the rest and return each line's status."""
    output_dir = output_dir or scratch_path(spark, "loaded-corpus")
    lines = spread(table(spark, data_dir, "corpus_lines"))
    return loading.load_corpus(
        lines, f"{output_dir}/articles", f"{output_dir}/quarantine"
    )


LINK_OCCURRENCES_SQL = f"WITH {LINKS_CTE} SELECT * EXCLUDE (text) FROM links"


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per link in the corpus, with its anchor text."""
    return links.explode_links(table(spark, data_dir, "articles"))


LINK_LISTS_SQL = """
SELECT title, list(struct_pack(target, start, stop) ORDER BY pos, target, start, stop) AS links
FROM link_rows GROUP BY title"""


def collect_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate link rows into one ordered list per title."""
    return links.collect_links(spread(table(spark, data_dir, "link_rows"), "title"))


ARTICLES_WITH_LINK_LISTS_SQL = f"""
SELECT article_id, title, text, lists.links
FROM articles JOIN ({LINK_LISTS_SQL}) AS lists USING (title)"""


def attach_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each article's links with the aggregated link rows, joining on title."""
    return links.attach_links(
        table(spark, data_dir, "articles"), collect_links(spark, data_dir)
    )


ARTICLE_LEADS_SQL = r"""
SELECT article_id, title, lead_text,
       coalesce(list_filter(links, lambda link: link.target IS NOT NULL AND 0 <= link.start
           AND link.start < link.stop AND link.stop <= length(lead_text)), []) AS links
FROM (SELECT *, split_part(text, e'\n\n', 1) AS lead_text FROM articles)
WHERE lead_text <> ''"""


def article_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first paragraph of each article and the links within it."""
    return sections.article_leads(table(spark, data_dir, "articles"))


def approx_article_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of text length and link count per article."""
    return sketches.approx_article_quantiles(table(spark, data_dir, "articles"))
