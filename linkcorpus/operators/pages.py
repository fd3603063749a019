"""Split parsed pages into articles and redirects, and convert article markup to plain text."""

from pyspark.sql import DataFrame

from linkcorpus.functions.titles import canonical_title, page_url
from linkcorpus.operators.cleaning import clean_wikitext
from linkcorpus.operators.links import extract_link_spans
from linkcorpus.schemas import ARTICLE_NAMESPACE, DEFAULT_PREFIX

IS_ARTICLE = f"ns = '{ARTICLE_NAMESPACE}' AND redirect IS NULL AND wikitext != ''"


def select_articles(pages: DataFrame) -> DataFrame:
    """Select non-empty, non-redirect main-namespace pages and rename ``wikitext`` to ``text``."""
    return (
        pages.filter(IS_ARTICLE)
        .drop("ns", "redirect")
        .withColumnRenamed("wikitext", "text")
    )


def redirect_urls(prefix: str) -> tuple[str, str]:
    """Return SQL expressions for the ``source`` and ``destination`` URLs of a redirect page."""
    return page_url("title", prefix), page_url(canonical_title("redirect"), prefix)


def select_redirects(pages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return one row of ``source, destination`` URLs per redirect page in any namespace."""
    source, destination = redirect_urls(prefix)
    return pages.filter("redirect IS NOT NULL").selectExpr(
        f"{source} AS source", f"{destination} AS destination"
    )


def convert_markup(
    rows: DataFrame, column: str = "text", prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Convert a column of markup to plain text and add its ``links``."""
    return extract_link_spans(
        clean_wikitext(rows, column, keep_marks=True), column, prefix
    )


def build_articles(pages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Convert article pages to plain ``text`` and ``links``, without a shuffle."""
    return convert_markup(select_articles(pages), prefix=prefix)


def convert_pages(pages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Like :func:`build_articles`, but keep non-article pages, with null text and no links.

    This allows both articles and redirects to be built in a single pass over the pages.
    """
    with_text = pages.selectExpr("*", f"IF({IS_ARTICLE}, wikitext, NULL) AS text")
    return convert_markup(with_text.drop("wikitext"), prefix=prefix)


def article_records(articles: DataFrame) -> DataFrame:
    """Project articles to the published schema: ``title, text, links``, with links never null."""
    link_expr = (
        "named_struct('target', link.target, 'start', link.start, 'stop', link.stop)"
    )
    links_expr = f"transform(links, link -> {link_expr})"
    return articles.selectExpr(
        "title", "text", f"coalesce({links_expr}, array()) AS links"
    )
