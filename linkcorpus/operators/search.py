"""Full-text search that indexes each article by its own text and its inbound anchor text.

Terms are lowercase alphanumeric tokens. Weights are BM25 with k1 = 1.2 and b = 0.75.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.text import tokenize
from linkcorpus.functions.titles import page_url
from linkcorpus.operators.mentions import mentions
from linkcorpus.runtime.scratch import (
    ScratchTable,
    materialize,
    scratch_scope,
    write_and_read,
)
from linkcorpus.runtime.skew import HotKeys, top_n_per_group, skew_join
from linkcorpus.schemas import DEFAULT_PREFIX


def _postings(articles: DataFrame, redirects: DataFrame, prefix: str) -> DataFrame:
    """Build one posting per term and article, with term counts and ``positions``."""
    text_terms = articles.selectExpr(
        "article_id", f"posexplode({tokenize('text')}) AS (place, word)"
    )
    # Aggregate anchor terms before joining to articles, since a page can have many inbound links.
    anchor_terms = materialize(
        mentions(articles, redirects, prefix)
        .selectExpr("entity", f"explode({tokenize('anchor')}) AS word")
        .groupBy("entity", F.expr("lower(word) AS term"))
        .agg(F.expr("count(*) AS uses")),
        "anchor-terms",
    )
    pages = articles.selectExpr(f"{page_url('title', prefix)} AS entity", "article_id")
    anchor_terms = skew_join(anchor_terms, pages, "entity")
    return (
        text_terms.selectExpr(
            "article_id", "lower(word) AS term", "place", "0L AS uses"
        )
        .union(anchor_terms.selectExpr("article_id", "term", "NULL", "uses"))
        .groupBy("term", "article_id")
        .agg(
            F.expr("count(place) AS text_count"),
            F.expr("sum(uses) AS anchor_count"),
            F.expr("sort_array(collect_list(place)) AS positions"),
        )
    )


def write_search_index(
    articles: DataFrame, redirects: DataFrame, path: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Write and return an inverted index keyed by ``term`` and ``article_id``.

    Overwrites any existing index. Each row has ``text_count``, ``anchor_count``, ``positions``,
    ``article_count`` (document frequency) and ``weight``. Articles with the same title share its
    anchors. Files are range-partitioned by term so that a search can skip most of them.
    """
    term_freq = "(text_count + anchor_count)"
    num_articles = articles.count()
    with scratch_scope(articles.sparkSession):
        table = ScratchTable("postings")
        postings = table.save(
            _postings(articles, redirects, prefix), uses=F.expr(f"sum{term_freq}")
        )
        avg_doc_length = (table.metrics["uses"] or 1) / max(num_articles, 1)
        doc_lengths = postings.groupBy("article_id").agg(
            F.expr(f"sum{term_freq} AS length")
        )
        doc_freqs = postings.groupBy("term").agg(F.expr("count(*) AS article_count"))
        idf = (
            f"ln(1 + ({num_articles} - article_count + 0.5D) / (article_count + 0.5D))"
        )
        length_norm = f"1.2D * (0.25D + 0.75D * length / {avg_doc_length}D)"
        index = skew_join(postings, doc_lengths, "article_id")
        index = (
            HotKeys(postings, "term")
            .join(index, doc_freqs)
            .selectExpr(
                *postings.columns,
                "article_count",
                f"{idf} * 2.2D * {term_freq} / ({term_freq} + {length_norm}) AS weight",
            )
        )
        sort_keys = ("term", "article_id")
        return write_and_read(
            index.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), path
        )


def search_articles(index: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` articles by ``score`` for each ``query_id`` and ``query``."""
    terms = queries.selectExpr("query_id", f"explode({tokenize('query')}) AS word")
    terms = materialize(
        terms.selectExpr("query_id", "lower(word) AS term").distinct(), "terms"
    )
    scores = skew_join(index, terms, "term").groupBy("query_id", "article_id")
    scores = scores.agg(F.expr("round(sum(weight), 9) AS score"))
    return top_n_per_group(
        scores, ["query_id"], [F.desc("score"), "article_id"], count, "rank"
    )
