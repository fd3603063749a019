"""Tests for searching a persisted index, using synthetic articles."""

from linkcorpus.operators.search import search_articles, write_search_index
from linkcorpus.schemas import ARTICLE, REDIRECT
from tests.support.comparing import assert_same_rows


def test_search_matches_inbound_anchor_text(spark, tmp_path):
    articles = [
        (1, "Cat", "A small hunter.", []),
        (2, "Dog", "It chases a Kitty all day and night.", [("W/Puss", 12, 17)]),
        (3, "Mouse", "It flees the kitty, that hunter.", [("W/Cat", 13, 18)]),
        (4, "Void", None, None),
    ]
    redirects = spark.createDataFrame([("W/Puss", "W/Cat")], REDIRECT)
    for rows in (articles[3:], articles):
        corpus = spark.createDataFrame(rows, ARTICLE)
        index = write_search_index(corpus, redirects, str(tmp_path), "W/")
    queries = [("a", "KITTY kitty"), ("b", "dog's night"), ("c", "?"), ("d", None)]
    results = search_articles(
        index, spark.createDataFrame(queries, ["query_id", "query"]), count=2
    )
    assert_same_rows(results.drop("score"), [("a", 1, 1), ("a", 3, 2), ("b", 2, 1)])
