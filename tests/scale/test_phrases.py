"""Tests that phrase matching does not shuffle every token in the input texts."""

from linkcorpus.operators.phrases import find_phrase_occurrences
from linkcorpus.runtime import skew
from tests.support.comparing import assert_same_rows
from tests.support.sessions import shuffle_totals


def test_tokens_that_do_not_start_a_phrase_are_not_shuffled(
    spark, tmp_path, as_if_large
):
    text = " ".join(f"w{n}" for n in range(1000))
    articles_df = spark.createDataFrame(
        [(n, text) for n in range(20)], "article_id long, text string"
    )
    phrases_df = spark.createDataFrame(
        [("w7",), ("w8 w9 w10",), ("w8 w9 w0",)], "phrase string"
    )
    with shuffle_totals(spark, tmp_path) as shuffle_metrics:
        result_df = find_phrase_occurrences(articles_df, phrases_df).select(
            "article_id", "place", "phrase"
        )
        rows = result_df.collect()
    assert_same_rows(
        rows, [(n, *hit) for n in range(20) for hit in [(7, "w7"), (8, "w8 w9 w10")]]
    )
    assert 0 < shuffle_metrics["rows"] < 20 * 1000 / 10


def test_lookup_join_matches_both_hot_and_rare_keys(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "_BROADCAST_KEYS", 3)
    keys = [*"aaaxxxbcy", None, None]
    facts_df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [(key, key * 2) for key in "abcd"], "key string, value string"
    )
    expected = [
        (key, n, key * 2) for n, key in enumerate(keys) if key in ("a", "b", "c")
    ]
    assert_same_rows(skew.lookup_join(facts_df, lookup_df, "key"), expected)
