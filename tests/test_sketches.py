"""Tests that approximate profiling queries stay within their error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from linkcorpus.operators.sketches import approx_frequent_anchors
from linkcorpus.queries import corpus, links, mentions
from tests.support import slow_wiki, tables
from tests.support.comparing import assert_same_rows


def test_approx_linking_titles_within_error_bounds(spark, data_dir):
    titles_by_target = slow_wiki.group_by_key(
        (r.target, r.title) for r in tables.read(data_dir, "link_rows")
    )
    rows = links.approx_linking_titles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(t, len(titles)) for t, titles in titles_by_target.items()],
    )
    for target, link_count, estimate in rows:
        exact_count = len(set(titles_by_target[target]))
        assert 1 <= estimate <= link_count
        assert abs(estimate - exact_count) <= max(2, 0.1 * exact_count)


def assert_frequent_anchors(rows, exact_counts):
    total = exact_counts.total()
    assert len({row.anchor for row in rows}) == len(rows)
    assert {a for a in exact_counts if exact_counts[a] >= total / 1000} <= {
        row.anchor for row in rows
    }
    for anchor, estimate, total_count in rows:
        assert total_count == total
        assert exact_counts[anchor] >= total / 2000
        assert abs(estimate - exact_counts[anchor]) <= total / 2000


def test_approx_frequent_anchors_within_error_bounds(spark, data_dir):
    exact_counts = Counter(anchor for _, _, anchor, _ in slow_wiki.mentions(data_dir))
    assert_frequent_anchors(
        mentions.approx_frequent_anchors(spark, data_dir).collect(), exact_counts
    )


@pytest.mark.parametrize("sketches_per_merge", [1, 1000])
def test_approx_frequent_anchors_above_sketch_capacity(
    spark, monkeypatch, sketches_per_merge
):
    monkeypatch.setattr(
        "linkcorpus.operators.sketches._SKETCHES_PER_MERGE", sketches_per_merge
    )
    near_threshold_ids = np.repeat(np.arange(200), np.arange(200) + 80)
    anchor_ids = np.random.default_rng(0).permutation(
        [*near_threshold_ids, *range(200, 150_000)]
    )
    anchors = spark.createDataFrame(
        pd.DataFrame({"text": anchor_ids.astype(str)})
    ).coalesce(3)
    link_expr = "named_struct('target', 'W/A', 'start', 0, 'stop', length(text))"
    articles = anchors.selectExpr(
        "0 AS article_id", "text", f"array({link_expr}) AS links"
    )
    rows = approx_frequent_anchors(articles, "W/").collect()
    assert_frequent_anchors(rows, Counter(map(str, anchor_ids)))


def test_approx_article_quantiles_within_error_bounds(spark, data_dir):
    articles = tables.read(data_dir, "articles")
    sorted_values = {
        "text_length": sorted(len(article.text or "") for article in articles),
        "link_count": sorted(len(article.links or []) for article in articles),
    }
    rows = corpus.approx_article_quantiles(spark, data_dir).collect()
    expected = [
        (measure, p) for measure in sorted_values for p in (1, 25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    for measure, percentile, value, count in rows:
        assert count == len(articles)
        ranks = [rank for rank, v in enumerate(sorted_values[measure], 1) if v == value]
        assert any(
            abs(rank - count * percentile / 100) <= 0.001 * count + 1 for rank in ranks
        )
