"""Low-cost corpus profiling using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.operators.mentions import unresolved_mentions
from linkcorpus.runtime.scratch import materialize
from linkcorpus.schemas import DEFAULT_PREFIX

# A large corpus has too many partitions for one task to merge all their sketches.
_SKETCHES_PER_MERGE = 1000


def approx_linking_titles(link_rows: DataFrame, precision: int = 12) -> DataFrame:
    """Count the links to each target and estimate the number of distinct source titles.

    A HyperLogLog sketch with ``2 ** precision`` registers avoids shuffling all distinct pairs.
    The default precision has an error of about 1.6% and is exact for rarely linked targets.
    """
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(title), {precision}))"
    return link_rows.groupBy("target").agg(
        F.expr("count(*) AS link_count"),
        F.expr(f"least({estimate_expr}, count(*)) AS approx_title_count"),
    )


def approx_frequent_anchors(
    articles: DataFrame, prefix: str = DEFAULT_PREFIX, inverse_support: int = 1000
) -> DataFrame:
    """Find anchors that account for at least ``1 / inverse_support`` of all mentions.

    Builds a frequent-items sketch per group of partitions and sums the counts. With k counters, a
    sketch's error is less than e = 3.5 / k of its mentions, and it omits only anchors below 2e.
    Here e is under a sixth of the threshold, so a cutoff at two thirds of the threshold gives no
    false negatives and reports no anchor with less than half the required frequency.
    """
    num_counters = 25 * inverse_support
    sketches = materialize(
        unresolved_mentions(articles, prefix)
        .selectExpr(
            "anchor", f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS share"
        )
        .groupBy("share")
        .agg(
            F.expr(f"approx_top_k(anchor, {num_counters}, {num_counters}) AS frequent"),
            F.expr("count(*) AS mentions"),
        ),
        "anchor-sketches",
    )
    return (
        sketches.selectExpr("inline(frequent) AS (anchor, count)")
        .groupBy("anchor")
        .agg(F.expr("sum(count) AS approx_count"))
        .withColumn("total_count", sketches.agg(F.sum("mentions")).scalar())
        .filter(f"3 * {inverse_support} * approx_count >= 2 * total_count")
    )


def approx_article_quantiles(
    articles: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles of text length and link count per article.

    Both measures are integers bounded by the page size, so their histograms do not grow with the
    corpus. The histograms merge in parallel and give exact results.
    """
    histogram = (
        articles.selectExpr(
            "length(text) AS text_length", "array_size(links.start) AS link_count"
        )
        .fillna(0)
        .unpivot([], ["text_length", "link_count"], "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    rank_expr = "greatest(ceil(article_count * percentile / 100), 1)"
    is_in_bucket = f"{rank_expr} BETWEEN up_to - count + 1 AND up_to"
    return histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY measure ORDER BY value) AS up_to",
        "sum(count) OVER (PARTITION BY measure) AS article_count",
    ).selectExpr(
        "measure",
        f"explode(filter({percentiles_expr}, percentile -> {is_in_bucket})) AS percentile",
        "bigint(value) AS approx_value",
        "article_count",
    )
