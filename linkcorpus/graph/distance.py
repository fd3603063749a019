"""Shortest-path distances and reachability between articles, measured in clicks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkcorpus.graph.link_graph import LinkGraph
from linkcorpus.graph.propagation import propagate_min_labels
from linkcorpus.runtime.scratch import materialize
from linkcorpus.runtime.session import settings
from linkcorpus.runtime.sizes import is_small, estimate_task_count

_TASK_SKETCH_BYTES = 128 << 20
_SORT_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def click_distance(graph: LinkGraph) -> DataFrame:
    """Return each article's shortest distance and next hop to the most linked article.

    Ties are broken by ascending title. Both values are null if there is no path.
    """
    target = (
        graph.nodes.join(graph.in_degrees(), "id", "left")
        .orderBy(F.desc_nulls_last("in_degree"), "title")
        .limit(1)
    )
    reversed_edges = graph.edges.selectExpr("dst AS src", "src AS dst", "1 AS cost")
    distances = propagate_min_labels(
        target.selectExpr("id", "0 AS label"), reversed_edges
    )
    nodes = graph.nodes.join(distances, "id", "left")
    successors = nodes.filter("label IS NOT NULL").selectExpr(
        "id AS dst", "(label, title) AS page"
    )
    next_hops = (
        graph.hot_targets.join(graph.edges, successors)
        .groupBy(F.col("src").alias("id"))
        .agg(F.expr("min(page).title AS next_title"))
    )
    return nodes.join(next_hops, "id", "left").selectExpr(
        "title", "label AS click_count", "IF(label > 0, next_title, NULL) AS next_title"
    )


def approx_link_reach(
    graph: LinkGraph, clicks: int = 3, precision: int = 10
) -> DataFrame:
    """Estimate how many other articles are reachable within ``clicks`` hops of each article.

    An exact neighbourhood would contain much of the wiki, so each node keeps a HyperLogLog
    sketch instead and merges its successors' sketches once per hop (Boldi, Rosa and Vigna,
    "HyperANF", 2011). The default precision gives a relative error of about 3%.

    Partitions are sized so that a task's aggregation buffers fit in memory, which avoids sorting
    or spilling incoming sketches. Copies of a sketch sent to the same task are adjacent in the
    shuffle, so they compress to the size of one.
    """
    spark = graph.edges.sparkSession
    nodes_per_task = _TASK_SKETCH_BYTES >> max(precision, 10)
    num_partitions = estimate_task_count(spark, graph.nodes.count(), nodes_per_task)
    self_loops = graph.nodes.selectExpr("id AS src", "id AS dst")
    edges = graph.edges.select("src", "dst").union(self_loops)
    out_degree = F.expr("count(*) - 1 AS out_degree")
    # A small graph is read by so few tasks that map-side aggregation shuffles less data.
    use_partial_agg = is_small(graph.edges)

    def aggregate_sketches(df: DataFrame, sketch_agg: Column) -> DataFrame:
        df = df if use_partial_agg else df.repartition(num_partitions, "src")
        return df.groupBy("src").agg(sketch_agg.alias("seen"), out_degree)

    sketches = aggregate_sketches(edges, F.hll_sketch_agg("dst", precision))
    for _ in range(clicks - 1):
        dst_sketches = sketches.selectExpr("src AS dst", "seen")
        messages = graph.hot_targets.shuffle_join(edges, dst_sketches.hint("merge"))
        sketches = aggregate_sketches(
            messages.select("src", "seen"), F.hll_union_agg("seen")
        )
    reach = sketches.selectExpr(
        "src AS id",
        "out_degree",
        "greatest(hll_sketch_estimate(seen) - 1, out_degree) AS approx_reach",
    )
    if not use_partial_agg:
        with settings(spark, {_SORT_FALLBACK_THRESHOLD_KEY: str(2 * nodes_per_task)}):
            reach = materialize(reach, "reach")
    return graph.nodes.join(reach, "id").drop("id")
