"""Rank articles by PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.graph.link_graph import LinkGraph
from linkcorpus.runtime.scratch import ScratchTable
from linkcorpus.runtime.skew import HotKeys

_CHECKPOINT_INTERVAL = 10
_TARGETS_PER_ROW = 1000


def _build_adjacency_lists(graph: LinkGraph) -> DataFrame:
    """Build bounded-length adjacency lists, which are much cheaper to join than a row per edge."""
    bucket = f"pmod(xxhash64(dst), ceil(out_degree / {_TARGETS_PER_ROW}))"
    return (
        graph.hot_sources.join(
            graph.edges, graph.out_degrees().withColumnRenamed("id", "src")
        )
        .groupBy("src", "out_degree", F.expr(bucket))
        .agg(F.expr("collect_list(dst) AS targets"))
        .select("src", "out_degree", "targets")
    )


def link_pagerank(
    graph: LinkGraph, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``title``. Scores sum to 1.

    Dangling nodes redistribute their score uniformly, as teleportation does. This only scales
    the solution, so it is omitted and the scores are normalised at the end, avoiding a global
    sum per iteration. Iteration stops when every node's remaining relative error, estimated
    from the damping factor, is within ``tolerance``.
    """
    # Rank is the sum of incoming contributions plus the teleport term. All ranks start at 1.
    rank = f"(coalesce(inflow, 0) + {1 - damping}D)"
    contribution = f"{damping}D * {rank} / out_degree"
    inflows = graph.nodes.selectExpr("id AS src", f"{damping}D AS inflow")
    max_delta = F.expr(f"coalesce(max(abs(inflow - earlier) / {rank}), 0)")
    decay = damping**_CHECKPOINT_INTERVAL
    table = ScratchTable("inflows")
    with ScratchTable("target-lists") as adjacency_table:
        adjacency = adjacency_table.save(_build_adjacency_lists(graph))
        hot = HotKeys(adjacency, "src")
        while True:
            previous = inflows.selectExpr("src", "inflow AS earlier")
            for _ in range(_CHECKPOINT_INTERVAL):
                # The sums are already partitioned by the next join key, and iterations within a
                # query reuse the adjacency shuffle, so each one shuffles only its contributions.
                inflows = (
                    hot.shuffle_join(adjacency, inflows.hint("shuffle_hash"), "left")
                    .selectExpr("explode(targets) AS src", f"{contribution} AS flow")
                    .groupBy("src")
                    .agg(F.expr("sum(flow) AS inflow"))
                )
            inflows = table.save(inflows.join(previous, "src"), change=max_delta).drop(
                "earlier"
            )
            if table.metrics["change"] * decay / (1 - decay) <= tolerance:
                break
    ranks = graph.nodes.join(
        inflows.withColumnRenamed("src", "id"), "id", "left"
    ).selectExpr("title", f"{rank} AS rank")
    return ranks.select(
        "title", (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("score")
    )
