"""Dense article embeddings computed from the link graph alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.sql import let
from linkcorpus.graph.link_graph import LinkGraph
from linkcorpus.runtime.skew import HotKeys


def _scale_to_norm(vector: str, target_norm: str) -> str:
    norm = f"sqrt(aggregate({vector}, 0D, (total, x) -> total + x * x))"
    return let(
        {"factor": f"{target_norm} / {norm}"}, f"transform({vector}, x -> x * factor)"
    )


def entity_embeddings(
    graph: LinkGraph, dimensions: int = 32, steps: int = 3
) -> DataFrame:
    """Embed each article that has an edge as a unit vector close to those of its neighbours.

    Nodes are initialised with pseudo-random vectors. Each step sums a node's own vector with its
    neighbours', so nodes with overlapping neighbourhoods get similar embeddings (Chen et al.,
    "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019). High-degree
    nodes are down-weighted, since hubs would otherwise collapse all embeddings to one point.
    """
    degrees = graph.degrees()
    edges_with_self_loops = graph.ties.union(degrees.selectExpr("id", "id"))
    hot_keys = HotKeys(graph.ties, "dst")
    random_components = ", ".join(
        f"xxhash64(id, {dim}) / {float(2**63)}D" for dim in range(dimensions)
    )
    scaled_vector = _scale_to_norm("vector", "1 / sqrt(degree)")
    component_sums = ", ".join(f"sum(pull[{dim}])" for dim in range(dimensions))

    vectors = degrees.selectExpr(
        "id", "degree", f"array({random_components}) AS vector"
    )
    for _ in range(steps):
        contributions = vectors.selectExpr("id AS dst", f"{scaled_vector} AS pull")
        vectors = (
            hot_keys.shuffle_join(edges_with_self_loops, contributions.hint("merge"))
            .groupBy(F.col("src").alias("id"))
            .agg(
                F.expr("count(*) - 1 AS degree"),
                F.expr(f"array({component_sums}) AS vector"),
            )
        )
    return graph.nodes.join(vectors, "id").selectExpr(
        "title", "degree", f"{_scale_to_norm('vector', '1')} AS embedding"
    )
