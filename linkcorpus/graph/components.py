"""Weakly and strongly connected components of the link graph."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.graph.kernels import connect_locally, connect_strongly
from linkcorpus.graph.link_graph import ID_BITS, LinkGraph
from linkcorpus.graph.propagation import propagate_min_labels
from linkcorpus.runtime.scratch import ScratchTable, materialize, materialize_if_large
from linkcorpus.runtime.skew import HotKeys, skew_join

_LABELS_SCHEMA = "id bigint, label bigint"


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, dropping edges that lack either."""
    labelled = edges
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.selectExpr(
            f"id AS {endpoint}", f"label AS {endpoint}_label"
        )
        labelled = HotKeys(edges, endpoint).join(labelled, endpoint_labels)
    return labelled


def component_labels(
    edges: DataFrame, max_task_edges: int = 200_000, edge_count: int | None = None
) -> DataFrame:
    """Return the connected component ``label`` of each ``id`` in ``src`` or ``dst``.

    Each task contracts the nodes connected within its partition. The much smaller contracted
    graph is labelled recursively until it has at most ``max_task_edges`` edges and fits in a
    single task. The recursion depth is logarithmic.
    """
    if (edges.count() if edge_count is None else edge_count) <= max_task_edges:
        kernel = partial(connect_locally, batches_at_once=max_task_edges + 1)
        return materialize(
            edges.coalesce(1).mapInArrow(kernel, _LABELS_SCHEMA), "merged-nodes"
        )
    local_labels = edges.mapInArrow(connect_locally, _LABELS_SCHEMA).groupBy("id")
    labels = materialize(
        local_labels.agg(F.expr("min(label) AS label")), "merged-nodes"
    )
    cross_edges = _join_endpoint_labels(edges, labels).filter("src_label != dst_label")
    endpoints = (
        "least(src_label, dst_label) AS src",
        "greatest(src_label, dst_label) AS dst",
    )
    with ScratchTable("contracted-edges") as table:
        contracted = table.save(
            cross_edges.selectExpr(*endpoints).distinct(), edges=F.count("*")
        )
        outer_labels = component_labels(
            contracted, max_task_edges, table.metrics["edges"]
        )
    outer_labels = outer_labels.selectExpr("id AS label", "label AS outer_label")
    relabelled = HotKeys(labels, "label").join(labels, outer_labels, "left")
    return relabelled.selectExpr("id", "coalesce(outer_label, label) AS label")


def link_components(graph: LinkGraph, max_task_edges: int = 200_000) -> DataFrame:
    """Find the weakly connected components of the link graph.

    Returns each ``title`` with its ``component`` (the minimum title in it) and ``component_size``.
    """
    labels = component_labels(graph.edges.select("src", "dst"), max_task_edges)
    return graph.name_groups(labels, "component").drop("id")


def _find_pivots(edges: DataFrame, rough: bool = False) -> DataFrame:
    """Label each node with its best-connected ancestor (``above``) and descendant (``below``).

    The forward and backward searches for these pivots run together; the backward search uses
    bitwise-complemented ids.
    """
    # Nodes with no incoming or no outgoing edges are not on a cycle, so they cannot be pivots.
    rank = f"shiftleft(127 - floor(log2(incoming) + log2(outgoing)), {ID_BITS}) + id"
    seeds = (
        edges.selectExpr("stack(2, src, 0, 1, dst, 1, 0) AS (id, is_in, is_out)")
        .groupBy("id")
        .agg(F.expr("sum(is_in) AS incoming"), F.expr("sum(is_out) AS outgoing"))
        .filter("incoming > 0 AND outgoing > 0")
        .selectExpr("explode(array(id, ~id)) AS id", f"{rank} AS label")
    )
    search_edges = edges.selectExpr(
        "stack(2, src, dst, ~dst, ~src) AS (src, dst)", "0L AS cost"
    )
    return (
        propagate_min_labels(seeds, search_edges, rough)
        .selectExpr("id", f"label & {(1 << ID_BITS) - 1} AS leader")
        .groupBy(F.expr("greatest(id, ~id) AS node"))
        .agg(
            F.expr("min(leader) FILTER (WHERE id >= 0) AS above"),
            F.expr("min(leader) FILTER (WHERE id < 0) AS below"),
        )
        .filter("above IS NOT NULL AND below IS NOT NULL")
        .selectExpr("node AS id", "(above, below) AS label")
    )


def strong_link_components(
    graph: LinkGraph, max_task_edges: int = 200_000
) -> DataFrame:
    """Find the strongly connected components (SCCs) of the link graph.

    A few iterations over all edges find the *cores*: nodes mutually reachable with a pivot.
    Contracting each core to one node preserves the SCCs, so the many iterations needed for long
    chains only scan the few remaining edges.
    """
    edges = graph.edges.select("src", "dst")
    cores = _find_pivots(edges, rough=True).filter("label.above = label.below")
    merged = graph.nodes.join(cores, "id", "left").selectExpr(
        "id", "nvl(label.above, id) AS label"
    )
    merged = materialize(merged, "cores")
    cross_edges = _join_endpoint_labels(edges, merged).filter("src_label != dst_label")
    cross_edges = cross_edges.selectExpr(
        "src_label AS src", "dst_label AS dst"
    ).distinct()
    outer_labels = _compute_scc_labels(
        materialize(cross_edges, "contracted-edges"), max_task_edges
    )
    labels = skew_join(
        merged, outer_labels.toDF("label", "outer_label"), "label", "left"
    )
    labels = labels.selectExpr("id", "coalesce(outer_label, label) AS label")
    return graph.name_groups(labels, "component").drop("id")


def _compute_scc_labels(edges: DataFrame, max_task_edges: int) -> DataFrame:
    """Label each ``id`` with a representative of its SCC. Nodes not on a cycle may be omitted.

    A node whose ancestor and descendant pivots are the same is in that pivot's SCC. Other nodes
    can only share an SCC if they match on both pivots, which splits the graph into subgraphs. One
    with at most ``max_task_edges`` edges is solved in a single task; larger ones are split again.
    """
    if edges.count() <= max_task_edges:
        group = edges.withColumn("part", F.lit(0)).groupBy("part")
        return materialize(
            group.applyInArrow(connect_strongly, _LABELS_SCHEMA), "small-components"
        )
    label_dfs = []
    while True:
        pivots = materialize_if_large(_find_pivots(edges), "leaders")
        label_dfs.append(
            pivots.filter("label.above = label.below").select("id", "label.above")
        )

        table = ScratchTable("open-edges")
        pending = _join_endpoint_labels(
            edges, pivots.filter("label.above != label.below")
        )
        pending = pending.filter("src_label = dst_label").selectExpr(
            "src", "dst", "src_label.*"
        )
        pending = table.save(pending, edges=F.count("*"))
        small, large = _split_subgraphs_by_size(
            pending, table.metrics["edges"], max_task_edges
        )
        labels = small.groupBy("above", "below").applyInArrow(
            connect_strongly, _LABELS_SCHEMA
        )
        label_dfs.append(materialize(labels, "small-components"))
        if large is None:
            return reduce(DataFrame.union, label_dfs).toDF("id", "label")
        edges = materialize(large.select("src", "dst"), "large-parts")


def _split_subgraphs_by_size(
    edges: DataFrame, edge_count: int, max_task_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of subgraphs that fit in one task, and the rest (``None`` if empty)."""
    oversized = (
        edges.groupBy("above", "below").count().filter(f"count > {max_task_edges}")
    )
    if edge_count <= max_task_edges or oversized.isEmpty():
        return edges, None
    hot = HotKeys(edges, "above", "below")
    return hot.join(edges, oversized, "left_anti"), hot.join(
        edges, oversized, "left_semi"
    )
