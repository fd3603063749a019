"""Propagate minimum labels along edges until convergence."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.runtime.scratch import ScratchTable, materialize
from linkcorpus.runtime.sizes import get_broadcast_threshold
from linkcorpus.runtime.skew import HotKeys, skew_join

# Most paths in a link graph are short. Labels still changing after this many steps are on chains.
_STEPS_BEFORE_SHORTCUTS = 10
_MAX_CHAIN_IN_DEGREE = 10
_MAX_FRONTIER_SIZE = 2 * _MAX_CHAIN_IN_DEGREE

_ROW_BYTES = 24
_APPROX_STOP_FRACTION = 0.02


def _expand_frontier(paths: DataFrame, short_paths: DataFrame, hops: int) -> DataFrame:
    """Concatenate paths and keep those whose endpoints are ``hops`` or ``hops - 1`` apart.

    A node with many such paths is in a dense region, not a chain, and is not expanded further.
    """
    prefixes = paths.selectExpr("dst AS src", "(src, cost, hops) AS earlier")
    return (
        skew_join(paths, prefixes, "src")
        .selectExpr(
            "earlier.src",
            "dst",
            "cost + earlier.cost AS cost",
            "hops + earlier.hops AS hops",
        )
        .unionByName(short_paths)
        .repartition("dst")
        .groupBy("src", "dst")
        .agg(F.expr("min(cost) AS cost"), F.expr("min(hops) AS hops"))
        .filter(f"src != dst AND hops >= {hops - 1}")
        .withColumn("rim_size", F.expr("count(*) OVER (PARTITION BY dst)"))
        .filter(f"rim_size <= {_MAX_FRONTIER_SIZE}")
        .drop("rim_size")
    )


def _iter_chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges spanning about 4, 8, 16, ... hops along chains, using path doubling.

    A chain is a sequence of nodes with low in-degree, such as pages that link to the previous and
    next few. Each node keeps a backward *frontier*: its ancestors at the two greatest distances
    so far. Joining two frontiers gives the frontier at twice the distance, after dropping paths
    that backtrack and end nearby. Every shortcut represents a real path with its actual cost, so
    it can speed up a search but never change the result.
    """
    nodes = (
        edges.groupBy("dst")
        .count()
        .filter(f"count <= {_MAX_CHAIN_IN_DEGREE}")
        .select("dst")
    )
    nodes = materialize(nodes, "trail-nodes")
    chain_edges = edges.selectExpr("src", "dst", "cost", "1L AS hops")
    for endpoint in ("src", "dst"):
        chain_edges = HotKeys(edges, endpoint).join(
            chain_edges, nodes.toDF(endpoint), "left_semi"
        )
    chain_edges = materialize(chain_edges, "trail-edges")
    paths = short_paths = materialize(
        _expand_frontier(chain_edges, chain_edges, 2), "trail-paths"
    )
    for doublings in range(2, nodes.count().bit_length() + 1):
        table = ScratchTable("trail-paths")
        paths = table.save(
            _expand_frontier(paths, short_paths, 2**doublings), count=F.count("*")
        )
        if table.metrics["count"] == 0:
            return
        yield paths.drop("hops")


def propagate_min_labels(
    labels: DataFrame, edges: DataFrame, rough: bool = False
) -> DataFrame:
    """Compute each node's minimum seed ``label`` plus path ``cost`` over all paths to it.

    ``labels`` has ``id, label`` for the seed nodes and ``edges`` has ``src, dst, cost``. Unit
    costs give shortest distances and zero costs give reachability. Only nodes updated in the
    previous step propagate their label. Unreachable nodes are omitted.

    With ``rough``, the search stops early, once few labels change or before it would need chain
    shortcuts. Each label then corresponds to a real path but may not be the minimum.
    """
    table = ScratchTable("labels")
    hot = HotKeys(edges, "src")
    shortcut_iter = _iter_chain_shortcuts(edges)
    state = labels.selectExpr("id", "label", "true AS is_new")
    can_broadcast = False
    for step in count(1):
        delta = state.filter("is_new").selectExpr("id AS src", "label")
        # Most steps update few labels, so broadcast those to avoid shuffling the edges.
        joined = (
            edges.join(F.broadcast(delta), "src")
            if can_broadcast
            else hot.join(edges, delta)
        )
        messages = joined.selectExpr("dst", "label + cost", "NULL")
        next_state = (
            state.selectExpr("id", "label AS offer", "label AS held")
            .union(messages)
            .groupBy("id")
            .agg(
                F.expr("min(offer) AS label"),
                F.expr("NOT min(offer) <=> min(held) AS is_new"),
            )
        )
        state = table.save(
            next_state, changed=F.expr("count_if(is_new)"), nodes=F.count("*")
        )
        num_changed = table.metrics["changed"]
        nearly_converged = num_changed <= _APPROX_STOP_FRACTION * table.metrics["nodes"]
        if num_changed == 0 or (
            rough and (nearly_converged or step == _STEPS_BEFORE_SHORTCUTS)
        ):
            return state.select("id", "label")
        can_broadcast = num_changed * _ROW_BYTES <= get_broadcast_threshold(
            edges.sparkSession
        )
        if (
            step >= _STEPS_BEFORE_SHORTCUTS
            and (shortcuts := next(shortcut_iter, None)) is not None
        ):
            edges = edges.unionByName(shortcuts)
