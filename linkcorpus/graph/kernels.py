"""Graph kernels that run within a single task on a bounded subset of the edges."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _min_connected_ids(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Return the minimum id in each node's connected component, for ids numbered from 0."""
    root = np.arange(node_count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_cross_edge = root[src] != root[dst]
        src = root[src[is_cross_edge]]
        dst = root[dst[is_cross_edge]]
    return root


def connect_locally(
    batches: Iterable[pa.RecordBatch], batches_at_once: int = 256
) -> Iterator[pa.RecordBatch]:
    """Map each chunk of ``src, dst`` edges to ``id, label``, labelling components by minimum id."""
    for chunk in batched(batches, batches_at_once):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        ids, indices = np.unique(endpoints, return_inverse=True)
        root = _min_connected_ids(*np.split(indices, 2), len(ids))
        yield pa.record_batch({"id": ids, "label": ids[root]})


def _dfs_postorder(
    start: int, successors: dict[int, list[int]], seen: set[int]
) -> Iterator[int]:
    """Yield unvisited nodes in depth-first postorder from ``start``, adding them to ``seen``."""
    if start in seen:
        return
    seen.add(start)
    stack = [(start, iter(successors[start]))]
    while stack:
        node, remaining = stack[-1]
        next_node = next(
            (successor for successor in remaining if successor not in seen), None
        )
        if next_node is None:
            stack.pop()
            yield node
        else:
            seen.add(next_node)
            stack.append((next_node, iter(successors[next_node])))


def connect_strongly(edges: pa.Table) -> pa.Table:
    """Map ``src, dst`` to ``id, label``, one label per strongly connected component (Kosaraju)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        successors[src].append(dst)
        predecessors[dst].append(src)
    visited, labelled = set(), set()
    order = [
        n
        for start in list(successors)
        for n in _dfs_postorder(start, successors, visited)
    ]
    labels = {
        n: root
        for root in order[::-1]
        for n in _dfs_postorder(root, predecessors, labelled)
    }
    return pa.table({"id": list(labels), "label": list(labels.values())})


def _lookup_endpoint_rows(edges: pa.Table, nodes: pa.Table) -> list[np.ndarray]:
    """Return the row indices in ``nodes`` of each edge's ``src`` and ``dst``, as two arrays."""
    ids = nodes["id"].combine_chunks()
    return [pc.index_in(edges[endpoint], ids).to_numpy() for endpoint in ("src", "dst")]


def find_candidate_moves(edges: pa.Table, nodes: pa.Table, total_vol: int) -> pa.Table:
    """Sum edge ``weight`` by node and neighbouring community, keeping only viable candidates.

    Keeps the sums for the node's own community and the other one with the highest modularity
    gain. A node marked ``is_split`` has more edges in other tasks, so all its sums are kept.
    """
    src, dst = _lookup_endpoint_rows(edges, nodes)
    degree = nodes["degree"].to_numpy()
    volume = nodes["volume"].to_numpy()
    labels, label_idx = np.unique(nodes["label"].to_numpy(), return_inverse=True)
    key = src.astype(np.int64) * len(labels) + label_idx[dst]
    order = np.argsort(key)
    group_starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    weight = np.add.reduceat(
        edges["weight"].to_numpy()[order], group_starts, dtype=np.int64
    )
    edge_idx = order[group_starts]
    src, dst = src[edge_idx], dst[edge_idx]

    is_own = label_idx[src] == label_idx[dst]
    gain = np.where(
        is_own, -np.inf, weight - degree[src].astype(float) * volume[dst] / total_vol
    )
    is_first = np.diff(src, prepend=-1) > 0
    max_gain = np.maximum.reduceat(gain, np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]
    best_idx = np.flatnonzero(gain == max_gain)
    keep_mask = is_own | edges["is_split"].to_numpy()[edge_idx]
    keep_mask[best_idx[np.diff(src[best_idx], prepend=-1) > 0]] = True
    node_cols = {name: nodes[name].take(src[keep_mask]) for name in ("id", "degree")}
    community_cols = {
        name: nodes[name].take(dst[keep_mask]) for name in ("label", "volume")
    }
    return pa.table(node_cols | community_cols | {"weight": weight[keep_mask]})


def find_inter_community_edges(edges: pa.Table, nodes: pa.Table) -> pa.Table:
    """Return inter-community edges, with community labels as endpoints and volumes as degrees."""
    src, dst = _lookup_endpoint_rows(edges, nodes)
    label = nodes["label"].to_numpy()
    volume = nodes["volume"].to_numpy()
    is_cross_edge = label[src] != label[dst]
    src, dst = src[is_cross_edge], dst[is_cross_edge]
    return pa.table(
        [
            label[src],
            label[dst],
            volume[src],
            volume[dst],
            edges["weight"].filter(is_cross_edge),
        ],
        names=["src", "dst", "src_degree", "dst_degree", "weight"],
    )
