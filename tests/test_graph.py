"""Test the graph algorithms against pure-Python reference implementations."""

import random

import numpy as np
import pytest

from linkcorpus.graph import components
from linkcorpus.graph.categories import category_ancestors
from linkcorpus.operators.redirect_chains import resolve_redirect_chains
from linkcorpus.queries.tables import PREFIX
from linkcorpus.schemas import PAGE, REDIRECT
from tests.support import slow_wiki, tables
from tests.support.comparing import assert_same_rows
from tests.support.sessions import job_count
from tests.support.slow_wiki import shortest_distances, reversed_graph


def write_graph(output_dir, edges):
    """Write link rows whose graph has exactly these edges."""
    rows = [(src, pos, PREFIX + dst, 0, 1) for pos, (src, dst) in enumerate(edges)]
    rows += [(dst, 0, "elsewhere.example", 0, 1) for _, dst in edges]
    return tables.write_all_tables(output_dir, {"link_rows": rows})


def make_path_edges(prefix, length):
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


@pytest.fixture(scope="module")
def trails_dir(tmp_path_factory):
    """Write a hub with long inbound, outbound and bidirectional paths, plus a long disjoint cycle."""
    spokes = [
        edge for n in range(9) for edge in [(f"Spoke{n}", "Hub"), ("Hub", f"Spoke{n}")]
    ]
    bidirectional = [
        *make_path_edges("Year", 150),
        *(edge[::-1] for edge in make_path_edges("Year", 150)),
        ("Year0", "In0"),
    ]
    unidirectional = [
        *make_path_edges("In", 300),
        ("In300", "Hub"),
        ("Hub", "Out0"),
        *make_path_edges("Out", 200),
    ]
    cycle = [*make_path_edges("Ring", 130), ("Ring130", "Ring0")]
    return write_graph(
        tmp_path_factory.mktemp("trails"),
        spokes + bidirectional + unidirectional + cycle,
    )


@pytest.fixture
def graph(data_dir):
    return slow_wiki.link_graph(data_dir)


def expected_strong_components(graph):
    predecessors = reversed_graph(graph)
    component_by_node = {}
    for node in sorted(graph):
        if node not in component_by_node:
            members = (
                shortest_distances(graph, [node]).keys()
                & shortest_distances(predecessors, [node]).keys()
            )
            component_by_node.update(dict.fromkeys(members, (node, len(members))))
    return [(node, *component) for node, component in component_by_node.items()]


def expected_hub_distances(graph):
    predecessors = reversed_graph(graph)
    distances = shortest_distances(
        predecessors, [min(graph, key=lambda node: (-len(predecessors[node]), node))]
    )
    for node, successors in graph.items():
        next_hops = [
            dst
            for dst in successors
            if distances.get(dst) == distances.get(node, 0) - 1
        ]
        yield node, distances.get(node), min(next_hops, default=None)


def assert_pagerank(result_df, graph):
    node_ids = {node: index for index, node in enumerate(graph)}
    edges = [
        (node_ids[source], node_ids[target])
        for source in graph
        for target in graph[source]
    ]
    src, dst = np.array(edges).T
    out_degree = np.array([len(graph[node]) for node in graph])
    num_nodes = len(graph)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(300):
        contributions = np.bincount(dst, expected[src] / out_degree[src], num_nodes)
        expected = 0.15 / num_nodes + 0.85 * (
            contributions + expected[out_degree == 0].sum() / num_nodes
        )
    scores = dict(result_df.collect())
    assert scores == pytest.approx(dict(zip(graph, expected)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_resolves_long_redirect_chains_and_detects_cycles(spark):
    cyclic_edges = [*make_path_edges("Loop", 6), ("Loop6", "Loop2"), ("Self", "Self")]
    redirects_df = spark.createDataFrame(
        make_path_edges("Hop", 1000) + cyclic_edges, REDIRECT
    )
    expected = [(f"Hop{n}", "Hop1000", 1000 - n, False) for n in range(1000)]
    expected += [(source, None, None, True) for source, _ in cyclic_edges]
    with job_count(spark) as get_job_count:
        assert_same_rows(resolve_redirect_chains(redirects_df), expected)
    assert get_job_count() < 100


def test_category_ancestors_handles_long_cycle(spark):
    cycle_length = 100
    rows = [
        (n, f"Category:C{n}", "14", None, f"[[Category:c{(n + 1) % cycle_length}]]")
        for n in range(cycle_length)
    ]
    expected = [
        (f"C{n}", f"C{(n + d) % cycle_length}", d)
        for n in range(cycle_length)
        for d in range(1, cycle_length + 1)
    ]
    assert_same_rows(category_ancestors(spark.createDataFrame(rows, PAGE)), expected)
