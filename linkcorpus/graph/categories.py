"""Build the category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.operators.page_metadata import category_members
from linkcorpus.runtime.scratch import ScratchTable
from linkcorpus.runtime.skew import skew_join
from linkcorpus.schemas import CATEGORY_NAMESPACE

_CATEGORY_PREFIX = "Category:"


def category_parents(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(category, parent)`` edges declared on category pages."""
    category_pages = pages.filter(
        f"ns = '{CATEGORY_NAMESPACE}' AND startswith(title, '{_CATEGORY_PREFIX}')"
    )
    return (
        category_members(category_pages)
        .selectExpr(
            f"substring(title, {len(_CATEGORY_PREFIX) + 1}) AS category",
            "category AS parent",
        )
        .distinct()
    )


def category_ancestors(pages: DataFrame) -> DataFrame:
    """Return all ``(category, ancestor)`` pairs, with the shortest path length as ``depth``.

    Computes the transitive closure by expanding the frontier: the pairs at the current maximum
    depth. A large frontier advances by one parent edge to avoid finding the same ancestors many
    times. A small frontier is joined with all known pairs, doubling the depth so that long chains
    converge quickly. Cycles terminate because they produce no new pairs.
    """
    ancestors_table = ScratchTable("ancestors")
    parents_table = ScratchTable("parents")
    parents = parents_table.save(
        category_parents(pages).selectExpr(
            "category", "parent AS ancestor", "1 AS depth"
        ),
        pairs=F.count("*"),
    )
    ancestors, depth = parents, 1
    edge_count = frontier_size = parents_table.metrics["pairs"]
    while frontier_size > 0:
        edges, step_size = (
            (ancestors, depth) if frontier_size <= 2 * edge_count else (parents, 1)
        )
        candidates = skew_join(
            ancestors.filter(f"depth = {depth}"),
            edges.toDF("ancestor", "beyond", "more"),
            "ancestor",
        ).selectExpr("category", "beyond", "depth + more")
        depth += step_size
        ancestors = ancestors_table.save(
            ancestors.union(candidates)
            .groupBy("category", "ancestor")
            .agg(F.expr("min(depth) AS depth")),
            deepest=F.expr(f"count_if(depth = {depth})"),
        )
        frontier_size = ancestors_table.metrics["deepest"]
    return ancestors
