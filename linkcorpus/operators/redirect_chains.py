"""Resolve redirect chains of any length to their final targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.titles import strip_fragment
from linkcorpus.operators.redirects import build_redirect_lookup
from linkcorpus.runtime.scratch import ScratchTable
from linkcorpus.runtime.skew import skew_join


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint."""
    next_paths = paths.selectExpr(
        "source AS url",
        "url AS next_url",
        "hops AS more_hops",
        "has_ended AS next_has_ended",
    )
    extended = skew_join(
        paths.filter("NOT has_ended"), next_paths, "url", "left"
    ).selectExpr(
        "source",
        "coalesce(next_url, url) AS url",
        "hops + coalesce(more_hops, 0) AS hops",
        "coalesce(next_has_ended, true) AS has_ended",
    )
    return extended.unionByName(paths.filter("has_ended"))


def _find_chain_ends(lookup: DataFrame) -> DataFrame:
    """Resolve a lookup with one destination per source by pointer jumping (path doubling).

    A chain of n hops takes about log2(n) joins. Each iteration resolves at least one path while
    any acyclic path remains, so once an iteration resolves none, the rest lead into cycles.
    """
    table = ScratchTable("redirect-walks")
    paths = lookup.selectExpr(
        "source", "destination AS url", "1L AS hops", "false AS has_ended"
    )
    prev_unresolved_count = None
    while True:
        paths = table.save(
            _extend_paths(paths), unfinished=F.expr("count_if(NOT has_ended)")
        )
        if table.metrics["unfinished"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = table.metrics["unfinished"]
    return paths.selectExpr(
        "source",
        "IF(has_ended, url, NULL) AS final_target",
        "int(IF(has_ended, hops, NULL)) AS hops",
        "NOT has_ended AS never_ends",
    )


def resolve_redirect_chains(redirects: DataFrame) -> DataFrame:
    """Return each source's ``final_target`` and ``hops``, or ``never_ends`` if it hits a cycle."""
    return _find_chain_ends(build_redirect_lookup(redirects))


def apply_final_redirects(link_rows: DataFrame, redirects: DataFrame) -> DataFrame:
    """Resolve every link to its final target and add the number of redirect ``hops``.

    Fragments are ignored during resolution, and the link's own fragment is preserved. A link
    that hits a cycle is left unchanged, with null hops.
    """
    lookup = build_redirect_lookup(redirects).selectExpr(
        "source", f"{strip_fragment('destination')} AS destination"
    )
    links = link_rows.selectExpr("*", f"{strip_fragment('target')} AS source")
    resolved_target_expr = "concat(final_target, substring(target, length(source) + 1))"
    return (
        skew_join(links, _find_chain_ends(lookup), "source", "left")
        .withColumn("target", F.expr(f"coalesce({resolved_target_expr}, target)"))
        .withColumn("hops", F.expr("IF(never_ends IS NULL, 0, hops)"))
        .select(*link_rows.columns, "hops")
    )
