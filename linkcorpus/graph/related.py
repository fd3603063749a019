"""Find each article's nearest neighbours by co-citation.

The measure is the link distance of Milne and Witten (2008). Co-citation counts are the product of
the sparse link matrix with its transpose, so a page's cost is quadratic in its out-degree. This is
cheap for regular pages, but long *list pages* would dominate and are excluded from the product.
Instead, each article stores all the list pages that link to it, however many there are.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.graph.link_graph import LinkGraph
from linkcorpus.runtime.scratch import materialize, materialize_if_large
from linkcorpus.runtime.sizes import spread, estimate_task_count
from linkcorpus.runtime.skew import (
    HotKeys,
    top_n_per_group,
    add_group_row_numbers,
    skew_join,
)

# For articles on more lists than this, tiles include only the list count, not the list ids.
_MAX_INLINE_LISTS = 64
_GROUP_GROWTH_FACTOR = 4
_PAIRS_PER_TASK = 2_000_000


def _group_cocited_nodes(edges: DataFrame, tile_size: int) -> DataFrame:
    """For each ``src``, return each ``node`` as ``one``, with the higher-id nodes as ``later``.

    A source with more than ``tile_size`` links has them hashed into buckets. Each bucket pair is
    a *tile* that can be multiplied independently, so group size does not grow with out-degree.
    """
    num_buckets = f"int(ceil(count / {tile_size}))"
    tile_keys = ("src", "low", "high")
    return (
        skew_join(edges, edges.groupBy("src").count(), "src")
        .selectExpr("*", f"pmod(xxhash64(node.id), {num_buckets}) AS part")
        .selectExpr("*", f"explode(sequence(0, {num_buckets} - 1)) AS other")
        .selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
        .transform(spread, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(IF(part = low, node, NULL)) AS lows"),
            F.expr("collect_list(IF(part = high, node, NULL)) AS highs"),
        )
        .selectExpr(
            "stack(2, lows, highs, IF(low < high, highs, NULL), lows) AS (ones, others)"
        )
        .selectExpr("ones", "others", "array_max(others.id) AS last_id")
        .selectExpr("others", "last_id", "explode(ones) AS one")
        .filter("one.id < last_id")
        .selectExpr("one", "filter(others, two -> two.id > one.id) AS later")
    )


def iter_list_group_passes(
    members: DataFrame, top_n: int, min_shared: int, tile_size: int
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Pair articles that share list pages, without generating all pairs for a long list.

    Articles on exactly the same lists form a group, identified by its minimum id (``club``).
    Groups are paired by prefix filtering: two that share ``min_shared`` lists must share one
    outside the ``min_shared - 1`` most frequent lists of either. Each pass pairs groups only on
    prefix lists that contain few groups. It then drops the small lists, which merges groups and
    so shrinks the large lists for the next pass.

    Each pass yields its members with their ``club_key``, its groups, and the pairs ``one, two``.
    """
    max_size = tile_size
    while not members.isEmpty():
        members = members.selectExpr(
            "id", "lists", "sha2(to_json(lists), 256) AS club_key"
        )
        groups = materialize(
            top_n_per_group(members, ["club_key"], ["id"], top_n + 1, "place")
            .groupBy("club_key", "lists")
            .agg(F.expr("min(id) AS club"), F.expr("collect_list(id) AS nearest")),
            "clubs",
        )
        entries = groups.selectExpr("club_key", "club", "explode(lists) AS src")
        ranked = materialize(
            skew_join(entries, entries.groupBy("src").count(), "src")
            .groupBy("club_key", "club")
            .agg(F.expr("sort_array(collect_list((count, src))) AS rarest_first")),
            "ranked-lists",
        )
        prefixes = ranked.selectExpr(
            "struct(club AS id) AS node",
            f"inline(slice(rarest_first, 1, size(rarest_first) - {min_shared - 1}))",
        )
        citations = materialize(
            prefixes.filter(f"count <= {max_size}").drop("count"), "citations"
        )
        pairs = _group_cocited_nodes(citations, tile_size)
        yield members, groups, pairs.selectExpr(
            "one.id AS one", "explode(later.id) AS two"
        )

        large_lists = f"sort_array(filter(rarest_first, list -> list.count > {max_size}).src) AS lists"
        remaining = ranked.selectExpr("club_key", large_lists).filter(
            f"size(lists) >= {min_shared}"
        )
        members = materialize(
            skew_join(members.drop("lists"), remaining, "club_key"), "members"
        )
        max_size *= _GROUP_GROWTH_FACTOR


def _list_candidate_pairs(
    members: DataFrame, groups: DataFrame, pairs: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    """Return one pass's candidate nearest-neighbour pairs, based on shared list pages.

    For a given overlap, distance increases with the partner's id. So only the first few members
    of a group can be nearest neighbours, and each group only needs the first ``top_n`` partner
    groups for each overlap count.
    """
    pairs = pairs.distinct().toDF("id", "partner")
    overlaps = (
        _join_pair_attributes(pairs, groups.selectExpr("club AS id", "lists"))
        .selectExpr(
            "id", "partner", "size(array_intersect(lists, related_lists)) AS count"
        )
        .filter(f"count >= {min_shared}")
        .selectExpr("stack(2, id, partner, partner, id) AS (asker, club)", "count")
    )
    candidates = (
        top_n_per_group(overlaps, ["asker", "count"], ["club"], top_n, "place")
        .select("asker", "club")
        .union(groups.select("club", "club"))
        .transform(materialize, "near-clubs")
        .transform(skew_join, groups.select("club", "nearest"), "club")
        .join(groups.selectExpr("club AS asker", "club_key"), "asker")
    )
    return (
        skew_join(members, candidates, "club_key")
        .selectExpr("id", "explode(nearest) AS other")
        .filter("id != other")
        .selectExpr("least(id, other) AS id", "greatest(id, other) AS partner")
    )


def candidate_pairs(
    graph: LinkGraph, top_n: int, min_shared: int, list_threshold: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the articles with in-degree of at least ``min_shared``, and their candidate pairs.

    Articles get a new ``id`` ordered by in-degree and title. Each pair has ``id < partner`` and a
    ``shared_count`` of regular pages linking to both. Pairs that cannot reach ``min_shared`` even
    with their list pages are filtered out right after aggregation, before any join.

    Pairs are partitioned by their endpoint with lower in-degree, and each page emits that
    endpoint's partners as one row. This avoids shuffling individual pairs, most of which occur
    only once.
    """
    list_pages = graph.out_degrees().filter(f"out_degree > {list_threshold}")
    list_pages = materialize(
        list_pages.selectExpr("id AS src", "true AS is_list"), "list-pages"
    )
    edges = graph.hot_sources.join(graph.edges, list_pages, "left")
    cited = edges.groupBy("dst").agg(
        F.expr("count(*) AS in_degree"),
        F.expr("sort_array(collect_list(IF(is_list, src, NULL))) AS lists"),
    )
    cited = cited.filter(f"in_degree >= {min_shared}").join(
        graph.nodes.toDF("dst", "title"), "dst"
    )
    nodes = materialize(
        add_group_row_numbers(cited, "in_degree", ["title"], "place").selectExpr(
            "shiftleft(in_degree, 32) + place AS id",
            "dst",
            "title",
            "in_degree",
            "lists",
        ),
        "cited",
    )

    inlined = f"IF(size(lists) <= {_MAX_INLINE_LISTS}, lists, NULL)"
    dsts = nodes.selectExpr(
        "dst", f"(id, size(lists) AS list_count, {inlined} AS lists) AS node"
    )
    regular = graph.hot_targets.join(edges.filter("is_list IS NULL"), dsts).select(
        "src", "node"
    )
    regular = materialize(regular, "citations")
    cost = (
        regular.groupBy("src")
        .count()
        .agg(F.expr("sum(count * (count - 1) div 2)"))
        .first()[0]
    )
    bound = "least(one.list_count, two.list_count)"
    overlap = f"IF({bound} = 0, 0, nvl(array_size(array_intersect(one.lists, two.lists)), {bound}))"
    overlaps = (
        f"IF(one.list_count > 0, transform(later, two -> {overlap}), NULL) AS overlaps"
    )
    pairs = (
        _group_cocited_nodes(regular, tile_size)
        .selectExpr("one.id AS id", "later.id AS partners", overlaps)
        .repartition(
            estimate_task_count(nodes.sparkSession, cost or 0, _PAIRS_PER_TASK), "id"
        )
        .selectExpr("id", "overlaps", "posexplode_outer(partners) AS (place, partner)")
        .groupBy("id", "partner")
        .agg(
            F.expr("count(*) AS shared_count"),
            F.expr("max(nvl(get(overlaps, place), 0)) AS shared_lists"),
        )
        .filter(f"shared_count + shared_lists >= {min_shared}")
        .drop("shared_lists")
    )
    members = nodes.filter(f"size(lists) >= {min_shared}")
    passes = iter_list_group_passes(members, top_n, min_shared, tile_size)
    if list_pairs := [
        _list_candidate_pairs(*pass_dfs, top_n, min_shared) for pass_dfs in passes
    ]:
        pairs = (
            pairs.union(reduce(DataFrame.union, list_pairs).selectExpr("*", "0"))
            .groupBy("id", "partner")
            .agg(F.expr("sum(shared_count) AS shared_count"))
        )
    return nodes.drop("dst"), pairs


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to both endpoints, prefixing the partner's columns with ``related_``."""
    partners = nodes.toDF(
        *("partner" if c == "id" else f"related_{c}" for c in nodes.columns)
    )
    pairs = materialize_if_large(pairs, "pairs")
    return HotKeys(pairs, "partner").join(skew_join(pairs, nodes, "id"), partners)


def related_articles(
    graph: LinkGraph,
    top_n: int = 10,
    min_shared: int = 3,
    list_threshold: int = 256,
    tile_size: int = 256,
) -> DataFrame:
    """Return each article's ``top_n`` nearest neighbours with at least ``min_shared`` co-citations.

    Pages with more than ``list_threshold`` links are treated as list pages. This threshold and
    ``tile_size`` only control how the work is partitioned; the result is exact for any values.
    """
    nodes, pairs = candidate_pairs(graph, top_n, min_shared, list_threshold, tile_size)
    shared_lists = F.size(F.array_intersect("related_lists", "lists"))
    distance = f"""ln(greatest(in_degree, related_in_degree) / shared_count)
                   / ln({graph.nodes.count()} / least(in_degree, related_in_degree))"""
    scored_pairs = (
        _join_pair_attributes(pairs, nodes)
        .withColumn("shared_count", F.col("shared_count") + shared_lists)
        .filter(f"shared_count >= {min_shared}")
        .selectExpr(
            "stack(2, title, related_title, related_title, title) AS (title, related_title)",
            "shared_count",
            f"{distance} AS link_distance",
        )
    )
    # Treat distances that are equal to nine decimal places as ties.
    order_by = [F.expr("rint(link_distance * 1e9)"), "related_title"]
    return top_n_per_group(
        scored_pairs, ["title"], order_by, top_n, "related_rank"
    ).select("title", "related_rank", "related_title", "shared_count", "link_distance")
