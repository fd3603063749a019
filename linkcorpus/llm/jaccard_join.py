"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Each distinct shingle set is represented as a point, its count vector. R-trees over these points
prune pairs that cannot reach the threshold, and the remaining candidates are verified on the sets.

A single tree over the corpus would not fit in a task and would prune poorly in so many dimensions.
Prefix filtering therefore first groups the points into *cells*, one per rare token that similar
sets must share. Large cells are split into *tiles* of bounded size, and trees are built over the
tiles. This partitioning introduces no false negatives.

Clustering needs only enough edges to connect each component. Members of large cells are first
compared with a few *hubs*, and only pairs still in different components are searched exhaustively.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.graph.components import component_labels
from linkcorpus.llm.arrays import Ragged, mark_run_starts
from linkcorpus.llm.count_min import BLOCK_BYTES
from linkcorpus.llm.rows import (
    COLLECT_SALTS_EXPR,
    join_salted,
    keep_documents,
    add_salt,
)
from linkcorpus.llm.rtree import CountVectorTree
from linkcorpus.llm.shingles import build_shingle_sets
from linkcorpus.llm.tasks import map_batches
from linkcorpus.runtime.scratch import ScratchTable, materialize
from linkcorpus.runtime.sizes import get_shuffle_partitions
from linkcorpus.runtime.skew import prefilter_by_keys

_MIN_TILE_SIDE = 32
_TILES_PER_TASK = 8
_EXTRA_HUBS = 4
_PAIRS_PER_POINT = 8


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and performance settings for the join.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles of ``shingle_words`` words; a shorter document is a single shingle. Two documents match
    if their Jaccard similarity is at least ``threshold``.

    The other settings affect only performance: ``groups`` is the count vector dimension,
    ``tile_sets`` the maximum sets on each side of a tile, ``crowd_sets`` the sets per hub at which
    a cell counts as crowded, and ``block_bytes`` the amount of text a task shingles at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    groups: int = 64
    tile_sets: int = 2048
    crowd_sets: int = 8
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < threshold <= 1")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile is split across output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_tile_start = np.flatnonzero(mark_run_starts(batch["tile"].to_numpy()))[-1]
        if last_tile_start:
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _search_tiles(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in _rebatch_by_tile(batches):
        points = np.column_stack(
            [
                np.cumsum(mark_run_starts(members["tile"].to_numpy())),
                np.unique(members["label"], return_inverse=True)[1],
                members["n_shingles"],
                Ragged.from_binary(members["counts"], np.int32).values.reshape(
                    len(members), -1
                ),
            ]
        ).astype(np.int32)
        nodes = members["node"].to_numpy()
        indexed = np.flatnonzero(members["in_tree"])
        probing = np.flatnonzero(members["is_probe"])
        for probes, matches in CountVectorTree(points[indexed]).search(
            points[probing], threshold
        ):
            left = nodes[probing[probes]]
            right = nodes[indexed[matches]]
            yield pa.record_batch(
                {"src": np.minimum(left, right), "dst": np.maximum(left, right)}
            )


class _Cells(NamedTuple):
    """Materialized cells, with ``pairs`` estimating their number of cross-label pairs.

    ``crowds`` holds the crowded cells, which account for ``crowded_pairs`` of those pairs.
    ``outsiders`` counts the members of crowded cells that lack the cell's most frequent label.
    """

    rows: DataFrame
    crowds: DataFrame
    pairs: float
    crowded_pairs: float
    outsiders: int


class SimilarityJoin:
    """Similarity search over materialized shingle sets, with one point per distinct set."""

    def __init__(self, docs: DataFrame, settings: JaccardSettings) -> None:
        self._settings = settings
        self._threshold = settings.exact_threshold
        sets = build_shingle_sets(
            docs,
            settings.shingle_words,
            self._threshold,
            settings.groups,
            settings.block_bytes,
        )
        self.sets = add_salt(materialize(sets, "shingle-sets"), "node")
        point_expr = "struct(node, n_shingles, novelty, n_indexed, prefix, counts)"
        distinct = (
            self.sets.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.expr(f"min_by({point_expr}, node) AS point"),
                F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS first"),
                F.expr(COLLECT_SALTS_EXPR),
            )
        )
        table = ScratchTable("points")
        self.points = table.save(
            distinct.select("*", "point.*").drop("point"), size=F.count("*")
        )
        self._point_count: int = table.metrics["size"]
        self.verified_pairs = 0
        """Running total of candidate pairs verified by exact set comparison, across searches."""

    @staticmethod
    def _postings(points: DataFrame) -> DataFrame:
        postings = add_salt(points, "node").selectExpr(
            "*", "posexplode(prefix) AS (place, token)"
        )
        return postings.withColumn("indexed", F.expr("place < n_indexed")).drop("salts")

    def _links(self, members: DataFrame) -> DataFrame:
        """Search the tiles assigned in ``members`` and verify the resulting candidate pairs."""
        tile_points = members.join(
            self.points.select("node", "n_shingles", "counts"), "node"
        )
        tiles = tile_points.repartition("tile").sortWithinPartitions("tile")
        candidates = map_batches(
            tiles, partial(_search_tiles, self._threshold), "src long, dst long"
        )
        pairs = materialize(candidates.distinct(), "pairs")
        nodes = materialize(
            pairs.selectExpr("explode(array(src, dst)) AS node").distinct(), "ends"
        )
        node_sets = prefilter_by_keys(
            self.sets.filter("counts IS NOT NULL"), nodes, "node"
        )
        # Both join inputs come directly from a shuffle, so Spark can split a hub's skewed partition.
        for side in ("src", "dst"):
            sets = node_sets.selectExpr(
                f"node AS {side}", f"(n_shingles, shared) AS {side}_set"
            )
            pairs = pairs.join(sets.hint("merge"), side)
        table = ScratchTable("verified-pairs")
        verified = table.save(
            pairs.selectExpr(
                "src",
                "dst",
                "bigint(size(array_intersect(src_set.shared, dst_set.shared))) AS n_common",
                "src_set.n_shingles + dst_set.n_shingles AS n_both",
            ),
            size=F.count("*"),
        )
        self.verified_pairs += table.metrics["size"]
        numerator, denominator = self._threshold.as_integer_ratio()
        overlaps = verified.selectExpr(
            "src", "dst", "n_common", "n_both - n_common AS n_union"
        )
        return overlaps.filter(f"{denominator} * n_common >= {numerator} * n_union")

    def _first_hub_links(self) -> DataFrame:
        """Link each crowded cell's lowest-novelty member to the members similar to it.

        This connects a near-duplicate cluster with about one comparison per member, not all pairs.
        """
        postings = self._postings(self.points)
        cells = postings.groupBy("token").agg(
            F.expr("min_by(node, (novelty, node)) AS hub"),
            F.expr(
                f"count(*) >= {self._settings.crowd_sets} AND any(indexed) AS crowded"
            ),
            F.expr(COLLECT_SALTS_EXPR),
        )
        members = join_salted(postings, cells.filter("crowded"), "token").selectExpr(
            f"xxhash64(hub, node div {_MIN_TILE_SIDE**2}) AS tile",
            "stack(2, hub, true, false, node, false, true) AS (node, in_tree, is_probe)",
        )
        return self._links(members.distinct().withColumn("label", F.col("node")))

    def _cells(self, points: DataFrame, n_hubs: int = 1) -> _Cells:
        """Find cells with more than one ``label``. A cell's ``core`` is its most frequent label."""
        by_label = (
            self._postings(points)
            .groupBy("token", "label")
            .agg(
                F.expr("count(*) AS total"),
                F.expr("count_if(indexed) AS total_indexed"),
                *(
                    F.expr(f"bit_xor(xxhash64({seed}, node, indexed)) AS sum{seed}")
                    for seed in (0, 1)
                ),
                F.expr(COLLECT_SALTS_EXPR),
            )
        )
        cells = by_label.groupBy("token").agg(
            F.expr("sum(total) AS total"),
            F.expr("sum(total_indexed) AS total_indexed"),
            F.expr("max((total, total_indexed, label)) AS core"),
            F.expr("(bit_xor(sum0), bit_xor(sum1)) AS membership"),
            F.expr("array_distinct(flatten(collect_set(salts))) AS salts"),
        )
        # Deduplicate cells by membership: similar sets share many tokens, and cells with the same
        # members produce the same pairs.
        cells = (
            cells.filter("total > core.total AND total_indexed > 0")
            .groupBy("membership")
            .agg(
                F.expr(
                    "min_by((token, total, total_indexed, core, salts), token) AS cell"
                )
            )
            .select("cell.*")
        )
        table = ScratchTable("cells")
        is_crowded = f"total >= {self._settings.crowd_sets * n_hubs}"
        non_core_count = f"IF({is_crowded}, total - core.total, 0)"
        cells = table.save(
            cells,
            pairs=F.expr("nvl(sum(double(total) * (total - core.total)), 0)"),
            crowded_pairs=F.expr(f"nvl(sum(double(total) * {non_core_count}), 0)"),
            outsiders=F.expr(f"nvl(sum({non_core_count}), 0)"),
        )
        return _Cells(cells, cells.filter(is_crowded), **table.metrics)

    def _search(
        self, points: DataFrame, cells: DataFrame, roles: str, n_pairs: float
    ) -> DataFrame:
        """Partition each cell into grids of tree buckets by probe buckets, and search each tile.

        ``roles`` is a SQL generator expression for each member's rows: whether the row applies, its
        grid, its tree and probe flags, and the sizes of its own and the opposite side. Bucket sizes
        are capped by the size of the opposite side, and chosen to give each task several tiles for
        the estimated ``n_pairs``.
        """
        pairs_per_tile = int(
            n_pairs / _TILES_PER_TASK / get_shuffle_partitions(points.sparkSession)
        )
        max_side = min(
            max(isqrt(pairs_per_tile), _MIN_TILE_SIDE), self._settings.tile_sets
        )

        def count_buckets(side: str, opposite_side: str) -> str:
            return f"ceil({side} / least(greatest({opposite_side}, {_MIN_TILE_SIDE}), {max_side}))"

        role = f"{roles} AS (applies, grid, in_tree, is_probe, own_side, other_side)"
        own_bucket = f"pmod(xxhash64(node, token), {count_buckets('own_side', 'other_side')}) AS own"
        other_buckets = f"explode(sequence(0L, {count_buckets('other_side', 'own_side')} - 1)) AS other"
        tile = "xxhash64(token, grid, if(is_probe, array(other, own), array(own, other))) AS tile"
        return self._links(
            join_salted(self._postings(points), cells, "token")
            .selectExpr(
                "*", f"total > {max_side} AS large", "label = core.label AS in_core"
            )
            .selectExpr("token", "node", "label", role)
            .filter("applies AND other_side > 0")
            .selectExpr("*", own_bucket, other_buckets)
            .selectExpr(tile, "node", "label", "in_tree", "is_probe")
        )

    def _hub_links(self, points: DataFrame, cells: _Cells, n_hubs: int) -> DataFrame:
        """Match each crowded cell's non-core members against about ``n_hubs`` hash-sampled hubs."""
        is_hub = f"pmod(xxhash64({n_hubs}, node, token), total) < {n_hubs}"
        roles = f"""stack(2,
            {is_hub},    0, true,  false, {n_hubs}L, total - core.total,
            NOT in_core, 0, false, true,  total - core.total, {n_hubs}L)"""
        return self._search(points, cells.crowds, roles, n_hubs * cells.outsiders)

    def _links_between(self, points: DataFrame, cells: _Cells) -> DataFrame:
        """Return all similar pairs of points that differ in ``label``.

        A small cell is one tile. A large cell uses two grids to skip pairs within its core: a tree
        of non-core members probed by all members, and a tree of the core probed by non-core members.
        """
        rest = "total - core.total"
        rest_indexed = "total_indexed - core.total_indexed"
        roles = f"""stack(5,
            NOT large,                         0, indexed, true,  1L, 1L,
            large AND indexed AND NOT in_core, 1, true,    false, {rest_indexed}, total,
            large,                             1, false,   true,  total, {rest_indexed},
            large AND indexed AND in_core,     2, true,    false, core.total_indexed, {rest},
            large AND NOT in_core,             2, false,   true,  {rest}, core.total_indexed)"""
        return self._search(points, cells.rows, roles, cells.pairs)

    def all_links(self) -> DataFrame:
        """Return all similar pairs of points as ``src, dst, n_common, n_union``."""
        points = self.points.withColumn("label", F.col("node"))
        return self._links_between(points, self._cells(points))

    def _labelled(self, edges: DataFrame) -> DataFrame:
        labels = component_labels(edges.select("src", "dst")).withColumnRenamed(
            "id", "node"
        )
        points = self.points.join(labels, "node", "left")
        return points.withColumn("label", F.coalesce("label", "node"))

    def components(self) -> DataFrame:
        """Return the points with a ``label`` identifying their connected component.

        Each iteration compares crowded cells with more hubs, until an exhaustive search across the
        current components would leave few candidate pairs to verify per point. The latest hubs
        serve as a sample for estimating the fraction of pairs that become candidates.
        """
        edges = self._first_hub_links()
        n_hubs = 1
        candidate_rate = 1.0
        while True:
            points = self._labelled(edges)
            n_hubs = n_hubs * _EXTRA_HUBS
            cells = self._cells(points, n_hubs)
            if (
                cells.crowded_pairs * candidate_rate
                <= _PAIRS_PER_POINT * self._point_count
            ):
                return self._labelled(edges.union(self._links_between(points, cells)))
            prev_verified = self.verified_pairs
            edges = edges.union(self._hub_links(points, cells, n_hubs))
            candidate_rate = (self.verified_pairs - prev_verified + 1) / (
                n_hubs * cells.outsiders
            )


def similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return all similar pairs of distinct sets as ``doc_id, other_id, n_common, n_union``.

    Documents with identical sets are represented by their minimum id. The output is quadratic in
    the size of a near-duplicate cluster; :func:`near_duplicate_groups` finds the clusters without
    enumerating their pairs, and documents how edge cases are handled.
    """
    join = SimilarityJoin(docs, settings)
    edges = join.all_links()
    for side in ("src", "dst"):
        edges = edges.join(
            join.points.selectExpr(f"node AS {side}", f"first AS {side}_first"), side
        )
    return edges.selectExpr(
        "least(src_first, dst_first).doc_id AS doc_id",
        "greatest(src_first, dst_first).doc_id AS other_id",
        "n_common",
        "n_union",
    )


def _find_representatives(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each row's ``key, doc_id, n_shingles`` and component representative (``leader``)."""
    join = SimilarityJoin(docs, settings)
    points = add_salt(join.components().withColumnRenamed("salts", "set_salts"), "node")
    leaders = points.groupBy("label").agg(
        F.expr("min(first) AS leader"), F.expr(COLLECT_SALTS_EXPR)
    )
    set_leaders = join_salted(points, leaders, "label").selectExpr(
        "digest", "leader", "set_salts AS salts"
    )
    cols = ["key", "doc_id", "n_shingles"]
    empty_docs = join.sets.filter("digest IS NULL").selectExpr(
        *cols, "(doc_id IS NULL AS unnamed, doc_id, key)"
    )
    return (
        join_salted(join.sets, set_leaders, "digest")
        .select(*cols, "leader")
        .union(empty_docs)
    )


def near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if all its
    ids are null. Null, empty or blank text has no shingles and matches nothing. Rows with duplicate
    ids are treated as separate documents and matched only on text. Other columns are ignored.
    """
    return _find_representatives(docs, settings).selectExpr(
        "doc_id", "n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the minimum-id row, with all columns, of each :func:`near_duplicate_groups` group."""
    return keep_documents(
        docs,
        _find_representatives(docs, settings).filter("key = leader.key").select("key"),
    )
