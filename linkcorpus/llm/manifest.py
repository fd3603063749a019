"""A Merkle manifest: a root hash for the corpus and a short inclusion proof for each document.

Each document is a leaf. The leaves of a source are sorted by id and hashed in groups of sixteen
until one *subroot* remains. The subroots, sorted by source, are hashed the same way into the root.
Each level groups by position, so even a heavily skewed source is never handled by a single task.

Verification joins the documents of each *tile* (256 consecutive leaves) to their few ancestor
nodes. Those nodes cache their hash states, which are used to recompute a root from each digest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkcorpus.llm.midstates import MerkleNode, recompute_root
from linkcorpus.llm.tasks import iter_chunks, map_batches
from linkcorpus.runtime.scratch import (
    ScratchTable,
    materialize,
    scratch_scope,
    write_and_read,
)
from linkcorpus.runtime.skew import HotKeys, add_group_row_numbers, skew_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
"""Columns hashed into a leaf, each encoded as ``<byte length>:<value>``, or ``-`` if null."""

_FANOUT_BITS = 4
_TILE_BITS = 2 * _FANOUT_BITS
_CLAIM_BATCH_SIZE = 1024

# Tree keys are encoded so that the null source sorts first and none collides with the top tree's.
_TREE_KEY_EXPR = "nvl(concat('+', source), '') AS tree"
_TOP_TREE_KEY = "'*'"

_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.string()})
_PROOF_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(["source", "leaf", "subroot", "root"], pa.string())
    | {"proof": pa.list_(_PROOF_STEP_TYPE), "folded_root": pa.string()}
)


def _store_leaf_digests(docs: DataFrame) -> DataFrame:
    """Materialize each row's tree key, id and digest, with a ``row_no`` to distinguish duplicates."""
    fields = (
        f"nvl(concat(octet_length(string({f})), ':', string({f})), '-')" for f in FIELDS
    )
    return materialize(
        docs.selectExpr(
            _TREE_KEY_EXPR,
            "bigint(doc_id) AS doc_id",
            f"sha2(concat({', '.join(fields)}), 256) AS digest",
            "monotonically_increasing_id() AS row_no",
        ),
        "digests",
    )


def _assign_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    numbered = add_group_row_numbers(nodes, "tree", order_by, "place", "bigint")
    return numbered.withColumn("place", F.col("place") - 1)


def _build_merkle_trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build each ``tree``; return all internal nodes and each tree's ``top`` hash and ``height``."""
    levels = []
    for level in count(1):
        table = ScratchTable("tree-level")
        groups = table.save(
            nodes.groupBy("tree", F.expr(f"shiftright(place, {_FANOUT_BITS}) AS run"))
            .agg(F.expr("sort_array(collect_list((place, digest))).digest AS digests"))
            .selectExpr(
                "tree",
                f"{level} AS level",
                "run AS place",
                "array_join(digests, '') AS children",
                "run = 0 AND size(digests) = 1 AS is_top",
            ),
            parents=F.expr("count_if(NOT is_top)"),
        )
        levels.append(groups)
        if not table.metrics["parents"]:
            groups = reduce(DataFrame.union, levels)
            roots = groups.where("is_top").selectExpr(
                "tree", "children AS top", "level - 1 AS height"
            )
            return groups.where("NOT is_top").drop("is_top"), roots
        nodes = groups.where("NOT is_top").withColumn("digest", F.sha2("children", 256))


def _path_to_root(
    parents: dict, in_top: bool, position: int
) -> Iterator[tuple[MerkleNode, int]]:
    """Yield ``(ancestor, child slot)`` pairs from a leaf position up to the root of its tree."""
    for level in count(1):
        position, slot = divmod(position, 1 << _FANOUT_BITS)
        if (in_top, level, position) not in parents:
            return
        yield parents[in_top, level, position], slot


def _build_tile_proofs(tile: dict) -> Iterator[dict]:
    parents = {
        (row["in_top"], row["level"], row["place"]): MerkleNode(
            row["children"].encode()
        )
        for row in tile["parents"]
    }
    top_tree_path = [*_path_to_root(parents, True, tile["source_place"])]
    for claim in tile["claims"]:
        path = [*_path_to_root(parents, False, claim["place"]), *top_tree_path]
        yield tile | claim | {
            "proof": [(slot, parent.siblings(slot)) for parent, slot in path],
            "folded_root": recompute_root(claim["digest"].encode(), path),
        }


def _build_proof_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "claims", _CLAIM_BATCH_SIZE):
        rows = [row for tile in batch.to_pylist() for row in _build_tile_proofs(tile)]
        yield pa.RecordBatch.from_pylist(rows, _PROOF_SCHEMA)


@dataclass(frozen=True)
class Manifest:
    """The persisted Merkle trees of a corpus.

    ``leaves`` holds each document's ``digest`` and its position (``place``) in its ``tree``.
    ``parents`` holds the ``children`` of each internal node. ``sources`` holds each ``source`` with
    its ``subroot`` and the corpus ``root``.
    """

    leaves: DataFrame
    parents: DataFrame
    sources: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Read a manifest saved by :meth:`build`."""
        tables = ("leaves", "parents", "sources")
        return cls(*(spark.read.parquet(f"{path}/{table}") for table in tables))

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "Manifest":
        """Hash the :data:`FIELDS` of all rows and write the trees to ``path``, overwriting old ones.

        Every row becomes a leaf, including duplicates, and nulls hash differently from empty
        values. Null sources and ids sort first, and ties on id are broken by digest. If a source
        has a single leaf, that leaf is its subroot; likewise, a single subroot is the root. Other
        columns are ignored. Document text is never shuffled.
        """
        with scratch_scope(docs.sparkSession):
            numbered = _assign_positions(
                _store_leaf_digests(docs), "doc_id", "digest", "row_no"
            ).drop("row_no")
            leaves = write_and_read(numbered, f"{path}/leaves")
            source_parents, subroots = _build_merkle_trees(leaves)
            subroots = subroots.toDF("own", "digest", "height").withColumn(
                "tree", F.expr(_TOP_TREE_KEY)
            )
            subroots = materialize(_assign_positions(subroots, "own"), "subroots")
            top_parents, roots = _build_merkle_trees(subroots)
            root, top_height = roots.select("top", "height").first() or (None, 0)
            sources = subroots.selectExpr(
                "own AS tree",
                "IF(own = '', NULL, substring(own, 2)) AS source",
                "place AS source_place",
                "digest AS subroot",
                f"greatest(height, {top_height}, 1) AS levels",
            ).withColumn("root", F.lit(root).cast("string"))
            return cls(
                leaves,
                write_and_read(source_parents.union(top_parents), f"{path}/parents"),
                write_and_read(sources, f"{path}/sources"),
            )

    @property
    def root(self) -> str | None:
        """The root digest to publish, or None for an empty corpus."""
        return next((row.root for row in self.sources.take(1)), None)

    def _claims(self, docs: DataFrame) -> DataFrame:
        """Look up each row's expected ``place`` and ``leaf``; both are null if there is no match."""
        doc_key = F.expr("concat_ws(':', tree, nvl(string(doc_id), '')) AS name")
        by_digest = self.leaves.groupBy("digest").agg(F.expr("min(place) AS same"))
        by_doc_key = self.leaves.groupBy(doc_key).agg(
            F.expr("min((place, digest)) AS named")
        )
        digests = _store_leaf_digests(docs).select("*", doc_key)
        joined = HotKeys(digests, "name").join(
            skew_join(digests, by_digest, "digest", "left"), by_doc_key, "left"
        )
        return materialize(
            joined.selectExpr(
                *("tree", "doc_id", "digest", "row_no"),
                "nvl(same, named.place) AS place",
                "nvl2(same, digest, named.digest) AS leaf",
            ),
            "claims",
        )

    def _parents_above(self, tiles: DataFrame) -> DataFrame:
        """Collect the source and all ancestor nodes up to the root for each ``tree, tile, part``."""

        def ancestors_expr(tree: str, position: str, first_level: int) -> str:
            ancestor_position = f"shiftright({position}, {_FANOUT_BITS} * level)"
            return f"""transform(sequence({first_level}, greatest(levels, {first_level})),
                level -> ({tree} AS tree, level AS level, {ancestor_position} AS place))"""

        leaf_parents = f"""transform(sequence(0, {(1 << _FANOUT_BITS) - 1}), run ->
            (own AS tree, 1 AS level, shiftleft(tile, {_FANOUT_BITS}) + run AS place))"""
        tile_ancestors = ancestors_expr("own", f"shiftleft(tile, {_TILE_BITS})", 2)
        tiles = materialize(skew_join(tiles, self.sources, "tree"), "tiles")
        tiles = tiles.withColumnRenamed("tree", "own")
        ancestor_keys = tiles.selectExpr(
            "*",
            f"inline(concat({leaf_parents}, {tile_ancestors}, {ancestors_expr(_TOP_TREE_KEY, 'source_place', 1)}))",
        )
        parent = f"(tree = {_TOP_TREE_KEY} AS in_top, level, place, children)"
        return (
            HotKeys(ancestor_keys, "tree", "level", "place")
            .join(ancestor_keys, self.parents, "left")
            .groupBy(F.col("own").alias("tree"), "tile", "part")
            .agg(
                *(
                    F.first(c).alias(c)
                    for c in ("source", "source_place", "subroot", "root")
                ),
                F.expr(
                    f"collect_list({parent}) FILTER (WHERE children IS NOT NULL) AS parents"
                ),
            )
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, which may be any subset or a modified copy of the corpus.

        Returns each row's ``doc_id`` and ``source``; its ``leaf``, ``subroot`` and ``root`` from
        the manifest; the ``proof``, a ``slot`` and the concatenated ``siblings`` for each level
        from the bottom up; the ``folded_root`` recomputed from the row and that proof; and
        ``verified``, which is true if the two roots are equal.

        A row is compared with the first leaf that has the same digest, falling back to the first
        with the same source and id (null-safe). Unmatched rows are not verified and have nulls in
        the remaining columns. Other input columns are ignored.
        """
        claims = self._claims(docs)
        matched = claims.where("place IS NOT NULL")
        matched = matched.withColumn("tile", F.shiftright("place", _TILE_BITS))
        # Only duplicate rows can push a tile over the batch size; it is then salted into parts.
        tiles = matched.groupBy("tree", "tile").agg(
            F.expr(f"ceil(count(*) / {_CLAIM_BATCH_SIZE}) AS parts")
        )
        tiles = materialize(tiles, "tile-sizes")
        tile_claims = (
            HotKeys(matched, "tree", "tile")
            .join(matched, tiles)
            .groupBy("tree", "tile", F.expr("pmod(xxhash64(row_no), parts) AS part"))
            .agg(F.expr("collect_list((doc_id, place, leaf, digest)) AS claims"))
        )
        parts = tiles.selectExpr(
            "tree", "tile", "explode(sequence(0L, parts - 1)) AS part"
        )
        joined = tile_claims.join(
            self._parents_above(parts).hint("merge"), ["tree", "tile", "part"]
        )
        proofs = map_batches(
            joined, _build_proof_batches, from_arrow_schema(_PROOF_SCHEMA)
        )
        unmatched = claims.where("place IS NULL").selectExpr(
            "doc_id", "IF(tree = '', NULL, substring(tree, 2)) AS source"
        )
        return proofs.unionByName(unmatched, allowMissingColumns=True).withColumn(
            "verified", F.expr("nvl(folded_root = root, false)")
        )
