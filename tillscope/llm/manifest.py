"""Merkle manifest for a dataset: a root hash over all rows, an inclusion proof per row, and a tree version per change.

Each part of the dataset, such as a language, has a tree over its rows ordered by id, and a top-level tree combines
these subroots. All trees are split into aligned blocks of at most `2**block_levels` nodes. A task processes one block
at a time, and the block roots become the nodes of the next tier.

A changed row creates a new version of the whole tree by path copying. Its ancestors are copied within its block and
then through the upper tiers in the same task, using the proof path propagated down to that block. This avoids skew:
blocks near the root never have to receive the versions of all the rows below them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillscope.functions.text import named
from tillscope.llm import hash_tree
from tillscope.llm.expressions import integer_id
from tillscope.scaling.joins import lookup_table, get_shuffle_partitions, skew_join
from tillscope.scaling.ordering import SlicedWindow
from tillscope.scaling.scratch import materialize_as_table, new_scratch_dir
from tillscope.sources import files

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 11
# Tombstone digest for a deleted row. It cannot match a real row, since even null fields have a non-empty encoding.
EMPTY_DIGEST = sha256(b"").hexdigest()
ROWS, PARTS = "rows", "parts"

DIGEST_LIST_TYPE = pa.list_(pa.string())
NODE_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        "position": pa.int64(),
        "width": pa.int64(),
        "digest": pa.string(),
    }
)
PATH_FIELDS = {
    "subroot": pa.string(),
    "sides": pa.string(),
    "siblings": DIGEST_LIST_TYPE,
}
PATH_SCHEMA = pa.schema({"part": pa.string(), "position": pa.int64(), **PATH_FIELDS})
VERSION_FIELDS = {
    "changed_leaf": pa.string(),
    "copied": DIGEST_LIST_TYPE,
    "changed_root": pa.string(),
}
PROOF_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "leaf": pa.string(),
        "root": pa.string(),
        **PATH_FIELDS,
        **VERSION_FIELDS,
    }
)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's SHA-256 digest, encoding each field as `<UTF-8 byte length>:<text>`, or `-` if it is null."""
    texts = (named(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, sides: Column, siblings: Column) -> Column:
    """Compute the root hash from a leaf and its proof. Compare it with a published root to verify a single row."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        pair = when(step["side"] == hash_tree.RIGHT, concat(step["sibling"], node))
        return sha2(pair.otherwise(concat(node, step["sibling"])), 256)

    def to_proof_step(sibling: Column, level: Column) -> Column:
        return struct(
            sibling.alias("sibling"), substring(sides, level + 1, 1).alias("side")
        )

    return aggregate(transform(siblings, to_proof_step), leaf, hash_with_sibling)


class MerkleBlock:
    """Merkle subtree over one aligned block of a tier. A node's `width` is the node count of its part in that tier."""

    def __init__(self, nodes: pa.Table, levels: int) -> None:
        self._levels = levels
        self._nodes = nodes.sort_by("position").to_pylist()
        # A partial last block is built to full height, but a part's only block uses the minimum height needed.
        self._height = min(levels, (self._nodes[0]["width"] - 1).bit_length())
        self._tree = hash_tree.build(
            [node["digest"] for node in self._nodes], self._height
        )

    def as_node(self) -> dict:
        """Return the block's root as a node of the parent tier."""
        first = self._nodes[0]
        location = {
            "position": first["position"] >> self._levels,
            "width": ((first["width"] - 1) >> self._levels) + 1,
        }
        return {"part": first["part"], **location, "digest": self._tree.digest}

    def walk(self, block_path: dict) -> Iterator[tuple[hash_tree.Node, dict]]:
        """Yield the root of the whole tree and each node with its full proof path, given the block's proof path."""
        root = hash_tree.build_tree_from_proof(
            self._tree, block_path["sides"], block_path["siblings"]
        )
        for index, node in enumerate(self._nodes):
            sides = hash_tree.get_path_sides(index, self._height) + block_path["sides"]
            siblings = hash_tree.get_proof_siblings(root, sides)
            yield root, {
                **node,
                "subroot": block_path["subroot"],
                "sides": sides,
                "siblings": siblings,
            }


def _group_by_block(nodes: DataFrame, levels: int) -> GroupedData:
    blocks = nodes.withColumn("block", shiftright("position", levels))
    return blocks.repartition(get_shuffle_partitions(blocks), "part", "block").groupBy(
        "part", "block"
    )


def _build_leaf_tier(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    widths = lookup_table(leaves.groupBy("part").agg(count("*").alias("width")))
    return skew_join(
        SlicedWindow(["part"], order_by).numbered(leaves, "position"), widths, "part"
    )


def _write_tiers(nodes: DataFrame, folder: str, levels: int) -> DataFrame:
    """Write `nodes` and every tier above it to numbered folders, and return the top tier (one node per part)."""

    def compute_block_root(block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([MerkleBlock(block, levels).as_node()], NODE_SCHEMA)

    tier = 0
    while True:
        nodes.write.parquet(f"{folder}/{tier:02d}")
        nodes = nodes.sparkSession.read.schema(nodes.schema).parquet(
            f"{folder}/{tier:02d}"
        )
        if nodes.where(col("width") > 1).isEmpty():
            return nodes
        blocks = _group_by_block(nodes.select(*NODE_SCHEMA.names), levels)
        nodes = blocks.applyInArrow(compute_block_root, from_arrow_schema(NODE_SCHEMA))
        tier = tier + 1


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest over the given `fields` of each row. Create one with `write` or load it with `open`."""

    spark: SparkSession
    folder: str
    fields: tuple[str, ...]
    block_levels: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        part_by: str = "lang",
        block_levels: int = BLOCK_LEVELS,
    ) -> "Manifest":
        """Hash each row once and write the manifest to a new folder, by default in the shared scratch directory.

        Parts are ordered by their UTF-8 bytes and rows by `doc_id`, both nulls first. Ties on id are broken by digest,
        and each duplicate row gets its own leaf. Columns outside `fields` are not hashed. An empty table has no root.
        `block_levels` only affects how the work is partitioned, not the digests.
        """
        if block_levels < 1:
            raise ValueError(f"block_levels must be at least 1, not {block_levels}")
        spark = docs.sparkSession
        folder = folder or new_scratch_dir(spark, "manifest")
        part_key = coalesce(concat(lit("+"), named(part_by).cast("string")), lit(""))
        row_id = monotonically_increasing_id().alias("row")
        leaves = docs.select(
            part_key.alias("part"),
            integer_id(),
            leaf_digest(fields).alias("digest"),
            row_id,
        )
        leaves = _build_leaf_tier(
            materialize_as_table(leaves), ["doc_id", "digest", "row"]
        ).drop("row")
        subroots = _write_tiers(leaves, f"{folder}/{ROWS}", block_levels)
        subroots = subroots.select(
            lit("").alias("part"), col("part").alias("name"), "digest"
        )
        _write_tiers(
            _build_leaf_tier(subroots, ["name"]), f"{folder}/{PARTS}", block_levels
        )
        layout = lit(list(fields)).alias("fields"), lit(block_levels).alias(
            "block_levels"
        )
        spark.range(1, numPartitions=1).select(*layout).write.parquet(
            f"{folder}/layout"
        )
        return cls(spark, folder, tuple(fields), block_levels)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load an existing manifest. Fails if the manifest was only partially written."""
        fields, block_levels = spark.read.parquet(f"{folder}/layout").first()
        return cls(spark, folder, tuple(fields), block_levels)

    @property
    def root(self) -> str | None:
        """The Merkle root of the whole dataset."""
        root_row = self._tiers(PARTS)[-1].first()
        return root_row and root_row.digest

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot` and `root`, with its inclusion proof.

        The proof consists of the `sides` and `siblings` to pass to `compute_root_from_proof`.
        """
        leaves = self._tiers(ROWS)[0].withColumn(
            "changed_leaf", lit(None).cast("string")
        )
        return self._versions(leaves).drop(*VERSION_FIELDS)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return `proofs` with a new tree version for each row that was modified or deleted in `docs`.

        A version applies only that change: the `changed_leaf`, its `copied` ancestors from the bottom up, and the
        `changed_root`. All other nodes are shared with the manifest. These three columns are null if `docs` contains
        at least one unchanged copy of the row. Otherwise the new leaf is the lowest `unlisted` digest with the same
        id, or `EMPTY_DIGEST` if there is none.
        """
        current_leaves = materialize_as_table(self._leaves_of(docs))
        null_safe_id = struct("doc_id").alias("id")
        intact = current_leaves.select("digest", lit(True).alias("intact")).distinct()
        changes = (
            self._unlisted(current_leaves)
            .groupBy(null_safe_id)
            .agg(F.min("digest").alias("successor"))
        )
        leaves = skew_join(
            self._tiers(ROWS)[0].select("*", null_safe_id), intact, "digest", "left"
        )
        changed_leaf = when(
            col("intact").isNull(), coalesce("successor", lit(EMPTY_DIGEST))
        ).alias("changed_leaf")
        return self._versions(
            skew_join(leaves, changes, "id", "left").select(
                "doc_id", *NODE_SCHEMA.names, changed_leaf
            )
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of rows that are not in the manifest, i.e. inserted or modified rows."""
        return self._unlisted(self._leaves_of(docs)).select(
            "doc_id", col("digest").alias("leaf")
        )

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        return docs.select(integer_id(), leaf_digest(self.fields).alias("digest"))

    def _unlisted(self, leaves: DataFrame) -> DataFrame:
        return skew_join(
            leaves,
            self._tiers(ROWS)[0].select("digest").distinct(),
            "digest",
            "left_anti",
        )

    def _tiers(self, tree_name: str) -> list[DataFrame]:
        folder = f"{self.folder}/{tree_name}"
        return [
            self.spark.read.parquet(f"{folder}/{tier}")
            for tier in files.children(self.spark, folder)
        ]

    def _hand_down(self, paths: DataFrame, tiers: Sequence[DataFrame]) -> DataFrame:
        """Propagate proof paths from the tier above `tiers[-1]` down to `tiers[0]`."""
        levels = self.block_levels

        def extend_paths(nodes: pa.Table, block_path: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [
                    node
                    for _, node in MerkleBlock(nodes, levels).walk(
                        *block_path.to_pylist()
                    )
                ],
                PATH_SCHEMA,
            )

        for nodes in reversed(tiers):
            blocks = _group_by_block(nodes, levels).cogroup(_group_by_block(paths, 0))
            paths = blocks.applyInArrow(extend_paths, from_arrow_schema(PATH_SCHEMA))
        return paths

    def _block_paths(self) -> DataFrame:
        """Return the proof path from each leaf block to the root."""
        *lower_tiers, top_tier = self._tiers(PARTS)
        empty_path = {
            "subroot": lit(""),
            "sides": lit(""),
            "siblings": array().cast("array<string>"),
        }
        paths = self._hand_down(top_tier.withColumns(empty_path), lower_tiers).select(
            "position", "sides", "siblings"
        )
        subroots = (
            self._tiers(PARTS)[0]
            .select("position", "name", "digest")
            .toDF("position", "part", "subroot")
        )
        paths = subroots.join(paths, "position").withColumn(
            "position", lit(0).cast("long")
        )
        return self._hand_down(paths, self._tiers(ROWS)[1:-1])

    def _versions(self, leaves: DataFrame) -> DataFrame:
        levels = self.block_levels

        def build_proofs(nodes: pa.Table, block_path: pa.Table) -> pa.Table:
            rows = []
            for root, row in MerkleBlock(nodes, levels).walk(*block_path.to_pylist()):
                if row["changed_leaf"]:
                    new_root = hash_tree.replace_leaf(
                        root, row["sides"], row["changed_leaf"]
                    )
                    row["copied"] = [
                        node.digest
                        for node in hash_tree.get_ancestors(new_root, row["sides"])
                    ]
                    row["changed_root"] = new_root.digest
                rows.append({**row, "leaf": row["digest"], "root": root.digest})
            return pa.Table.from_pylist(rows, PROOF_SCHEMA)

        blocks = _group_by_block(leaves, levels).cogroup(
            _group_by_block(self._block_paths(), 0)
        )
        return blocks.applyInArrow(build_proofs, from_arrow_schema(PROOF_SCHEMA))
