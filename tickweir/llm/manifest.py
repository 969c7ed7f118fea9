"""A Merkle manifest that commits to a whole corpus with one root digest and detects which documents later changed.

Each source has a Merkle tree over its documents, ordered by ``doc_id``. An outer tree over those subroots, ordered by
source, gives the root. The trees are partitioned into aligned blocks, each a whole subtree, and the block roots form
the next tier of blocks. No task holds more than one block at a time, regardless of the size or number of sources.

The manifest stores the leaves and an inclusion proof for the root of each leaf block. A single task can therefore
rebuild the path from its block to the root and derive a tree version for each changed leaf, with no need to process
those versions together in the upper blocks.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweir.llm import merkle
from tickweir.llm.batches import iter_batches, iter_rows
from tickweir.llm.tables import join_lookup, salted_join, materialize
from tickweir.session import new_work_dir

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# A block is a subtree of this height, so it has up to 729 leaves.
BLOCK_HEIGHT = 6

_BLOCK_KEYS = ["tree", "block"]
_PROOF_TYPE = "ARRAY<STRUCT<place INT, siblings ARRAY<STRING>>>"
_LINKS_SCHEMA = f"tree STRING, block BIGINT, position BIGINT, proof {_PROOF_TYPE}"
_BLOCK_ROOTS_SCHEMA = "tree STRING, position BIGINT, size BIGINT, digest STRING"
_AUDIT_SCHEMA = f"doc_id BIGINT, leaf STRING, subroot STRING, root STRING, proof {_PROOF_TYPE}, found STRING, version_root STRING"
# Number of low bits in ``monotonically_increasing_id`` that hold the row number within a partition.
_ROW_BITS = 33


class Manifest(NamedTuple):
    """The stored leaves (``tree``, ``block``, ``position``, ``doc_id``, ``digest``) and each block's proof and roots.

    ``tree`` is the source name prefixed with a slash, or an empty string for a null source.
    """

    leaves: DataFrame
    blocks: DataFrame

    @staticmethod
    def read(spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest saved by ``write``."""
        return Manifest(
            *(spark.read.parquet(f"{path}/{name}") for name in Manifest._fields)
        )

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty corpus."""
        block = self.blocks.select("root").first()
        return block.root if block else None


def leaf_digest() -> Column:
    """Hash a document's ``LEAF_COLUMNS``, encoding each as ``-`` if null and as ``BYTES:VALUE`` otherwise."""
    values = [F.col(name).cast("string") for name in LEAF_COLUMNS]
    encoded_values = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded_values), 256)


def write(
    docs: DataFrame, path: str | None = None, block_height: int = BLOCK_HEIGHT
) -> Manifest:
    """Build the manifest of ``docs`` and write it to a new path, by default under the shared work directory.

    Every row becomes a leaf, including duplicates. Null ids and the null source sort first, sources are ordered by
    their UTF-8 bytes, and rows with the same id by digest. Null and empty values hash differently. Texts of any length
    are read once and never shuffled. Only ``LEAF_COLUMNS`` are hashed. Empty input gives an empty manifest.
    ``block_height`` affects only how the work is partitioned.
    """
    if block_height < 1:
        raise ValueError("A block must be at least one level high")
    spark = docs.sparkSession
    block_size = merkle.ARITY**block_height
    path = path or new_work_dir(spark, "manifest")
    tree_key = F.coalesce(F.concat(F.lit("/"), "source"), F.lit("")).alias("tree")
    # The last column is a tiebreaker that spreads duplicate rows across sort partitions to avoid skew.
    hashed_df = docs.select(
        tree_key,
        _doc_id_column(),
        leaf_digest().alias("digest"),
        F.monotonically_increasing_id().alias("copy"),
    )
    ranked_df = _numbered(materialize(hashed_df, "digests"))
    tree_stats_df = materialize(
        ranked_df.groupBy("tree").agg(
            F.min("position").alias("first"), F.count("*").alias("size")
        ),
        "trees",
    )
    n_trees, max_tree_size = tree_stats_df.agg(F.count("*"), F.max("size")).first()

    leaves_df = join_lookup(ranked_df, tree_stats_df, "tree").withColumn(
        "position", F.expr("position - first")
    )
    _assign_blocks(leaves_df.drop("copy", "first"), block_height).write.parquet(
        f"{path}/leaves"
    )
    block_roots_df = _map_blocks(
        spark.read.parquet(f"{path}/leaves"), _compute_block_root, _BLOCK_ROOTS_SCHEMA
    )
    inner_proofs_df = materialize(
        _build_tier_proofs(
            block_roots_df, -(-(max_tree_size or 0) // block_size), block_height
        ),
        "inner-proofs",
    )

    subroots_df = _numbered(
        inner_proofs_df.where("position = 0").selectExpr(
            "tree AS source", "top AS digest"
        )
    )
    subroots_df = subroots_df.withColumns({"tree": F.lit(""), "size": F.lit(n_trees)})
    outer_proofs_df = _build_tier_proofs(
        subroots_df.drop("source"), n_trees, block_height
    ).join(subroots_df, "position")
    outer_proofs_df = outer_proofs_df.selectExpr(
        "source AS tree", "proof AS outer_proof", "top AS root"
    )
    join_lookup(inner_proofs_df, outer_proofs_df, "tree").selectExpr(
        "tree",
        "position AS block",
        "top AS subroot",
        "root",
        "concat(proof, outer_proof) AS proof",
    ).write.parquet(f"{path}/blocks")
    return Manifest.read(spark, path)


def audit(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of a corpus against its manifest, returning one row per document in the manifest.

    ``doc_id``, ``leaf``, ``subroot``, ``root`` and the leaf-to-root ``proof`` reflect the manifest. ``found`` is the
    document's digest in ``docs``, and ``version_root`` is the root after replacing only its leaf with that digest. The
    document is ``verified`` if ``version_root`` equals the recorded root.

    Documents are matched by a null-safe join on ``doc_id``. A document missing from ``docs`` has null ``found`` and
    ``version_root`` and is not verified. For duplicate ids, a row is intact if ``docs`` has an identical one, and
    otherwise gets the smallest new digest for its id. Use ``find_unlisted_documents`` for rows not in the manifest.
    """
    current_df = materialize(
        docs.select(_doc_id_column(), leaf_digest().alias("digest")).distinct(),
        "present",
    )
    join_key = F.struct("doc_id").alias("key")
    changed_df = (
        current_df.join(_get_leaf_digests(manifest), "digest", "left_anti")
        .groupBy(join_key)
        .agg(F.min("digest").alias("changed"))
    )
    matched_df = salted_join(
        manifest.leaves.withColumn("key", join_key), changed_df, "key", "left"
    )
    checked_df = salted_join(
        matched_df, current_df.selectExpr("digest", "true AS intact"), "digest", "left"
    ).selectExpr(
        *_BLOCK_KEYS,
        "position",
        "height",
        "doc_id",
        "digest",
        "if(intact, digest, changed) AS found",
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))
    cogrouped_blocks = checked_df.groupBy(*_BLOCK_KEYS).cogroup(
        manifest.blocks.groupBy(*_BLOCK_KEYS)
    )
    versions_df = cogrouped_blocks.applyInArrow(
        lambda leaves, block: pa.Table.from_batches(
            iter_batches(_compute_leaf_versions(leaves, block), arrow_schema),
            arrow_schema,
        ),
        _AUDIT_SCHEMA,
    )
    return versions_df.withColumn(
        "verified", F.col("version_root").eqNullSafe(F.col("root"))
    )


def find_unlisted_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest)`` for each new or changed row of ``docs``, whose digest is not in the manifest."""
    current_df = materialize(
        docs.select(leaf_digest().alias("digest"), _doc_id_column()), "present"
    )
    return salted_join(current_df, _get_leaf_digests(manifest), "digest", "left_anti")


def summarize_audit(audit_df: DataFrame) -> DataFrame:
    """Summarize an audit by hashing each proof's sibling digests and renaming ``version_root`` to ``folded_root``."""
    proof_hash_sql = (
        "sha2(array_join(flatten(proof.siblings), ''), 256) AS proof_sha256"
    )
    return audit_df.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_hash_sql,
        "version_root AS folded_root",
        "verified",
    )


def _doc_id_column() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _get_leaf_digests(manifest: Manifest) -> DataFrame:
    return manifest.leaves.select("digest").distinct()


def _numbered(df: DataFrame) -> DataFrame:
    """Add a zero-based global row number, ``position``, ordered by all columns."""
    sorted_df = materialize(
        df.sort(*df.columns).withColumn("serial", F.monotonically_increasing_id()),
        "ordered",
    )
    sorted_df = sorted_df.withColumn("part", F.shiftright("serial", _ROW_BITS))
    # There is only one row per sort partition, so the unpartitioned window below is cheap.
    partition_stats_df = sorted_df.groupBy("part").agg(
        F.count("*").alias("count"), F.min("serial").alias("lowest")
    )
    offset = (
        F.sum("count").over(Window.orderBy("part")) - F.col("count") - F.col("lowest")
    )
    with_offsets_df = sorted_df.join(
        F.broadcast(partition_stats_df.select("part", offset.alias("shift"))), "part"
    )
    return with_offsets_df.selectExpr(*df.columns, "serial + shift AS position")


def _assign_blocks(nodes: DataFrame, block_height: int) -> DataFrame:
    """Add each node's ``block`` in its tier, the block's minimum ``height``, and the tree's number of ``blocks``."""
    block_size = merkle.ARITY**block_height
    height_sql = f"if(size > {block_size}, {block_height}, 0) AS height"
    return nodes.selectExpr(
        "*",
        f"position DIV {block_size} AS block",
        height_sql,
        f"(size - 1) DIV {block_size} + 1 AS blocks",
    )


def _build_tier_proofs(
    nodes: DataFrame, max_nodes: int, block_height: int
) -> DataFrame:
    """Recursively build ``(tree, position, proof, top)`` for a tier with at most ``max_nodes`` nodes per tree."""
    if max_nodes <= 1:
        return nodes.selectExpr(
            "tree",
            "position",
            f"cast(array() AS {_PROOF_TYPE}) AS proof",
            "digest AS top",
        )
    tier_df = materialize(_assign_blocks(nodes, block_height), "tier")
    upper_proofs_df = _build_tier_proofs(
        _map_blocks(tier_df, _compute_block_root, _BLOCK_ROOTS_SCHEMA),
        -(-max_nodes // merkle.ARITY**block_height),
        block_height,
    )
    joined_df = _map_blocks(tier_df, _links, _LINKS_SCHEMA).join(
        upper_proofs_df.toDF(*_BLOCK_KEYS, "rest", "top"), _BLOCK_KEYS
    )
    return joined_df.selectExpr(
        "tree", "position", "concat(proof, rest) AS proof", "top"
    )


def _map_blocks(
    tier_df: DataFrame, make_rows: Callable[[list[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = groupby(iter_rows(batches), itemgetter(*_BLOCK_KEYS))
        return iter_batches(
            (row for _, nodes in blocks for row in make_rows(list(nodes))), arrow_schema
        )

    return (
        tier_df.repartition(*_BLOCK_KEYS)
        .sortWithinPartitions("tree", "position")
        .mapInArrow(process_partition, schema)
    )


def _build_subtree(nodes: list[dict]) -> merkle.Node:
    return merkle.build((node["digest"] for node in nodes), nodes[0]["height"])


def _compute_block_root(nodes: list[dict]) -> Iterator[tuple]:
    yield nodes[0]["tree"], nodes[0]["block"], nodes[0]["blocks"], _build_subtree(
        nodes
    ).digest


def _links(nodes: list[dict]) -> Iterator[tuple]:
    for node, proof in zip(nodes, merkle.iter_proofs(_build_subtree(nodes))):
        yield node["tree"], node["block"], node["position"], proof


def _compute_leaf_versions(leaves: pa.Table, block: pa.Table) -> Iterator[tuple]:
    """Rebuild the tree around a block and yield an audit row per leaf, deriving a new version for each changed leaf."""
    nodes, (block_record,) = leaves.sort_by("position").to_pylist(), block.to_pylist()
    subtree = _build_subtree(nodes)
    upper_proof = tuple(merkle.ProofStep(**step) for step in block_record["proof"])
    original_tree = merkle.build_from_proof(subtree, upper_proof)
    for node, proof in zip(nodes, merkle.iter_proofs(subtree, upper_proof)):
        expected_digest = node["digest"]
        actual_digest = node["found"]
        version_root = (
            actual_digest
            and (
                original_tree
                if actual_digest == expected_digest
                else merkle.replace_leaf(original_tree, proof, actual_digest)
            ).digest
        )
        yield node["doc_id"], expected_digest, block_record["subroot"], block_record[
            "root"
        ], proof, actual_digest, version_root
