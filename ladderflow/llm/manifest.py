"""Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

Rows are the leaves of one tree per group (a language, say), in the order of
their numbers. Every eight neighbours are hashed into the node above them,
level by level, until one node is left; the trees' roots are joined in the
same way into the root of the dataset. A row's proof are the hashes beside its
way up. Whoever holds the root and a proof can tell whether the row is still
the same, without reading any other.

A tree of any size is worked through in blocks of 4096 neighbouring nodes.
On the way up each block gives its root, and the roots are the nodes of the
next, 4096 times smaller table. On the way down the nodes of a block and the
proof of its root are cogrouped, and one function finishes the block: it
reduces the nodes again, puts their proofs together and folds them. No task
holds more than a block, and only short rows are shuffled, never texts.

Hashes are SHA-256 as lower-case hex text; a node is the hash of its children's
texts put together.

Defined results for odd rows: rows that share a number are ordered by their
hash; a null number comes first; a null group is a group of its own and comes
first; an empty table has no root and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm.scratch import ScratchTables

FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT**BLOCK_LEVELS

NODE = "tree string, place bigint, size bigint, digest string"
PROOF = "tree string, place bigint, digest string, path array<string>, subroot string, root string"
PROVEN = "id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*columns: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a block, its own nodes first, for a tree level of ``size`` nodes."""
    levels = [nodes]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[k : k + FAN_OUT])) for k in range(0, len(below), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def siblings(level: list[str]) -> list[tuple[str, str]]:
    """For each node, the hashes before and after it in its run."""
    out = []
    for k in range(len(level)):
        start = k - k % FAN_OUT
        out.append(("".join(level[start:k]), "".join(level[k + 1 : start + FAN_OUT])))
    return out


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and the hashes before and after it, level by level."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


def _local_paths(levels: list[list[str]]) -> list[list[str]]:
    """Hashes beside each node's way up to the root of its block."""
    beside = [siblings(level) for level in levels[:-1]]
    return [[text for k, level in enumerate(beside) for text in level[n // FAN_OUT**k]] for n in range(len(levels[0]))]


def _block_root(key: tuple, nodes: pa.Table) -> pa.Table:
    tree, size, block = (k.as_py() for k in key)
    top = levels_of(nodes.sort_by("place")["digest"].to_pylist(), size)[-1]
    return pa.table({"tree": [tree], "place": [block], "size": [-(-size // BLOCK)], "digest": top})


def _prove_nodes(nodes: pa.Table, outer: pa.Table) -> pa.Table:
    """The proofs of a block's inner nodes."""
    nodes, above = nodes.sort_by("place"), outer.to_pylist()[0]
    own = nodes["digest"].to_pylist()
    paths = [p + above["path"] for p in _local_paths(levels_of(own, nodes["size"][0].as_py()))]
    n = len(own)
    return pa.table(
        [nodes["tree"], nodes["place"], own, pa.array(paths, pa.list_(pa.string())), pa.array([above["subroot"]] * n, pa.string()), [above["root"]] * n],
        ["tree", "place", "digest", "path", "subroot", "root"],
    )


def _prove_rows(rows: pa.Table, outer: pa.Table) -> pa.Table:
    """The proofs of a block's rows, and the root that follows from each row as it was found."""
    rows, above = rows.sort_by("place"), outer.to_pylist()[0]
    own = rows["digest"].to_pylist()
    end = "".join(above["path"])
    proofs, folded = [], []
    for found, path in zip(rows["found"].to_pylist(), _local_paths(levels_of(own, rows["size"][0].as_py()))):
        proofs.append(digest("".join(path) + end))
        folded.append(fold(found, path + above["path"]))
    n = len(own)
    return pa.table(
        [rows["id"], own, [above["subroot"]] * n, [above["root"]] * n, proofs, folded],
        ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"],
    )


def _placed(nodes: DataFrame, order: list[str], scratch: ScratchTables) -> DataFrame:
    """``nodes`` with their ``place`` in their tree's order and the ``size`` of the tree.

    Rows are sorted in ranges. The rows of one tree in one range have
    consecutive numbers, so counts per range are enough to place them.
    """
    sorted_rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = scratch.keep(sorted_rows.withColumn("row", F.monotonically_increasing_id()))
    kept = kept.withColumn("range", F.shiftright("row", 33))
    counts = kept.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "range", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    placed = kept.join(counts, ["tree", "range"])
    return placed.withColumn("place", F.col("before") + F.col("row") - F.col("first")).select(*nodes.columns, "place", "size")


def _up(nodes: DataFrame, scratch: ScratchTables) -> list[DataFrame]:
    """The tables of nodes from ``nodes`` to the roots of their trees, each 4096 times smaller."""
    tables = [nodes]
    while (tables[-1].agg(F.max("size")).first()[0] or 1) > 1:
        below = tables[-1].select("tree", "place", "size", "digest", F.expr(f"place div {BLOCK}").alias("block"))
        tables.append(scratch.keep(below.groupBy("tree", "size", "block").applyInArrow(_block_root, NODE)))
    return tables


def _down(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Every block of ``nodes`` with the proof of its root, finished by one function."""
    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "place")).applyInArrow(finish, schema)


def merkle_proofs(rows: DataFrame) -> DataFrame:
    """Proof of every row, and whether the row as found still leads to the root.

    ``rows`` holds ``id`` (bigint), ``group`` (string), ``leaf`` (the hash of
    the row as recorded) and ``found`` (its hash now). The result has ``id``,
    ``leaf``, the root of the group's tree (``subroot``) and of the dataset
    (``root``), the hash of the proof, the root that follows from ``found``
    and the proof (``folded_root``), and ``verified``, whether that is ``root``.
    """
    scratch = ScratchTables()
    # Groups as texts that sort as they should and are never null.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("group").cast("string")), F.lit(""))
    leaves = scratch.keep(rows.select("id", tree.alias("tree"), F.col("leaf").alias("digest"), "found"))
    leaves = scratch.keep(_placed(leaves, ["id", "digest", "found"], scratch))
    trees = _up(leaves, scratch)
    # The roots of all groups are the leaves of one more tree.
    forest = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    forest = scratch.keep(_placed(forest, ["group"], scratch))
    top = _up(forest, scratch)
    none = F.array().cast("array<string>")
    proofs = top[-1].select(
        "tree", "place", "digest", none.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")
    )
    for nodes in reversed(top[:-1]):
        proofs = _down(nodes, proofs, _prove_nodes, PROOF)
    proofs = forest.select("group", "place").join(proofs, "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "digest", "path", F.col("digest").alias("subroot"), "root"
    )
    for nodes in reversed(trees[1:-1]):
        proofs = _down(nodes, proofs, _prove_nodes, PROOF)
    proven = _down(leaves, proofs, _prove_rows, PROVEN)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
