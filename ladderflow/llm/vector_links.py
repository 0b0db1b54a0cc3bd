"""Near-duplicate vectors: all pairs by cosine, in tiles, first in eight bits.

Vectors are scaled to length one and rounded to 8-bit codes with a scale of
their own. The rounding error of each is known exactly, and with it a bound
on how far a product of codes can lie from the true cosine. Tiles of codes
are multiplied as matrices, a strip at a time; only pairs whose upper bound reaches the threshold
are computed again in double precision. They are counted and merged at once, so
a tile of equal directions takes no more memory than any other.

Every vector meets every other in one tile: blocks of bounded size are paired,
and each pair of blocks is a task of its own. The work grows with the square
of the number of distinct vectors; equal vectors are compared once. A tile
returns the number of links of each vector and a spanning forest, never its
pairs.

Defined results for odd rows: vectors that are null, empty, zero, or hold a
null or non-finite component link with nothing; vectors of different lengths
don't link; rows that share a ``vec_id`` are vectors of their own with the
same name; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.components import connected_components, local_roots
from ladderflow.sources.tables import checkpointed

THRESHOLD = 0.9
BLOCK_ROWS = 8192

# Rows multiplied at a time, and pairs computed again at a time.
_STRIP = 256
_PAIRS = 1 << 16

# A single-precision sum of products is off by less than this for each of its terms.
_ROUNDING = 2e-7


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the scale of each, and the length of each rounding error."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(vectors - codes * scale[:, None], axis=1)
    return codes, scale, error


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` at length one. They are brought near it by a power of two first, so no square over- or underflows."""
    near = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return near / np.linalg.norm(near, axis=1, keepdims=True)


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs with a cosine of at least ``threshold``, some at a time; each pair once if both sides are the ``same``."""
    if not len(left) or not len(right):
        return
    unit = [unit_vectors(v) for v in (left, right)]
    (a, a_scale, a_error), (b, b_scale, b_error) = map(quantise, unit)
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|.
    # Two more columns add the bound of each pair to the product of its codes.
    a = np.c_[a * a_scale[:, None], a_error, 1 + a_error].astype(np.float32)
    b = np.c_[b * b_scale[:, None], np.ones(len(b)), b_error].astype(np.float32).T
    for at in range(0, len(a), _STRIP):
        near = np.flatnonzero(a[at : at + _STRIP] @ b >= threshold - _ROUNDING * len(b))
        x, y = np.divmod(near, b.shape[1])
        x += at
        if same:
            x, y = x[x < y], y[x < y]
        for k in range(0, len(x), _PAIRS):
            i, j = x[k : k + _PAIRS], y[k : k + _PAIRS]
            true = np.einsum("ij,ij->i", unit[0][i], unit[1][j]) >= threshold
            if true.any():
                yield i[true], j[true]


def _tile(threshold: float):
    def link(key: tuple, table: pa.Table) -> pa.Table:
        blocks = np.array(table.column("block"))
        ids, copies = np.array(table.column("rep")), np.array(table.column("copies"))
        vectors = np.array(table.column("vector").combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
        i, j = key[1].as_py(), key[2].as_py()
        first, second = np.flatnonzero(blocks == i), np.flatnonzero(blocks == j)
        links, roots = np.zeros(len(ids)), np.arange(len(ids))
        for a, b in tile_links(vectors[first], vectors[second], threshold, i == j):
            a, b = first[a], second[b]
            links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            roots = local_roots(len(ids), roots[a], roots[b])[roots]
        some = np.flatnonzero(links)
        return pa.table({"rep": ids[some], "links": links[some].astype(np.int64), "root": ids[roots[some]]})

    return link


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``; ``component_id`` is the smallest ``vec_id`` reachable by links.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.expr(
        "coalesce(forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x <> 0), false)"
    )
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    # A number of its own for each distinct vector: ids may repeat.
    distinct = checkpointed(distinct.withColumn("rep", F.monotonically_increasing_id()))
    blocks = distinct.count() // block_rows + 1
    placed = distinct.select(
        "rep", "copies", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("rep"), F.lit(blocks)).alias("block")
    )
    # Each block goes to its tile with every other block and to the one with itself.
    partner = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    tiles = placed.withColumn("partner", partner).select(
        "size", F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j"), "block", "rep", "copies", "vector"
    )
    found = checkpointed(
        tiles.groupBy("size", "i", "j").applyInArrow(_tile(threshold), "rep bigint, links bigint, root bigint")
    )
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.withColumn("component", F.coalesce("component", "rep"))
    # Both are stored, so that Spark can split the join of a component that holds much of the table.
    named = checkpointed(named)
    smallest = checkpointed(named.groupBy("component").agg(F.min("first").alias("component_id")))
    named = named.join(smallest, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        rows.join(named, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
