"""SimHash near-duplicates: fingerprints a few bits apart, found on a grid.

A fingerprint's 64 bits are cut into 32 segments of two bits. The number of
set bits of each segment gives a point with 32 coordinates from 0 to 2, and
the Manhattan distance of two points is never more than the number of bits in
which their fingerprints differ. Points within distance 3 agree up to one
step in one half of the coordinates, so each half is a grid on which a point
meets its partners in its own cell or in one next to it.

Steps, over distinct fingerprints only:

1. each point goes to its own cell of both grids, and points with an even
   coordinate sum also go to the cells next to it (of two neighbours exactly
   one has an even sum);
2. within a cell, pairs whose points lie too far apart are skipped and the
   rest are compared bit by bit; a cell yields a spanning forest of its links,
   never all its pairs;
3. connected components of those links are the groups.

Defined results for odd rows: null, empty and blank texts have fingerprint
zero and are linked with one another; repeated rows are linked; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.components import connected_components, local_roots
from ladderflow.llm.workers import LOWER_CASE
from ladderflow.sources.tables import checkpointed

SHINGLE = 3
MAX_BITS = 3
SEED = 42

_ODD_BITS = np.uint64(0x5555555555555555)
_HALF = np.uint64(0xFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit integer."""
    words = text.translate(LOWER_CASE).split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle)))))
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(shingles), 1 << 16):
        hashes = b"".join([digest(s, SEED) for s in shingles[at : at + (1 << 16)]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE, into: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a bigint column."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.withColumn(into, prints.asNondeterministic()(F.col("text").cast("binary")))


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, kept in that segment."""
    return prints - ((prints >> np.uint64(1)) & _ODD_BITS)


def grid_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of both grids that each fingerprint goes to, and the fingerprints again."""
    points = segment_counts(prints)
    cells, who = [], []
    for half in range(2):
        cell = (points >> np.uint64(32 * half)) & _HALF
        name = np.uint64(half << 32)
        cells.append(cell | name)
        who.append(prints)
        bits = (prints >> np.uint64(32 * half)) & _HALF
        even = np.bitwise_count(bits) % 2 == 0
        cell, owner = cell[even], prints[even]
        for k in range(0, 32, 2):
            step = np.uint64(1 << k)
            value = (cell >> np.uint64(k)) & np.uint64(3)
            for fits, moved in ((value < 2, cell + step), (value > 0, cell - step)):
                cells.append(moved[fits] | name)
                who.append(owner[fits])
    return np.concatenate(cells), np.concatenate(who)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Where the points lie within ``max_bits`` and the fingerprints do so too."""
    x, y = segment_counts(a), segment_counts(b)
    # Segments hold 0, 1 or 2: they differ by two where their high bits differ and both low bits are clear.
    low = (x ^ y) & _ODD_BITS
    high = ((x ^ y) >> np.uint64(1)) & _ODD_BITS & ~low
    near = np.flatnonzero(np.bitwise_count(low) + 2 * np.bitwise_count(high) <= max_bits)
    return near[np.bitwise_count(a[near] ^ b[near]) <= max_bits]


def cell_links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within each cell; equal cells lie together."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    left = np.repeat(starts + sizes, sizes) - np.arange(len(cells)) - 1  # rows of the cell behind each row
    a, b = [], []
    small = np.repeat(sizes <= 64, sizes)
    rows = np.flatnonzero(small & (left > 0))
    step = 1
    while len(rows):
        near = rows[_near(prints[rows], prints[rows + step], max_bits)]
        a.append(near)
        b.append(near + step)
        step += 1
        rows = rows[left[rows] >= step]
    for k in np.flatnonzero(sizes > 64):
        # Each fingerprint looks for partners among those not reached yet.
        rest = np.arange(starts[k], starts[k] + sizes[k])
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                own = reached.pop()
                near = _near(np.broadcast_to(prints[own], len(rest)), prints[rest], max_bits)
                if len(near):
                    a.append(np.full(len(near), own))
                    b.append(rest[near])
                    reached.extend(rest[near].tolist())
                    rest = np.delete(rest, near)
    if not a:
        return prints[:0], prints[:0]
    a, b = np.concatenate(a), np.concatenate(b)
    used, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = local_roots(len(used), at[: len(a)], at[len(a) :])
    own = roots != np.arange(len(used))
    return prints[used[own]], prints[used[roots[own]]]


def _link_cells(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def links() -> pa.RecordBatch:
            a, b = cell_links(*(np.concatenate(c) for c in zip(*kept)), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for part in batches:
            cells, prints = (part.column(k).to_numpy(zero_copy_only=False).view(np.uint64) for k in range(2))
            if not len(cells):
                continue
            if kept and cells[-1] != kept[-1][0][-1]:
                # Cells before the last one are complete.
                cut = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if cells[0] != cells[-1] else 0
                kept.append((cells[:cut], prints[:cut]))
                yield links()
                kept = []
                cells, prints = cells[cut:], prints[cut:]
            kept.append((cells, prints))
        if kept:
            yield links()

    return link


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a`` and ``b``: links of at most 3 bits that connect what such links connect.

    ``prints`` has one distinct bigint column ``fingerprint``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the two grids find fingerprints that differ in 3 bits at most")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            cells, who = grid_cells(part.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.view(np.int64)), pa.array(who.view(np.int64))], ["cell", "fingerprint"]
            )

    placed = prints.select("fingerprint").mapInArrow(place, "cell bigint, fingerprint bigint")
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells(max_bits), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` of the documents reachable by
    links of at most ``max_bits`` differing bits. ``doc_id`` may have any type with an order.
    """
    marked = checkpointed(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    first = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_fingerprints(first, max_bits))
    grouped = checkpointed(
        first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    # Stored, so that Spark can split the join of a component that holds much of the corpus.
    smallest = checkpointed(grouped.groupBy("component").agg(F.min("first").alias("component_id")))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_text(column: str = "fingerprint"):
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(column)), 16, "0")
