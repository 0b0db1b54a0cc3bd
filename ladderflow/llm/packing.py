"""Packing token sequences for training: harmonic packing with free cuts.

A document is cut into full sequences and a tail. A tail of more than
``capacity / (m)`` but not ``capacity / (m - 1)`` tokens belongs to class
``m``: exactly ``capacity // m`` of its tokens become a piece, and ``m``
pieces of the class fill a sequence. The few tokens left over, and tails
below the last class, fill further sequences one after another, cut where a
sequence ends. A document is thus seldom cut more than twice beyond its full
sequences, and only ``capacity % m`` positions of a sequence stay empty.

Every task packs its own documents; nothing is shuffled. It keeps at most one
open sequence per class. What is open when its documents end is packed
together, and the last remainder becomes sequences whose lengths are powers
of two, which need no padding.

Defined results for odd rows: a null or empty text is a document of its end
token alone; repeated rows are packed each; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.tokens import read_tokenizer, text_encoder

CAPACITY = 4096
CLASSES = 8
PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# A piece: document, its tokens before the piece, the ids (4 bytes each), tokens of the document.
Piece = tuple[int | None, int, bytes, int]


class HarmonicPacker:
    """Assigns pieces to sequences numbered from ``first_id``."""

    def __init__(self, first_id: int, capacity: int = CAPACITY, classes: int = CLASSES):
        self.next_id, self.capacity, self.classes = first_id, capacity, classes
        self.waiting: dict[int, list[Piece]] = {m: [] for m in range(2, classes + 1)}
        self.open: list[Piece] = []
        self.room = capacity

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        at = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.next_id, at
            at += len(ids) // 4
        self.next_id += 1

    def _fill(self, piece: Piece) -> Iterator[tuple]:
        """Put a piece of any length into the open sequence, cut where that is full."""
        doc, start, ids, total = piece
        while ids:
            head, ids = ids[: 4 * self.room], ids[4 * self.room :]
            self.open.append((doc, start, head, total))
            start += len(head) // 4
            self.room -= len(head) // 4
            if not self.room:
                yield from self._close(self.open)
                self.open, self.room = [], self.capacity

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        """Pack one document; yields the pieces of each sequence that became full."""
        capacity, total = self.capacity, len(ids) // 4
        start = 0
        while total - start >= capacity:
            yield from self._close([(doc, start, ids[4 * start : 4 * (start + capacity)], total)])
            start += capacity
        tail = total - start
        if not tail:
            return
        m = -(-capacity // tail)
        if m <= self.classes:
            length = capacity // m
            same = self.waiting[m]
            same.append((doc, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(same) == m:
                yield from self._close(same)
                self.waiting[m] = []
        yield from self._fill((doc, start, ids[4 * start :], total))

    def finish(self) -> Iterator[tuple]:
        """Pack what is still open; the last sequences have powers of two as lengths."""
        for same in self.waiting.values():
            for piece in same:
                yield from self._fill(piece)
        rest, left = self.open, self.capacity - self.room
        self.open = []
        while left:
            self.room = 1 << (left.bit_length() - 1)
            left -= self.room
            taken: list[Piece] = []
            while self.room:
                doc, start, ids, total = rest.pop(0)
                head, ids = ids[: 4 * self.room], ids[4 * self.room :]
                taken.append((doc, start, head, total))
                self.room -= len(head) // 4
                if ids:
                    rest.insert(0, (doc, start + len(head) // 4, ids, total))
            yield from self._close(taken)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, classes: int = CLASSES
) -> DataFrame:
    """Pieces of all documents with their sequence and place in it.

    ``docs`` has ``doc_id`` and ``text``. ``ids`` holds a piece's token ids as
    little-endian unsigned 32-bit integers; each document ends with ``end_id``.
    """
    definition = read_tokenizer(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        end = np.array([end_id], "<u4").tobytes()
        # Numbers of different tasks never meet: each has 2^33 to give.
        packer = HarmonicPacker(TaskContext.get().partitionId() << 33, capacity, classes)
        schema = pa.schema(
            [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]
            + [(name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset")]
        )

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        rows: list[tuple] = []
        for part in batches:
            for doc, ids in zip(part.column(0).to_pylist(), encoder.encode_all(part.column(1).to_pylist())):
                rows += packer.add(doc, ids + end)
                if len(rows) >= 2000:
                    yield batch(rows)
                    rows = []
        rows += packer.finish()
        if rows:
            yield batch(rows)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES)
