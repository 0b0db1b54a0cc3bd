"""Token files: every document's ids in the fewest bits the vocabulary needs.

The files are Parquet with one block of documents per row:

- ``part`` and ``at``: blocks follow each other by ``part``, and within one by
  the ids of that part before them;
- ``n``: the ids in the block;
- ``data``: the block. All its numbers are little-endian: ``LFTB``, bits per id (u32),
  documents (u64), ids (u64); the document numbers (i64, the least value for
  none); the ids up to each document's end (u64); then the packed ids, eight of
  them in ``bits`` bytes.

Ids of any document can be unpacked alone: its first id lies in the group of
eight at ``start // 8``. Blocks and files are of bounded size, whatever the
corpus: a large part goes on in the next file. Tasks read blocks, not files.

Defined results for odd rows: a null or empty text has its end token only; a
null document number sorts first and comes back as null; repeated rows are
all kept; an empty table gives no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderflow.llm.tokens import read_tokenizer, text_encoder

MAGIC = b"LFTB"
HEADER = 24
# Ids after which a block is closed.
BLOCK_IDS = 1 << 20
NO_NUMBER = -(1 << 63)
# Blocks of about 2 MB in a file, and the bytes of them that a reader holds at once.
FILE_BLOCKS = 256
ROW_GROUP_BYTES = 16 << 20
BLOCKS = "part bigint, at bigint, n bigint, data binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, the lowest bits first."""
    groups = -(-len(ids) // 8)
    padded = np.zeros(groups * 8, np.uint64)
    padded[: len(ids)] = ids
    padded = padded.reshape(groups, 8)
    out = np.zeros((groups, bits), np.uint8)
    for j in range(8):
        at, shift = divmod(j * bits, 8)
        value = padded[:, j] << np.uint64(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, at + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a packed run."""
    first, last = start // 8, -(-end // 8)
    groups = np.frombuffer(packed, np.uint8, (last - first) * bits, first * bits).reshape(-1, bits)
    out = np.empty((len(groups), 8), "<u4")
    mask = np.uint64((1 << bits) - 1)
    for j in range(8):
        at, shift = divmod(j * bits, 8)
        value = np.zeros(len(groups), np.uint64)
        for k in range((shift + bits + 7) // 8):
            value |= groups[:, at + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, j] = (value >> np.uint64(shift)) & mask
    return out.reshape(-1)[start - first * 8 : end - first * 8]


def encode_block(numbers: list[int | None], ids: list[bytes], bits: int) -> bytes:
    """One block from document numbers and their ids (4 bytes each)."""
    ends = np.cumsum([len(i) // 4 for i in ids], dtype=np.uint64)
    flat = np.frombuffer(b"".join(ids), "<u4")
    head = MAGIC + np.array([bits], "<u4").tobytes() + np.array([len(ids), len(flat)], "<u8").tobytes()
    known = np.array([NO_NUMBER if n is None else n for n in numbers], "<i8")
    return head + known.tobytes() + ends.astype("<u8").tobytes() + pack_ids(flat, bits)


def decode_block(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document numbers and ids of a block."""
    if data[:4] != MAGIC:
        raise ValueError("not a token block")
    bits = int(np.frombuffer(data, "<u4", 1, 4)[0])
    docs, n = (int(x) for x in np.frombuffer(data, "<u8", 2, 8))
    numbers = np.frombuffer(data, "<i8", docs, HEADER)
    ends = np.frombuffer(data, "<u8", docs, HEADER + 8 * docs).astype(np.int64)
    body = HEADER + 16 * docs
    ids = unpack_ids(memoryview(data)[body : body + -(-n // 8) * bits], bits, 0, n)
    start = 0
    for number, end in zip(numbers.tolist(), ends.tolist()):
        yield (None if number == NO_NUMBER else number), ids[start:end]
        start = end


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, vocabulary: int, block_ids: int = BLOCK_IDS, file_blocks: int = FILE_BLOCKS
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write token files in order of ``doc_id``.

    ``vocabulary`` is the number of ids; it sets the bits per id. Rows with
    one ``doc_id`` are ordered by a hash of their text. A block is closed after
    ``block_ids`` ids, a file after ``file_blocks`` blocks.
    """
    definition = read_tokenizer(tokenizer_path)
    bits = max(1, (vocabulary - 1).bit_length())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        part, at, waiting = TaskContext.get().partitionId(), 0, 0
        numbers: list[int | None] = []
        ids: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal at, waiting, numbers, ids
            row = pa.RecordBatch.from_pylist([{"part": part, "at": at, "n": waiting, "data": encode_block(numbers, ids, bits)}])
            at, waiting, numbers, ids = at + waiting, 0, [], []
            return row

        for batch in batches:
            for number, own in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1).to_pylist())):
                numbers.append(number)
                ids.append(own + end)
                waiting += len(ids[-1]) // 4
                if waiting >= block_ids:
                    yield close()
        if ids:
            yield close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, BLOCKS)
        .write.option("compression", "none")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("maxRecordsPerFile", file_blocks)
        .parquet(path)
    )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, at, data in zip(*(batch.column(c) for c in ("part", "at", "data"))):
            docs = list(decode_block(memoryview(data.as_buffer())))
            sizes = np.fromiter((len(ids) for _, ids in docs), np.int64, len(docs))
            starts = at.as_py() + np.cumsum(sizes) - sizes
            columns = [[part.as_py()] * len(docs), [n for n, _ in docs], starts, [ids.tobytes() for _, ids in docs]]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "doc_id", "at", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``ids`` (4 bytes each) and ``start``, the ids of all documents before it."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per part, of which the writing job had one per task; their order needs a single partition.
    sizes = blocks.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    found = blocks.select("part", "at", "data").mapInArrow(_decode, "part bigint, doc_id bigint, at bigint, ids binary")
    return found.join(starts, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "ids")
