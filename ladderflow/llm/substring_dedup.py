"""Removing passages that earlier documents hold, by a relative Lempel-Ziv parse.

Every document is read as factors copied from earlier documents and words of
its own. A factor is a passage of at least ``SPAN`` words that stands in one
piece in its source, the document with the smallest ``doc_id`` that holds its
beginning. A parse goes through the text once: where the phrase of ``SPAN`` words at
hand occurs in an earlier document, it follows that document word by word, as far as
both agree and no still earlier one takes over. The words of all factors are removed.
Where one source takes over from another, their factors overlap.

The reference is an index of the whole corpus: for every phrase that occurs in
several documents, its first document and its place there.

The index is cut into blocks by hash, one per shuffle partition, and only
phrases that can repeat get into it:

1. A phrase's *anchor* is the smallest hash of the four-word runs within it.
   Equal phrases have equal anchors, and neighbouring phrases mostly share
   theirs, so a document has few. Anchors that two documents share are found first.
2. Only phrases with a shared anchor are indexed. Neighbours with one anchor
   form a *stretch*. Where all documents have the same stretch around an
   anchor, as within a repeated passage, its phrases have one first document
   and the stretch is indexed whole. Only other stretches, as at the ends of a
   passage, are taken apart into phrases.
3. Each document gets back its phrases that an earlier document holds, and is parsed.

Counts and minima are taken before each shuffle, so a passage that stands in a
third of all documents costs one row per task. Phrases are compared by 64-bit hashes.

Defined results for odd rows: a null text has no words and stays null; texts
of fewer than ``SPAN`` words stay whole; rows with one ``doc_id`` are no earlier
than one another and are each judged by their own text, and places in such a source may be those of either text; a row without
``doc_id`` keeps its text and is no source. Input columns are kept but for
``text``; one named like the result column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.occurrences import free_name
from ladderflow.llm.scratch import ScratchTables
from ladderflow.llm.workers import binary_lists

SPAN = 13
RUN = 4

RESULT = "struct<n_words:bigint, n_removed:bigint, factors:array<struct<start:bigint, words:bigint, source:bigint, place:bigint>>, text:binary>"
STRETCHES = "array<struct<anchor:bigint, content:bigint, place:int, phrases:array<bigint>>>"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= _STEP
        total += hashes[k : k + n]
    total ^= total >> np.uint64(32)
    return total * _STEP


def phrases(words: list[bytes], span: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """Hash and anchor of the phrase that starts at each word."""
    if len(words) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)
    lowest, reach, need = _runs(hashes, RUN), 1, span - RUN + 1
    while reach < need:
        step = min(reach, need - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return _runs(hashes, span).view(np.int64), lowest.view(np.int64)


def _compressed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t.as_py()) if t.is_valid else None for t in texts], pa.binary())


def _texts(packed: pa.Array) -> Iterator[bytes | None]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t.as_py()) if t.is_valid else None for t in packed)


def _anchors(texts: pa.Array) -> pa.Array:
    return binary_lists([np.unique(phrases((t.as_py() or b"").split())[1]) for t in texts], pa.int64())


def _stretches(texts: pa.Array, anchors: pa.Array) -> pa.Array:
    """Phrases with a shared anchor, each at its first place in the text, in stretches of neighbours with one anchor.

    ``content`` is a hash of all phrases of a stretch in their order.
    """
    own, around, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, shared in zip(_texts(texts), anchors):
        phrase, anchor = phrases((text or b"").split())
        at = np.flatnonzero(np.isin(anchor, shared.values.to_numpy()))
        at = at[np.sort(np.unique(phrase[at], return_index=True)[1])]
        own.append(phrase[at])
        around.append(anchor[at])
        places.append(at)
    document = np.repeat(np.arange(len(places)), [len(p) for p in places])
    phrase, anchor, place = map(np.concatenate, (own, around, places))
    goes_on = (np.diff(document) == 0) & (np.diff(anchor) == 0) & (np.diff(place) == 1)
    first = np.flatnonzero(np.r_[True, ~goes_on][: len(place)])
    ends = np.r_[first, len(place)]
    order = (np.arange(1, len(place) + 1) - np.repeat(first, np.diff(ends))).astype(np.uint64)
    content = (phrase.view(np.uint64) ^ (order * _STEP)) * _STEP
    content ^= content >> np.uint64(32)
    content = np.add.reduceat(content * _STEP, first) if len(first) else content
    found = pa.StructArray.from_arrays(
        [
            pa.array(anchor[first]),
            pa.array(content.view(np.int64)),
            pa.array(place[first].astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(phrase)),
        ],
        ["anchor", "content", "place", "phrases"],
    )
    # Document 0 is the empty one in front.
    each = np.cumsum(np.bincount(document[first], minlength=len(places)))
    return pa.ListArray.from_arrays(pa.array(each.astype(np.int32)), found)


def parse(
    own: np.ndarray, known: np.ndarray, sources: np.ndarray, places: np.ndarray, span: int = SPAN
) -> list[tuple[int, int, int, int]]:
    """Factors (start, words, source, place there) of a text whose phrases are ``own``.

    ``known`` phrases, sorted, stand in ``sources`` at ``places``.
    """
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    found = np.flatnonzero(known[at] == own)
    if not len(found):
        return []
    source, place = sources[at[found]], places[at[found]]
    # A factor goes on while the next phrase is also the next one in the same source.
    follows = (np.diff(found) == 1) & (source[1:] == source[:-1]) & (np.diff(place) == 1)
    first = np.flatnonzero(np.r_[True, ~follows])
    last = np.r_[first[1:], len(found)] - 1
    words = found[last] - found[first] + span
    return list(zip(found[first].tolist(), words.tolist(), source[first].tolist(), place[first].tolist()))


def _each_phrase(stretches: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of stretches, each with its source and its place there."""
    inner, source, place = (stretches.field(k) for k in range(3))
    sizes = inner.value_lengths().to_numpy()
    before = np.cumsum(sizes) - sizes
    places = np.repeat(place.to_numpy() - before, sizes) + np.arange(sizes.sum())
    return inner.flatten().to_numpy(), np.repeat(source.to_numpy(), sizes), places


def _parsed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, repeated in batches:
        counts, removed, factors, kept = [], [], [], []
        for text, known in zip(_texts(texts), repeated):
            words = text.split() if text else []
            found: list[tuple[int, int, int, int]] = []
            if known.is_valid and len(known.values):
                hashes, sources, places = _each_phrase(known.values)
                order = np.argsort(hashes)
                found = parse(phrases(words)[0], hashes[order], sources[order], places[order])
            if found:
                gone = np.zeros(len(words) + 1, np.int64)
                for start, n, *_ in found:
                    gone[start] += 1
                    gone[start + n] -= 1
                left = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                text = b" ".join([words[k] for k in left])
            counts.append(len(words))
            removed.append(len(words) - len(left) if found else 0)
            factors.append([dict(zip(("start", "words", "source", "place"), f)) for f in found])
            kept.append(text)
        factor = pa.struct([(name, pa.int64()) for name in ("start", "words", "source", "place")])
        yield pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(factors, pa.list_(factor)),
                pa.array(kept, pa.binary()),
            ],
            ["n_words", "n_removed", "factors", "text"],
        )


def _column(function, returns: str, *columns: Column) -> Column:
    # Not deterministic for the optimizer, or it might run a function again for each use of its result.
    return F.arrow_udf(function, returns).asNondeterministic()(*columns)


def remove_repeated_passages(docs: DataFrame, into: str = "repeated_passages") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``.

    ``into`` holds the number of words before (``n_words``), the number removed
    (``n_removed``) and the factors that went: first word, length, source document and first word there.
    Texts that lose a passage have their other words joined by single spaces.
    """
    text = F.col("text").cast("binary")
    named = docs.where("doc_id is not null")
    tables = ScratchTables()
    anchors = tables.keep(named.select("doc_id", F.explode(_column(_anchors, "array<bigint>", text)).alias("anchor")))
    # Texts are shuffled twice, to meet their anchors and their repeated phrases; they travel compressed.
    packed = _column(_compressed, "binary", text)

    def in_several(rows: DataFrame, key: str, *first: Column) -> DataFrame:
        # Each document names a key once. Stored, so that Spark can split the join with a key that stands in much of the corpus.
        found = rows.groupBy(key).agg(F.count(F.lit(1)).alias("times"), *first)
        return tables.keep(found.where("times > 1").drop("times"))

    common = in_several(anchors, "anchor")
    shared = anchors.join(common, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    found = _column(_stretches, STRETCHES, F.col("text"), F.col("anchors"))
    own = named.select("doc_id", packed.alias("text")).join(shared, "doc_id").select("doc_id", found.alias("found"))
    own = tables.keep(own.select("doc_id", F.inline("found")))
    tables.drop(anchors)
    tables.drop(common)
    source = [F.min("doc_id").alias("source"), F.min_by("place", "doc_id").alias("source_place")]
    around = in_several(own, "anchor", (F.min("content") == F.max("content")).alias("alike"), *source)
    met = tables.keep(own.join(around, "anchor").where("not alike or source < doc_id").drop("anchor", "content"))
    tables.drop(own)
    tables.drop(around)
    apart = met.where("not alike").select("doc_id", "place", F.posexplode("phrases").alias("after", "phrase"))
    apart = apart.select("doc_id", "phrase", (F.col("place") + F.col("after")).alias("place"))
    first = in_several(apart, "phrase", *source)
    stretch = ["phrases", "source", "source_place"]
    single = apart.join(first, "phrase").where("source < doc_id").withColumn("phrases", F.array("phrase"))
    both = met.where("alike").select("doc_id", *stretch).union(single.select("doc_id", *stretch))
    known = free_name(docs, "_repeated")
    repeated = tables.keep(both.groupBy("doc_id").agg(F.collect_list(F.struct(*stretch)).alias(known)))
    tables.drop(met)
    tables.drop(first)
    result = docs.drop(into).withColumn("text", packed).join(repeated, "doc_id", "left")
    result = result.withColumn(into, _column(_parsed, RESULT, F.col("text"), F.col(known)))
    columns = [F.col(into)["text"].cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns if c != into]
    return result.select(*columns, F.col(into).dropFields("text").alias(into))
