"""Words of a corpus that differ by one letter, and the form each misspelling goes back to.

Two words one edit apart share either the first half of the shorter way to
write their difference or the second: one edit can't touch both. Each word is
therefore searched twice, once from its start and once from its end. The half
met first has to match exactly, the rest may hold one letter too many, one too
few or a wrong one.

The search runs on an FM-index: the words, each between delimiters, are sorted
by suffix, and whatever has been matched so far is an interval of suffix ranks.
One more letter narrows the interval; an empty one ends the branch. Since each
word is delimited at both ends, a full match is a single rank, which names the
word. An index reads in one direction, so there are two, one over the words
and one over the words read backwards.

The vocabulary is cut into blocks of neighbouring words in either direction,
each with an index of its own. A word is searched only in the blocks that can
hold its exact half, nearly always one or two. Blocks, and the words searched
in one task, are bounded however many words share a beginning.

Defined results for odd rows: a null text has no words and a null word doesn't
count; repeated rows count each time; an empty table gives no rows; words may be
of any length and alphabet.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.scratch import ScratchTables

MIN_LENGTH = 7
MIN_COUNT = 2
# How many times more frequent the right form of a misspelling is at least.
DOMINANCE = 10
BLOCK_WORDS = 20_000
MAX_BLOCKS = 10_000
# Words searched together: bounds the branches held at once.
_TOGETHER = 8192
_LAST = "\U0010ffff"

FOUND = "side int, word string, near string, n bigint"


class WordIndex:
    """FM-index over distinct words that finds all words one edit away from others.

    Words are read from their first letter on; the part of a query before
    ``exact`` must match as it is.
    """

    def __init__(self, words: list[str]):
        # The text holds the words backwards, so that extending a match to the left reads them forwards.
        self.words = sorted(words, key=lambda w: w[::-1])
        letters = np.frombuffer(("\0" + "\0".join(w[::-1] for w in self.words) + "\0").encode("utf-32-le"), "<u4")
        self.alphabet = np.unique(letters)
        # Code 0 ends the text, 1 delimits words, letters follow in their order.
        text = np.r_[np.searchsorted(self.alphabet, letters) + 1, 0]
        self.n = len(text)
        before = text[_suffix_order(text) - 1]
        # Rows of the sorted suffixes by the letter before them: a search in it is a rank query.
        self.stride = self.n + 1
        rows = np.argsort(before, kind="stable")
        self.keys = before[rows] * self.stride + rows
        self.before = before
        # The last row above with the same letter before it, to list the letters of an interval once each.
        self.previous = np.full(self.n, -1)
        same = before[rows[1:]] == before[rows[:-1]]
        self.previous[rows[1:][same]] = rows[:-1][same]
        self.codes = np.arange(2, len(self.alphabet) + 1)

    def encode(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all queries, each followed by a delimiter, and where each starts; unknown letters match nothing."""
        letters = np.frombuffer(("\0".join(queries) + "\0").encode("utf-32-le"), "<u4")
        places = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(places, len(self.alphabet) - 1)] == letters
        lengths = np.fromiter(map(len, queries), np.int64, len(queries)) + 1
        return np.where(known, places + 1, len(self.alphabet) + 1), np.cumsum(lengths) - lengths

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes that have ``code`` before those of ``low`` to ``high``."""
        return np.searchsorted(self.keys, code * self.stride + low), np.searchsorted(self.keys, code * self.stride + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each letter that stands before a suffix of an interval, with the interval's number."""
        wide = high - low > len(self.codes)
        narrow, all_of = np.flatnonzero(~wide), np.flatnonzero(wide)
        sizes = (high - low)[narrow]
        which = np.repeat(narrow, sizes)
        rows = np.arange(len(which)) + np.repeat(low[narrow] - np.cumsum(sizes) + sizes, sizes)
        first = (self.previous[rows] < low[which]) & (self.before[rows] > 1)
        return (
            np.r_[which[first], np.repeat(all_of, len(self.codes))],
            np.r_[self.before[rows[first]], np.tile(self.codes, len(all_of))],
        )

    def one_edit_away(self, queries: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one edit behind the first ``exact`` letters of the query, each once."""
        found = [np.zeros((2, 0), np.int64)]
        for k in range(0, len(queries), _TOGETHER):
            pairs = self._search(queries[k : k + _TOGETHER], np.array(exact[k : k + _TOGETHER]))
            found.append(pairs + np.array([[k], [0]]))
        query, word = np.concatenate(found, axis=1)
        return query, word

    def _search(self, queries: list[str], exact: np.ndarray) -> np.ndarray:
        codes, starts = self.encode(queries)
        codes = np.r_[codes, 1]
        ends = np.r_[starts[1:], len(codes) - 1]  # behind the delimiter
        first, last = np.searchsorted(self.keys, [self.stride, 2 * self.stride])
        # Branches as rows: query, next letter, interval.
        clean = np.stack([np.arange(len(queries)), starts, np.full(len(starts), first), np.full(len(starts), last)])
        edited = np.zeros((4, 0), np.int64)
        found = []
        while clean.shape[1] or edited.shape[1]:
            # Letters match as they are.
            grown = self._match(edited, codes)
            done = grown[1] == ends[grown[0]]
            found.append(np.stack([grown[0][done], grown[2][done] - first - 1]))
            grown = grown[:, ~done]
            # One edit before the next letter, which brings the edited branches their next members.
            branch = clean[:, clean[1] - starts[clean[0]] >= exact[clean[0]]]
            edited = np.concatenate([grown, self._edits(branch, codes)], axis=1)
            clean = self._match(clean, codes)
            clean = clean[:, clean[1] < ends[clean[0]]]
        return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)

    def _match(self, branches: np.ndarray, codes: np.ndarray) -> np.ndarray:
        query, at, low, high = branches
        low, high = self.extend(codes[at], low, high)
        return np.stack([query, at + 1, low, high])[:, low < high]

    def _edits(self, branches: np.ndarray, codes: np.ndarray) -> np.ndarray:
        query, at, low, high = branches
        here = codes[at]
        # In a run of equal letters only the last is left out, and only behind it one is put in:
        # the other ways give the same words.
        without = branches[:, (here != 1) & (here != codes[at + 1])] + np.array([[0], [1], [0], [0]])
        which, letter = self.letters_before(low, high)
        other = letter != here[which]
        which, letter = which[other], letter[other]
        new_low, new_high = self.extend(letter, low[which], high[which])
        some = new_low < new_high
        which, new_low, new_high = which[some], new_low[some], new_high[some]
        more = np.stack([query[which], at[which], new_low, new_high])
        replaced = np.stack([query[which], at[which] + 1, new_low, new_high])[:, here[which] != 1]
        return np.concatenate([without, more, replaced], axis=1)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in sorted order, by doubling the length compared."""
    rank, length = text.astype(np.int64), 1
    while True:
        ahead = np.r_[rank[length:] + 1, np.zeros(min(length, len(rank)), np.int64)]
        keys = rank * (len(text) + 2) + ahead
        order = np.argsort(keys, kind="stable")
        steps = np.r_[0, np.cumsum(np.diff(keys[order]) != 0)]
        rank = np.empty(len(text), np.int64)
        rank[order] = steps
        if steps[-1] == len(text) - 1:
            return order
        length *= 2


def latin_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``min_length`` Latin letters in ``text``; A-Z are lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")
    )


def _reached_blocks(blocks: list[tuple]):
    """The blocks that can hold words with the exact part of a word: array of block numbers."""
    by_side = {}
    for side, low, high, block in sorted(blocks):
        lows, highs, numbers = by_side.setdefault(side, ([], [], []))
        lows.append(low)
        highs.append(high)
        numbers.append(block)

    @F.arrow_udf("array<bigint>")
    def reached(sides: pa.Array, words: pa.Array, exact: pa.Array) -> pa.Array:
        out = []
        for side, word, size in zip(sides.to_pylist(), words.to_pylist(), exact.to_pylist()):
            lows, highs, numbers = by_side[side]
            start = word[:size]
            out.append(numbers[bisect_left(highs, start) : bisect_right(lows, start + _LAST)])
        return pa.array(out, pa.list_(pa.int64()))

    return reached


def _search_block(queries: pa.Table, members: pa.Table) -> pa.Table:
    """Words of a block near the words that reach it; both read in the block's direction."""
    keys, counts = members["key"].to_pylist(), members["n"].to_pylist()
    index = WordIndex(keys)
    query, word = index.one_edit_away(queries["key"].to_pylist(), queries["exact"].to_pylist())
    near = pa.array(index.words).take(pa.array(word))
    n = pa.array(counts).take(pc.index_in(near, pa.array(keys)))
    return pa.table([queries["side"].take(pa.array(query)), queries["key"].take(pa.array(query)), near, n], ["side", "word", "near", "n"])


def near_words(words: DataFrame, scratch: ScratchTables, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``near`` and the count ``n`` of ``near`` for every two words one edit apart, once in each direction.

    ``words`` holds distinct ``word`` with their count ``n`` and should be a stored table.
    """
    # Side 0 reads words forwards and 1 backwards; the exact part is the half that comes first.
    half = F.expr("cast(length(word) div 2 as int)")
    ahead = words.select(F.lit(0).alias("side"), F.col("word").alias("key"), half.alias("exact"), "n")
    back = words.select(F.lit(1).alias("side"), F.reverse("word").alias("key"), (F.length("word") - half).alias("exact"), "n")
    blocks = min(MAX_BLOCKS, 2 * words.count() // block_words + 1)
    placed = ahead.unionAll(back).repartitionByRange(blocks, "side", "key").withColumn("range", F.spark_partition_id())
    placed = scratch.keep(placed.select(F.expr("2L * range + side").alias("block"), "side", "key", "exact", "n"))
    # One row per block, of which there are at most two per range.
    ends = placed.groupBy("side", "block").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    reached = _reached_blocks([(r.side, r.low, r.high, r.block) for r in ends.collect()])
    queries = placed.select("side", "key", "exact", reached("side", "key", "exact").alias("blocks"))
    queries = queries.select("side", "key", "exact", F.explode("blocks").alias("block"))
    # A block that many words reach is searched by several tasks.
    parts = queries.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / (2 * block_words)).alias("parts"))
    parts = F.broadcast(scratch.keep(parts))
    queries = queries.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("key"), "parts")).drop("parts")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    # Both sides come from one table; new names keep their columns apart.
    members = placed.join(parts, "block").select("block", every, "key", "n").toDF("block", "part", "key", "n")
    found = queries.groupBy("block", "part").cogroup(members.groupBy("block", "part")).applyInArrow(_search_block, FOUND)
    word, near = (F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near"))
    # Words with the same first half were found from the start already.
    again = F.col("near").startswith(F.expr("substring(word, 1, cast(length(word) div 2 as int))"))
    return found.select("side", word, near, "n").where((F.col("side") == 0) | ~again).select("word", "near", "n")


def _roots(forms: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``word`` and ``root``: where its chain of forms ends. Each round doubles the steps taken."""
    forms = scratch.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(beyond, "root", "left_semi").isEmpty():
            return forms
        forms = scratch.keep(forms.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Each distinct word with its near words counted, the form it misspells, and the root that form goes back to.

    ``words`` has one row per occurrence of a ``word``. Words of fewer than
    ``min_length`` letters or ``min_count`` occurrences (``n``) are left out.
    The ``form`` is the most frequent near word (ties: the first in code-point
    order), if it is ``dominance`` times as frequent; else it is null, as is its count ``form_n``.
    """
    scratch = ScratchTables()
    words = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = scratch.keep(words.where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("n")).alias("minus"), "near")).alias("best")
    near = near_words(words, scratch).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    form_n = -F.col("best.minus")
    is_form = form_n >= dominance * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, form_n).alias("form_n"),
    )
    found = scratch.keep(found)
    roots = _roots(found.where("form is not null"), scratch)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
