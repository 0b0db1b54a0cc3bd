"""Token ids of whole texts, each distinct word encoded once per worker.

The tokenizers here are BPE models whose splitting step never joins
characters across the places where ``TextEncoder`` cuts a text. The ids of a
text are therefore the ids of its parts, and natural text repeats its words:
a cache of encoded words saves nearly all of the encoding work.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladderflow.llm.workers import worker_cache

# A space before white space or at the end belongs to the run around it.
_SPACE_IN_RUN = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
# A line's end that starts a run of white space.
_LINE_END = re.compile(r"\n(?<!\s\n)")
# Python splits at these; the tokenizers' white space doesn't include them.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Letters that a tokenizer always parts from punctuation and white space. Not so İ, whose small form ends in a mark.
_LETTERS = "^\n?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+$"

# Characters of text that are encoded together.
SLICE = 4_000_000
# New words that are encoded in one call.
TOGETHER = 1000


class WordCache(dict):
    """Ids, as little-endian 32-bit integers, of words that follow ``lead`` or start with a line's end.

    Two generations bound its size: when the young one is full it becomes
    the old one, and words still in use move back on their next lookup.
    """

    def __init__(self, tokenizer, lead: str, limit: int, any_case: bool):
        super().__init__()
        self.any_case = any_case  # the tokenizer lower-cases by itself
        self.tokenizer, self.lead, self.limit, self.old = tokenizer, lead, limit, {}
        # Always encoded apart from the words around it.
        self.mark = "!" if lead else " . "
        self.mark_id = self.encode(self.mark)

    def encode(self, text: str) -> bytes:
        # Unlike encode(), this doesn't work out where in the text each id stands.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _encode_led(self, word: str) -> bytes:
        return self.encode(word if word[:1] == "\n" else self.lead + word)

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, which a mark keeps apart in one text."""
        ids = self.encode(self.mark.join([w if w[0] == "\n" else self.lead + w for w in words]))
        marks = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.mark_id, "<u4")[0])
        if len(self.mark_id) != 4 or len(marks) != len(words) - 1:
            return [self._encode_led(w) for w in words]
        return [ids[a:b] for a, b in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(ids)])]

    def encode_words(self, words: pa.Array) -> list[bytes]:
        """Ids of every word. New words of letters, with or without punctuation behind them, are encoded many at a time."""
        cores = pc.utf8_rtrim(words, string.punctuation)
        tailed = np.not_equal(pc.binary_length(cores), pc.binary_length(words))
        coded = (pc.ascii_lower(cores) if self.any_case else cores).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = list(map(self.get, distinct))
        kept: dict[str, bytes] = {}
        new = []
        letters = pc.match_substring_regex(coded.dictionary, _LETTERS).to_numpy(zero_copy_only=False)
        for k in np.flatnonzero(letters).tolist():
            if known[k] is None:
                word = distinct[k]
                if word in self.old:
                    known[k] = kept[word] = self.old[word]
                else:
                    new.append(k)
        for at in range(0, len(new), TOGETHER):
            some = new[at : at + TOGETHER]
            for k, ids in zip(some, self._encode_letters([distinct[k] for k in some])):
                known[k] = ids
                if len(distinct[k]) <= 40:
                    kept[distinct[k]] = ids
        which = coded.indices.to_numpy()
        found = [known[k] for k in which.tolist()]
        tails: dict[str, bytes] = {}
        odd = ~letters[which]
        others = np.flatnonzero(tailed | odd)
        for k, word in zip(others.tolist(), words.take(pa.array(others)).to_pylist()):
            tail = word[len(distinct[which[k]]) :]
            if odd[k] or "<|" in tail:
                found[k] = self[word]
                continue
            if tail not in tails:
                tails[tail] = self.encode(tail)
            found[k] += tails[tail]
        if len(self) + len(kept) > self.limit:
            self.old = dict(self)
            self.clear()
        self.update(kept)
        return found

    def __missing__(self, word: str) -> bytes:
        if "<|" not in word:
            # Forms of a known word are put together anew, not kept.
            if self.any_case and word.isascii() and not word.islower() and word != word.lower():
                return self[word.lower()]
            core = word.rstrip(string.punctuation)
            # A letter and the punctuation behind it are always encoded apart.
            if core and len(core) < len(word) and core[-1].lower().isalpha() and core[-1] < "ɐ":
                tail = "\0" + word[len(core) :]
                return self[core] + (self.get(tail) or self.setdefault(tail, self.encode(tail[1:])))
        ids = self.old.get(word) or self._encode_led(word)
        if len(word) <= 40:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with the tokenizer in ``definition`` (the JSON text of its file).

    ``limit`` bounds the words of each of a cache's two generations; a word takes about 200 bytes.
    """

    def __init__(self, definition: str, limit: int = 200_000):
        import json

        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        # A byte-level tokenizer encodes a word with the space before it;
        # the others here drop white space before they encode.
        self.keeps_space = (parts.get("pre_tokenizer") or {}).get("type") == "ByteLevel"
        any_case = '"Lowercase"' in json.dumps(parts.get("normalizer"))
        self.first = WordCache(tokenizer, "", limit // 10 if self.keeps_space else limit, any_case)
        self.later = WordCache(tokenizer, " ", limit, any_case) if self.keeps_space else self.first

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if any(t in text for t in self.special) or _SEPARATORS.search(text):
            return self.first.encode(text)
        if not self.keeps_space:
            return b"".join(map(self.first.__getitem__, text.split()))
        words = _WORD_START.split(text)
        head = self.first[words[0]] if words[0] else b""
        return head + b"".join(map(self.later.__getitem__, words[1:]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """``encode`` for many texts, a few megabytes at a time; each distinct word is looked up once."""
        waiting: list[str | None] = []
        size = 0
        for text in texts:
            waiting.append(text)
            size += len(text or "")
            if size >= SLICE:
                yield from self._encode_slice(waiting)
                waiting, size = [], 0
        yield from self._encode_slice(waiting)

    def _is_plain(self, text: str | None) -> bool:
        """Whether single spaces (or, if they are dropped, any white space) are all there is to split at."""
        if not text or any(t in text for t in self.special) or _SEPARATORS.search(text):
            return False
        return not (self.keeps_space and _SPACE_IN_RUN.search(text))

    def _encode_slice(self, texts: list[str | None]) -> Iterator[bytes]:
        plain = [self._is_plain(t) for t in texts]
        whole = [t for t, p in zip(texts, plain) if p]
        if self.keeps_space:
            # Lines begin with a word of their own, which keeps the line's end in front.
            whole = [_LINE_END.sub(" \n", t) for t in whole]
        chosen = pa.array(whole, pa.large_string())
        split = pc.split_pattern(chosen, " ") if self.keeps_space else pc.utf8_split_whitespace(chosen)
        ends = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        which = words.indices.to_numpy()
        ids = self.later.encode_words(words.dictionary)
        if self.keeps_space and len(chosen):
            # The first word of a text has no space before it.
            heads = ends[:-1]
            own = words.dictionary.take(pa.array(which[heads])).to_pylist()
            which = which.copy()
            which[heads] = np.arange(len(ids), len(ids) + len(own))
            ids += [self.first[w] if w else b"" for w in own]
        # A slice has far fewer ids than 32 bits can count, and half the bytes are half the memory.
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        each = sizes[which]
        total = np.r_[np.int32(0), np.cumsum(each, dtype=np.int32)]
        places = np.repeat(starts[which] - total[:-1], each)
        places += np.arange(total[-1], dtype=np.int32)
        found = flat[places]
        cuts = total[ends].tolist()
        k = 0
        for text, is_plain in zip(texts, plain):
            if is_plain:
                yield found[cuts[k] : cuts[k + 1]].tobytes()
                k += 1
            else:
                yield self.encode(text)


def text_encoder(definition: str) -> TextEncoder:
    """The worker's encoder for this tokenizer, built once."""
    cache = worker_cache("text encoders")
    key = hash(definition)
    if key not in cache:
        cache[key] = TextEncoder(definition)
    return cache[key]


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
