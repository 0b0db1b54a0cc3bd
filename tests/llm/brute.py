"""Plain, slow statements of what the corpus jobs return, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import xxhash


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def contamination(docs: dict, items: dict, span: int = 13) -> dict:
    """doc_id -> (n_words, n_hit, n_items, hash of the item numbers, contaminated)."""

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text or ""))

    windows = defaultdict(set)
    for item, text in items.items():
        own = words(text)
        size = min(span, len(own))
        for at in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[at : at + size])].add(item)
    out = {}
    for doc, text in docs.items():
        own = words(text)
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                ids = windows.get(tuple(own[at : at + size]))
                if ids:
                    hit.update(range(at, at + size))
                    found |= ids
        names = ",".join(sorted(map(str, found)))
        digest = hashlib.sha256(names.encode()).hexdigest()
        out[doc] = (len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own))
    return out


def passages(docs: dict, span: int = 13) -> dict:
    """doc_id -> (n_words, n_removed, hash of the kept words)."""
    words = {doc: re.findall(r"[^\x20\x09-\x0d]+", text or "") for doc, text in docs.items()}
    first = {}
    for doc in sorted(words):
        for at in range(len(words[doc]) - span + 1):
            first.setdefault(tuple(words[doc][at : at + span]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for at in range(len(own) - span + 1):
            if first[tuple(own[at : at + span])] < doc:
                gone.update(range(at, at + span))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[doc] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def lines(docs: dict, window: int = 3) -> dict:
    """doc_id -> text without later occurrences of repeated line windows."""
    seen, out = set(), {}
    for doc in sorted(docs):
        own = docs[doc].split("\n") if docs[doc] else []
        gone = set()
        for at in range(len(own) - window + 1):
            key = tuple(own[at : at + window])
            if "".join(key).strip():
                if key in seen:
                    gone.update(range(at, at + window))
                seen.add(key)
        out[doc] = "\n".join(x for k, x in enumerate(own) if k not in gone) if docs[doc] else docs[doc]
    return out


def fingerprint(text: str | None, shingle: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0d]+", lower_ascii(text or ""))
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + size]).encode(), 42) for k in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list, links: list[tuple]) -> dict:
    """id -> smallest id reachable by links."""
    root = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def near_duplicates(docs: dict, bits: int = 3) -> dict:
    """doc_id -> (fingerprint, component)."""
    prints = {doc: fingerprint(text) for doc, text in docs.items()}
    ids = sorted(docs)
    value = np.array([prints[k] for k in ids], np.uint64)
    links = []
    for at, own in enumerate(value):
        links += [(ids[at], ids[k]) for k in np.flatnonzero(np.bitwise_count(value ^ own) <= bits) if k > at]
    root = components(ids, links)
    return {k: (f"{prints[k]:016x}", root[k]) for k in ids}


def vector_links(vectors: dict, threshold: float = 0.9) -> dict:
    """vec_id -> (links, component)."""
    usable = {}
    for key, v in vectors.items():
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[key] = np.array(v, float) / np.linalg.norm(np.array(v, float))
    ids = sorted(usable)
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[k + 1 :]
        if len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= threshold
    ]
    root = components(list(vectors), links)
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {k: (count[k], root[k]) for k in vectors}


def checksum(ids: list[int]) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return crc32(np.array(ids, "<u4").tobytes())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree with eight children per node, and for each leaf the text of its siblings and the node's place in them."""
    paths = [[] for _ in leaves]
    level, under = list(leaves), [[k] for k in range(len(leaves))]
    while len(level) > 1:
        for k in range(len(level)):
            start = k - k % 8
            for leaf in under[k]:
                paths[leaf].append(("".join(level[start:k]), "".join(level[k + 1 : start + 8])))
        level = [digest("".join(level[k : k + 8])) for k in range(0, len(level), 8)]
        under = [sum(under[k : k + 8], []) for k in range(0, len(under), 8)]
    return level[0], paths


def manifest(rows: list[tuple]) -> dict:
    """id -> (leaf, subroot, root, hash of the proof, folded root, verified) of (id, group, leaf, found)."""
    groups = defaultdict(list)
    for row in rows:
        groups[b"" if row[1] is None else b"+" + row[1].encode()].append(row)
    trees = {g: tree([r[2] for r in sorted(groups[g], key=lambda r: r[0])]) for g in sorted(groups)}
    root, tops = tree([t[0] for t in trees.values()])
    out = {}
    for (g, (subroot, paths)), top in zip(trees.items(), tops):
        for (number, _, leaf, found), path in zip(sorted(groups[g], key=lambda r: r[0]), paths):
            folded = found
            for before, after in path + top:
                folded = digest(before + folded + after)
            proof = digest("".join(a + b for a, b in path + top))
            out[number] = (leaf, subroot, root, proof, folded, folded == root)
    return out


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(short) + 1 == len(long) and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def spelling(counts: dict[str, int], dominance: int = 10) -> dict:
    """word -> (form, root, n, n_near, form_n)."""
    form, near = {}, {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= dominance * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return out
