"""The main text of web pages, chosen by tag-path ratios.

A page is read as blocks of text, each under a path of tags from the root.
Blocks of one kind share a path: all paragraphs of an article, all entries of
a menu. For each path the text length and the punctuation per block are
summed up, the ratios are smoothed along the page so that a short paragraph
between long ones counts with them, and both are fused into one value.
Paths whose value reaches a share of the page's best are content. They show
where the article stands: in the page's ``article`` or ``main`` elements, or
else in the smallest element around all long blocks of content. Everything
below it belongs to the article, however short or deeply nested: headings,
lists, tables.

Places that never hold an article's own text (scripts, menus, forms, side
columns, and containers whose class or id names adverts, comments, notices and
the like) are left out before the ratios are taken. A name counts as a whole:
``cookie-notice`` is left out, ``has-sidebar`` and ``share-prices`` are not.
Forms and named containers that turn out to be around the article, not beside
it, are read after all.

Defined results for odd rows: a null or empty page and a page without text
give an empty text; text outside any tag counts as a block; tags left open
end with their container; equal pages give equal texts. An input column named
like the result column is replaced.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is not text of the page.
RAW = "script style noscript template textarea title iframe object svg annotation annotation-xml"
# Elements that hold no part of an article's own text.
OUTSIDE = "head nav header footer aside form button select menu dialog"
# Elements that start a text block of their own.
BLOCKS = (
    "html body main article section div p ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre "
    "h1 h2 h3 h4 h5 h6 hr address details summary fieldset figure figcaption center"
)
# Words in a class or id that mark menus, adverts, notices and readers' comments.
MARKED = (
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget"
)
# Words that such names have besides, for a kind of box or its place.
BESIDES = (
    "area articles bar block bottom box button buttons container form google group icons inner item items left links "
    "list main media message outer overlay panel posts primary respond right secondary section signup site slot stories "
    "text title top unit wrap wrapper x"
)

_RAW, _OUTSIDE, _BLOCKS, _MARKED, _BESIDES = (frozenset(x.split()) for x in (RAW, OUTSIDE, BLOCKS, MARKED, BESIDES))
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements that hold an article by definition, and those of which an article has several side by side.
_ARTICLES = frozenset(["article", "main"])
_PARAGRAPHS = frozenset(["p", "li", "dt", "dd", "pre", "blockquote"])
# Start tags that end an open element of the same kind in the same container.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_TAG = re.compile(
    r"<!--(?:.*?-->|.*)|<(?:!|\?)[^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_PART = re.compile(r"[^\W\d_]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Share of the best path's value from which on a path is content.
SHARE = 0.2


class Block(NamedTuple):
    """A stretch of text, the tags around it from the root, and the numbers of the page (0) and of those elements."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str


def is_marked(name: str, attributes: str, path: list[str]) -> bool:
    """Whether a class, id or role of the element ``name`` below ``path`` is that of a menu, an advert or the like."""
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        # The id of a heading repeats its text.
        if attribute.lower() not in (("class", "role") if name in _HEADINGS else ("class", "id", "role")):
            continue
        for value in "".join(values).lower().split():
            words = set(_PART.findall(value))
            # Articles and tables have headers of their own.
            if "header" in words and not {"article", "main", "table"}.isdisjoint([*path, name]):
                continue
            if not words.isdisjoint(_MARKED) and words <= _MARKED | _BESIDES:
                return True
    return False


def without_marked(blocks: list[Block], marked: set[int]) -> list[Block]:
    """``blocks`` but for those in ``marked`` elements, unless such an element is around the article."""
    seen = [b for b in blocks if marked.isdisjoint(b.elements)]
    if len(seen) == len(blocks):
        return blocks

    def size(some: list[Block]) -> int:
        return sum(len(b.text) for b in some if b.path[-1:] == () or b.path[-1] not in _HEADINGS)

    def leading(some: list[Block]) -> list[Block]:
        return [b for b in some if b.path[-1:] == ("h1",) or not _ARTICLES.isdisjoint(b.path)]

    if leading(seen) and any(_PUNCTUATION.search(b.text) for b in seen if b.path[-1:] != ("h1",)):
        return seen
    around = marked.intersection(e for b in leading(blocks) for e in b.elements)
    if around:
        return [b for b in blocks if (marked - around).isdisjoint(b.elements)]
    return seen if size(seen) >= SHARE * size(blocks) else blocks


def text_blocks(page: str) -> list[Block]:
    """Every block that may be content, in page order."""
    blocks: list[Block] = []
    path: list[str] = []
    elements = [0]
    opened = 0
    marked: set[int] = set()
    hidden = 0  # length of the path at which a left-out container was opened, or 0
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(tuple(path), tuple(elements), text))
            parts.clear()

    at = 0
    while True:
        tag = _TAG.search(page, at)
        if not hidden:
            parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in _RAW and not tag["end"]:
            if not tag["more"].endswith("/"):
                close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            continue
        if name == "br":
            parts.append(" ")
        if name not in _BLOCKS and name not in _OUTSIDE:
            continue
        flush()
        if tag["end"]:
            if name in path:
                while path.pop() != name:
                    pass
        else:
            if "p" in path[-1:]:
                path.pop()
            while path and path[-1] in _SIBLINGS.get(name, ()):
                path.pop()
            if hidden > len(path):
                hidden = 0
            del elements[len(path) + 1 :]
            path.append(name)
            opened += 1
            elements.append(opened)
            if not hidden:
                if name in _OUTSIDE and name != "form" and (name != "header" or _ARTICLES.isdisjoint(path)):
                    hidden = len(path)
                elif name == "form" or ("=" in tag["more"] and name not in ("html", "body") and is_marked(name, tag["more"], path[:-1])):
                    marked.add(opened)
            if name == "hr":
                path.pop()
        del elements[len(path) + 1 :]
        if hidden > len(path):
            hidden = 0
    flush()
    return without_marked(blocks, marked) if marked else blocks


def article_elements(content: list[Block], long: float) -> set[int]:
    """Numbers of the elements that hold the article, told by its blocks of at least ``long`` characters."""
    around = [b for b in content if len(b.text) >= long]
    marked = {next((e for e, name in zip(b.elements[1:], b.path) if name in _ARTICLES), 0) for b in around} - {0}
    if marked or not around:
        return marked
    holders = [b.elements[:-1] if b.path and b.path[-1] in _PARAGRAPHS else b.elements for b in around]
    return {[e[0] for e in zip(*holders) if len(set(e)) == 1][-1]}


def content_blocks(blocks: list[Block]) -> list[str]:
    """Texts of the blocks that belong to the article."""
    if not blocks:
        return []
    paths = {path: k for k, path in enumerate(dict.fromkeys(b.path for b in blocks))}
    which = np.array([paths[b.path] for b in blocks])
    number = np.bincount(which)
    length = np.bincount(which, [len(b.text) for b in blocks]) / number
    marks = np.bincount(which, [len(_PUNCTUATION.findall(b.text)) for b in blocks]) / number
    # Smooth each ratio over neighbouring blocks, then take the mean of each path.
    weights = np.array([0.1, 0.2, 0.4, 0.2, 0.1])
    around = np.convolve(np.ones(len(which)), weights)[2:-2]
    value = np.ones(len(number))
    for ratio in (length, marks + 1):
        value *= np.bincount(which, np.convolve(ratio[which], weights)[2:-2] / around) / number
    # Text of headings is short by nature and never sets the standard.
    plain = np.array([p[-1:] == () or p[-1] not in _HEADINGS for p in paths])
    best = np.where(plain, value, 0).argmax() if plain.any() else value.argmax()
    chosen = value >= SHARE * value[best]
    containers = {p[:-1] for p, k in paths.items() if chosen[k]}
    inside = article_elements([b for b, k in zip(blocks, which) if chosen[k] and plain[k]], SHARE * length[best])
    return [b.text for b, k in zip(blocks, which) if chosen[k] or b.path[:-1] in containers or not inside.isdisjoint(b.elements)]


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by empty lines."""
    return "\n\n".join(content_blocks(text_blocks(page))) if page else ""


def with_main_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` as a column."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in batches:
            yield pa.array([main_text(p) for p in found.to_pylist()], pa.string())

    return pages.withColumn(into, extract.asNondeterministic()("html"))
