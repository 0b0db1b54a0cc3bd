"""Judging web addresses: by given rules, and where none fits, by the template their path follows.

Sites build their addresses from a few templates, such as ``/news/*/0.html``.
Per host, the paths seen form a tree of path segments:

1. Runs of digits become ``0``. A value that is rare among its neighbours is
   variable and becomes ``*``; what is frequent stays as it is.
2. Branches beside each other that look alike are merged: what follows, and
   how their labelled addresses were judged, must agree within the bounds that
   chance allows (Hoeffding's inequality, as when automata are learned from samples).
   A branch without any labelled address isn't like one that has some.
3. A template is rejected when too few of its labelled addresses are good. The
   share is smoothed, so it takes several bad addresses, not one.

The tree is built from counts per distinct path, not from rows: a host with a
third of all rows is counted where the rows lie, and only its distinct paths are shuffled.

Defined results for odd rows: an address that is null or has no ``://`` has an
empty host and path and follows the template of those; repeated rows count each
time and get the same verdict; an empty table gives no rows. Input columns are kept,
but for those named like a result (``host``, ``path``, ``rule``, ``verdict``).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.scratch import ScratchTables

# Levels of the tree; what lies deeper is one more level.
DEPTH = 4
# A value that stands for itself has this share of its neighbours' rows, and is no single case.
LITERAL_SHARE = 0.05
LITERAL_ROWS = 2
# Chance of taking two like branches for different, per comparison.
ERROR = 0.05
# Smoothed share of good addresses below which a template is rejected.
MIN_PURITY = 0.25

LABELS = ["good", "bad", "unknown"]


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"\A[^/]*", 0)
    return lower_ascii(host), F.substring(rest, F.length(host) + 1, F.length(rest))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule], field: str) -> Column:
    """Verdict or text (``rule``) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.host + rule.path if field == "rule" else rule.verdict)).otherwise(found)
    return found


def path_segments(path: str, depth: int = DEPTH) -> Column:
    """Segments of a path with digit runs as ``0``; those beyond ``depth`` become one ``**``."""
    parts = F.slice(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), F.lit(2), F.lit(depth + 1))
    return F.when(F.size(parts) > depth, F.array_append(F.slice(parts, 1, depth), F.lit("**"))).otherwise(parts)


def _generalised(paths: DataFrame, scratch: ScratchTables, depth: int) -> DataFrame:
    """``paths`` with ``template``, their segments with variable ones as ``*``."""
    paths = paths.withColumn("template", F.array().cast("array<string>"))
    for level in range(depth):
        here = paths.withColumn("segment", F.get("segments", F.lit(level)))
        values = here.where("segment is not null").groupBy("host", "template", "segment").agg(F.sum("n").alias("rows"))
        total = scratch.keep(values.groupBy("host", "template").agg(F.sum("rows").alias("total")))
        literal = values.where(F.col("rows") >= LITERAL_ROWS).join(total, ["host", "template"])
        literal = scratch.keep(literal.where(F.col("rows") >= LITERAL_SHARE * F.col("total")).select("host", "template", "segment", "rows"))
        name = F.when(F.col("rows").isNotNull(), F.col("segment")).otherwise("*")
        longer = F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.array_append("template", name))
        joined = here.join(literal, ["host", "template", "segment"], "left")
        paths = scratch.keep(joined.select("host", "segments", "n", *LABELS, longer.alias("template")))
    return paths


def alike(a: np.ndarray, b: np.ndarray, error: float = ERROR) -> bool:
    """Whether two rows of counts can come from one distribution; a row without any is only like another such."""
    if not a.sum() or not b.sum():
        return a.sum() == b.sum()
    slack = sqrt(0.5 * log(2 / error)) * (1 / sqrt(a.sum()) + 1 / sqrt(b.sum()))
    return bool((np.abs(a / a.sum() - b / b.sum()) < slack).all())


def _merge_siblings(siblings: pa.Table) -> pa.Table:
    """A common name for the branches of one node that are alike, largest branches first."""
    rows = siblings.to_pylist()
    follows = {name: k for k, name in enumerate(sorted({r["follows"] for r in rows}))}
    next_up, labels = {}, {}
    for r in rows:
        next_up.setdefault(r["segment"], np.zeros(len(follows)))[follows[r["follows"]]] += sum(r[c] for c in LABELS)
        labels[r["segment"]] = labels.get(r["segment"], np.zeros(2)) + [r["good"], r["bad"]]
    groups: list[tuple[list[str], np.ndarray, np.ndarray]] = []
    for name in sorted(labels, key=lambda s: (-next_up[s].sum(), s)):
        for k, (members, after, marks) in enumerate(groups):
            if alike(after, next_up[name]) and alike(marks, labels[name]):
                groups[k] = ([*members, name], after + next_up[name], marks + labels[name])
                break
        else:
            groups.append(([name], next_up[name], labels[name]))
    pairs = [(name, "|".join(sorted(members))) for members, *_ in groups for name in members]
    first = rows[0]
    return pa.table(
        {"host": [first["host"]] * len(pairs), "merged": [first["merged"]] * len(pairs), "segment": [p[0] for p in pairs], "name": [p[1] for p in pairs]}
    )


def _merged(templates: DataFrame, scratch: ScratchTables, depth: int) -> DataFrame:
    """``templates`` with ``merged``, the name they share with those like them."""
    templates = templates.withColumn("merged", F.lit(""))
    for level in range(depth):
        here = templates.withColumn("segment", F.get("template", F.lit(level)))
        follows = F.coalesce(F.get("template", F.lit(level + 1)), F.lit("/")).alias("follows")
        branches = here.where("segment is not null").groupBy("host", "merged", "segment", follows).agg(*(F.sum(c).alias(c) for c in LABELS))
        # Segments that stand for themselves are few by definition, and so are the rows of a node.
        names = branches.groupBy("host", "merged").applyInArrow(
            _merge_siblings, "host string, merged string, segment string, name string"
        )
        joined = here.join(scratch.keep(names), ["host", "merged", "segment"], "left")
        longer = F.when(F.col("name").isNull(), F.col("merged")).otherwise(F.concat("merged", F.lit("/"), "name"))
        templates = scratch.keep(joined.select("host", "template", *LABELS, longer.alias("merged")))
    return templates


def rejected_paths(urls: DataFrame, scratch: ScratchTables, depth: int = DEPTH, min_purity: float = MIN_PURITY) -> DataFrame:
    """``host`` and ``segments`` of the paths whose template is rejected.

    ``urls`` holds ``host``, ``path`` and ``good``: whether the address is
    known to be good (true) or bad (false); null if nothing is known.
    """
    label = F.when(F.col("good"), "good").when(~F.col("good"), "bad").otherwise("unknown")
    counted = urls.select("host", path_segments("path", depth).alias("segments"), label.alias("label")).groupBy("host", "segments")
    counted = counted.agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("label") == c).alias(c) for c in LABELS))
    counted = scratch.keep(counted)
    depth = counted.agg(F.max(F.size("segments"))).first()[0] or 0
    paths = _generalised(counted, scratch, depth)
    templates = paths.groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in LABELS))
    templates = _merged(scratch.keep(templates), scratch, depth)
    good, bad = F.sum("good"), F.sum("bad")
    rejected = templates.groupBy("host", "merged").agg(((good + 1) / (good + bad + 2)).alias("purity")).where(F.col("purity") < min_purity)
    rejected = templates.join(scratch.keep(rejected), ["host", "merged"], "left_semi").select("host", "template")
    return paths.join(scratch.keep(rejected), ["host", "template"], "left_semi").select("host", "segments")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], allow: str = "allow", block: str = "block") -> DataFrame:
    """``pages`` (with ``url``) plus ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides. The addresses it decides are the
    labelled ones from which the verdict on all others is learned.
    """
    scratch = ScratchTables()
    host, path = host_and_path("row.url")
    rows = pages.select(F.struct("*").alias("row")).select("row", host.alias("host"), path.alias("path"))
    own = F.col("host"), F.col("path")
    rows = rows.withColumn("rule", longest_rule(*own, rules, "rule")).withColumn("ruled", longest_rule(*own, rules, "verdict"))
    rejected = scratch.keep(rejected_paths(rows.select("host", "path", (F.col("ruled") == allow).alias("good")), scratch))
    rejected = rejected.withColumn("learned", F.lit(block))
    judged = rows.withColumn("segments", path_segments("path")).join(rejected, ["host", "segments"], "left")
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*kept, "host", "path", "rule", F.coalesce("ruled", "learned", F.lit(allow)).alias("verdict"))
