"""Toxicity scores from subword embeddings.

A word is a bag of character n-grams; its vector is the mean of their
vectors, so a misspelling that was never seen still shares most of its
n-grams with words that were. The vectors of a span of words are averaged and
go into a linear softmax. N-gram vectors and softmax are trained together.

A document is as toxic as its most toxic span: a few insults in a long text
would vanish in an average over all of it. Labels belong to documents, so
training chooses the spans: of a toxic document the one that scores highest
so far, of the others all in the first round and then those that score highest.

Defined results for odd rows: a null, empty or wordless text gets the score
of a span without words; equal texts get equal scores. Without labelled texts
of both classes every score is 0. An input column named like the result
column is replaced.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.sampling import sample_per_label
from ladderflow.llm.workers import plain_words, worker_cache

SPAN = 12
BUCKETS = 1 << 17
WIDTH = 8
PER_CLASS = 800
ROUNDS = 4
EPOCHS = 3
BATCH = 512
# Steps that a round takes at the least; small samples are gone through more often.
STEPS = 300


def subwords(word: bytes) -> list[int]:
    """Buckets of a word's character n-grams of length 3 to 5 and of the word itself."""
    framed = b"<" + word + b">"
    grams = [framed[i : i + n] for n in (3, 4, 5) for i in range(len(framed) - n + 1)]
    return [crc32(g) % BUCKETS for g in grams] + [crc32(framed, 1) % BUCKETS]


class WordOdds(dict):
    """Log-odds that each word adds to a span, before averaging; computed once per word."""

    def __init__(self, grams: np.ndarray):
        super().__init__()
        self.grams = grams

    def __missing__(self, word: bytes) -> float:
        value = float(self.grams[subwords(word)].mean())
        if len(self) >= 500_000:
            self.clear()
        if len(word) <= 40:
            self[word] = value
        return value


class ToxicityModel:
    """``grams``: what each n-gram bucket adds to the log-odds; ``bias``: the log-odds without words."""

    def __init__(self, grams: np.ndarray, bias: float):
        self.grams, self.bias, self.words = grams, bias, WordOdds(grams)

    def score(self, text: bytes | None) -> float:
        """Probability, from 0 to 1, that the most toxic span of a text is toxic."""
        words = plain_words(text)
        odds = self.bias
        if words:
            total = np.zeros(len(words) + 1)
            np.cumsum(np.fromiter(map(self.words.__getitem__, words), np.float64, len(words)), out=total[1:])
            span = min(SPAN, len(words))
            odds += float((total[span:] - total[:-span]).max()) / SPAN
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, odds))))


def _spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Word numbers of every span (0: no word), the text of each span, and the words from number 1."""
    numbers: dict[bytes, int] = {}
    rows, owner = [], []
    for k, text in enumerate(texts):
        own = [numbers.setdefault(w, len(numbers) + 1) for w in plain_words(text)]
        for at in range(0, len(own), SPAN):
            rows.append((own[at : at + SPAN] + [0] * SPAN)[:SPAN])
            owner.append(k)
    return np.array(rows, np.int32).reshape(-1, SPAN), np.array(owner, np.int64), list(numbers)


def fit_model(texts: list[bytes], toxic: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Train on labelled texts. Adagrad over batches of spans, gradients through to the n-gram vectors."""
    rng = np.random.default_rng(seed)
    spans, owner, words = _spans(texts)
    if not len(spans) or len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -50.0)
    grams = [[], *map(subwords, words)]
    sizes = np.array([len(g) for g in grams])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    flat = np.concatenate([np.array(g, np.int64) for g in grams])
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen, seen_softmax, seen_bias = np.full(BUCKETS, 1e-6, np.float32), np.full(softmax.shape, 1e-6), np.full(2, 1e-6)
    label = np.asarray(toxic, np.int64)[owner]

    def span_odds() -> np.ndarray:
        own = vectors @ (softmax[:, 1] - softmax[:, 0])
        word = np.r_[0.0, np.add.reduceat(own[flat], starts[1:]) / sizes[1:]]
        return word[spans].sum(axis=1) / SPAN + bias[1] - bias[0]

    def step(rows: np.ndarray, weight: np.ndarray) -> None:
        nonlocal softmax, bias
        used, at = np.unique(spans[rows], return_inverse=True)
        at = at.reshape(-1, SPAN)
        size = sizes[used]
        first = np.r_[0, np.cumsum(size)[:-1]]
        mine = flat[np.repeat(starts[used] - first, size) + np.arange(size.sum())]
        word = np.zeros((len(used), WIDTH), np.float32)
        real = size > 0
        word[real] = np.add.reduceat(vectors[mine], first[real]) / size[real, None]
        mean = word[at].sum(axis=1) / SPAN
        value = mean @ softmax + bias
        value = np.exp(value - value.max(axis=1, keepdims=True))
        value /= value.sum(axis=1, keepdims=True)
        value[np.arange(len(rows)), label[rows]] -= 1
        value *= weight[:, None] / weight.sum()
        back = np.repeat((value @ softmax.T / SPAN)[:, None], SPAN, axis=1).reshape(-1, WIDTH)
        back = np.stack([np.bincount(at.ravel(), back[:, k], len(used)) for k in range(WIDTH)], axis=1)
        back = np.repeat(back / np.maximum(size, 1)[:, None], size, axis=0)
        buckets, which = np.unique(mine, return_inverse=True)
        slope = np.stack([np.bincount(which, back[:, k], len(buckets)) for k in range(WIDTH)], axis=1)
        seen[buckets] += (slope**2).mean(axis=1)
        vectors[buckets] -= (0.5 * slope / np.sqrt(seen[buckets])[:, None]).astype(np.float32)
        for own, total, change in ((softmax, seen_softmax, mean.T @ value), (bias, seen_bias, value.sum(axis=0))):
            total += change**2
            own -= (0.1 * change / np.sqrt(total)).astype(np.float32)

    for turn in range(ROUNDS):
        if turn:
            odds = span_odds()
            order = np.lexsort((-odds, owner))
            top = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
            clean = np.flatnonzero(label == 0)
            more = rng.choice(clean, min(len(clean), 4 * len(top)), replace=False)
            chosen = np.r_[top, more]
        else:
            chosen = np.arange(len(spans))
        weight = np.where(label[chosen] == 1, 1 / max(1, (label[chosen] == 1).sum()), 1 / max(1, (label[chosen] == 0).sum()))
        for _ in range(max(EPOCHS, STEPS * BATCH // len(chosen))):
            mixed = rng.permutation(len(chosen))
            for at in range(0, len(mixed), BATCH):
                batch = mixed[at : at + BATCH]
                step(chosen[batch], weight[batch])

    model = ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
    return _centred(model, texts, np.asarray(toxic))


def _centred(model: ToxicityModel, texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Move the bias so that a score of one half parts the training texts with the fewest errors."""
    score = np.clip([model.score(t) for t in texts], 1e-12, 1 - 1e-12)
    odds = np.log(score / (1 - score))
    order = np.argsort(odds)
    odds, toxic = odds[order], toxic[order]
    # Errors of each cut: toxic texts below it and clean ones above, each class as a share.
    errors = np.r_[0, np.cumsum(toxic == 1)] / (toxic == 1).sum() + np.r_[np.cumsum((toxic == 0)[::-1])[::-1], 0] / (toxic == 0).sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    edges = np.r_[odds[0] - 1, (odds[1:] + odds[:-1]) / 2, odds[-1] + 1]
    return ToxicityModel(model.grams, model.bias - float(edges[best[len(best) // 2]]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on about ``per_class`` toxic and as many other documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1). The sample is drawn from the labels, so the join
    ships a few thousand numbers and no text is shuffled.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = sample_per_label(known, "toxic", per_class, F.col("doc_id"))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["text"] or b"")))
    return fit_model([bytes(r["text"] or b"") for r in rows], np.array([r["toxic"] for r in rows], np.int64))


def with_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``: the toxicity of ``text``, from 0 to 1."""
    values = docs.sparkSession.sparkContext.broadcast((model.grams, model.bias))  # one number per bucket
    name = uuid.uuid4().hex

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = worker_cache("toxicity models")
        if cache.get("name") != name:
            cache.update(name=name, model=ToxicityModel(*values.value))
        own = cache["model"]
        for texts in batches:
            yield pa.array([own.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(into, score.asNondeterministic()(F.col("text").cast("binary")))
