"""Language identification with a string kernel.

Two stretches of text are alike if they hold the same character n-grams, of
lengths one to three together (a blended spectrum); how often an n-gram
occurs doesn't count. The kernel value is the number of shared n-grams over
the geometric mean of both numbers of n-grams.

The model is kernel ridge regression of each language against the rest, on
the features that a Nyström approximation with landmark stretches gives. A
text is cut into stretches of about a thousand bytes; all of them are scored,
many at once, by two matrix products, and their scores are averaged by length.

Defined results for odd rows: a null text or one without a letter is ``und``
with score 0. Ties go to the language that sorts first. Equal texts get equal
results. Without any labelled text every document is ``und``. An input column
named like the result column is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.sampling import sample_per_label

UNDETERMINED = "und"
STRETCH = 1024
LANDMARKS = 40
PER_LANGUAGE = 400
RIDGE = 0.01

# Letters, and numbers such as ½ and Ⅷ that aren't digits.
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")

# 64 kinds of bytes: letters without case, everything else in ASCII as one, bytes of other characters by five bits.
_KINDS = np.array([b - 64 & 31 if bytes([b]).isalpha() else 0 if b < 128 else 32 + (b & 31) for b in range(256)], np.int32)
_GRAMS = 64 + 64**2 + 64**3

RESULT = "struct<lang:string, score:double>"


def text_has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTER_OR_NUMBER.finditer(text or ""))


def stretches(size: int) -> int:
    """Number of equal stretches that a text of ``size`` bytes is cut into."""
    return max(1, round(size / STRETCH))


def presence(texts: list[bytes], columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each stretch of the texts has, and the bytes of each stretch.

    ``columns`` gives an n-gram's column; n-grams that don't count share column ``width``.
    """
    counts = [stretches(len(t)) for t in texts]
    found = np.zeros((sum(counts), width + 1), np.float32)
    sizes = np.empty(len(found))
    row = 0
    for text, n in zip(texts, counts):
        kinds = _KINDS[np.frombuffer(text, np.uint8)]
        two = kinds[:-1] * 64 + kinds[1:]
        three = two[:-1] * 64 + kinds[2:]
        cuts = np.linspace(0, len(kinds), n + 1).astype(int).tolist()
        for a, b in zip(cuts, cuts[1:]):
            line = found[row]
            line[columns[kinds[a:b]]] = 1
            line[columns[64 + two[a:b]]] = 1
            line[columns[64 + 64**2 + three[a:b]]] = 1
            sizes[row] = b - a
            row += 1
    return found[:, :width], sizes


class LanguageModel:
    """Landmarks and coefficients; ``fit`` learns them, ``predict`` scores texts."""

    def __init__(self, columns: np.ndarray, landmarks: np.ndarray, weights: np.ndarray, languages: list[str]):
        self.columns, self.landmarks, self.weights, self.languages = columns, landmarks, weights, languages

    @staticmethod
    def _normed(found: np.ndarray) -> np.ndarray:
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE):
        """Learn from labelled texts. ``landmarks``: stretches per language that others are compared with."""
        languages = sorted(set(labels))
        # N-grams of at least three texts count.
        seen = np.zeros(_GRAMS, np.int32)
        for text in texts:
            kinds = _KINDS[np.frombuffer(text, np.uint8)]
            two = kinds[:-1] * 64 + kinds[1:]
            seen[np.unique(np.concatenate([kinds, 64 + two, 64 + 64**2 + two[:-1] * 64 + kinds[2:]]))] += 1
        known = np.flatnonzero(seen >= min(3, len(texts)))
        columns = np.full(_GRAMS, len(known), np.int32)
        columns[known] = np.arange(len(known))

        # One stretch of each text, from its middle, so that long texts don't outweigh the others.
        middle = [t[max(0, len(t) - STRETCH) // 2 :][:STRETCH] for t in texts]
        found = cls._normed(presence(middle, columns, len(known))[0])
        truth = np.array([languages.index(x) for x in labels])
        chosen = np.concatenate([np.flatnonzero(truth == k)[:landmarks] for k in range(len(languages))])
        marks = np.unique(found[chosen], axis=0)
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        good = values > 1e-6 * values[-1]
        nystroem = vectors[:, good] / np.sqrt(values[good])
        features = np.c_[(found @ marks.T) @ nystroem, np.ones(len(found))]
        # Languages weigh the same, however many texts each has.
        weight = (1 / np.bincount(truth, minlength=len(languages)))[truth][:, None] * len(texts) / len(languages)
        target = np.where(truth[:, None] == np.arange(len(languages)), 1.0, -1.0)
        gram = features.T @ (weight * features) + ridge * len(texts) * np.diag(np.r_[np.ones(features.shape[1] - 1), 0])
        solved = np.linalg.lstsq(gram, features.T @ (weight * target), rcond=None)[0]
        weights = np.r_[nystroem @ solved[:-1], solved[-1:]].astype(np.float32)
        return cls(columns, marks, weights, languages)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Mean regression value of each text's stretches for each language."""
        out = np.zeros((len(texts), len(self.languages)))
        at = 0
        while at < len(texts):
            # As many texts as make a matrix of bounded size.
            end, rows = at, 0
            while end < len(texts) and (end == at or rows + stretches(len(texts[end])) <= 2048):
                rows += stretches(len(texts[end]))
                end += 1
            found, sizes = presence(texts[at:end], self.columns, self.landmarks.shape[1])
            value = (self._normed(found) @ self.landmarks.T) @ self.weights[:-1] + self.weights[-1]
            counts = [stretches(len(t)) for t in texts[at:end]]
            starts = np.r_[0, np.cumsum(counts)[:-1]]
            sizes = np.maximum(sizes, 1)
            out[at:end] = np.add.reduceat(value * sizes[:, None], starts) / np.add.reduceat(sizes, starts)[:, None]
            at = end
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text; the score is a softmax of the regression values."""
        known = [k for k, t in enumerate(texts) if self.languages and text_has_letter(t)]
        out = [(UNDETERMINED, 0.0)] * len(texts)
        if known:
            value = np.exp(4 * self.scores([texts[k].encode("utf-8", "replace") for k in known]))
            value /= value.sum(axis=1, keepdims=True)
            for k, best, row in zip(known, value.argmax(axis=1), value):
                out[k] = (self.languages[best], float(row[best]))
        return out


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language in ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    usable = labelled.where("text is not null and length(text) > 0")
    rows = sample_per_label(usable, "lang", per_language, F.col("doc_id")).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    if not rows:
        return LanguageModel(np.zeros(_GRAMS, np.int32), np.zeros((0, 0), np.float32), np.zeros((1, 0), np.float32), [])
    return LanguageModel.fit([r["text"].encode("utf-8", "replace") for r in rows], [r["lang"] for r in rows])


def has_letter(column: str) -> Column:
    """Whether a text has a letter, as ``LanguageModel.predict`` asks for; false for null."""

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(text_has_letter, texts.to_pylist())), pa.bool_())

    return found(column)


def with_language(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """``docs`` with a column ``into``: the predicted ``lang`` of ``text`` and its ``score`` from 0 to 1."""
    parts = (model.columns, model.landmarks, model.weights, model.languages)
    shared = docs.sparkSession.sparkContext.broadcast(parts)  # landmarks and known n-grams: a few MB

    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = LanguageModel(*shared.value)
        for texts in batches:
            found = own.predict(texts.to_pylist())
            lang, score = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return docs.withColumn(into, predict.asNondeterministic()("text"))
