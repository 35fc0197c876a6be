"""Scoring text quality by logistic regression over hashed word n-grams.

Words (runs of letters and digits, A-Z lower-cased) and single punctuation marks
are tokens; a token that repeats one just before it becomes a sign of its own.
Single tokens and pairs are hashed to ``BINS`` features whose values are the
square roots of their shares of the text.  Weights are learnt from labelled texts
by follow-the-regularised-leader updates, text by text, and a score is the
logistic function of a sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.words import _LOWERED_VALUES, LETTER_OR_DIGIT, NOT_SPACE, mix, running_hash, slices, span_hash, text_bytes

BINS = 1 << 18
#: Learning rate, smoothing of the rate, and the weights of both penalties.
RATE, SMOOTH, LASSO, RIDGE = 0.5, 1.0, 1e-4, 1e-6
PASSES = 3
_AGAIN = np.uint64(0x5851F42D4C957F2D)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, and where each text's begin; number 0 is in every text."""
    data, rows = text_bytes(texts)
    letter, mark = LETTER_OR_DIGIT[data], (NOT_SPACE & ~LETTER_OR_DIGIT)[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    edge = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    before[edge], after[edge - 1] = False, False
    starts, ends = np.flatnonzero(letter & ~before | mark), np.flatnonzero(letter & ~after | mark) + 1
    first = np.searchsorted(starts, rows)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    token = span_hash(running_hash(_LOWERED_VALUES[data]), starts, ends)
    name = token.copy()
    for back in (1, 2):
        name[back:][(token[back:] == token[:-back]) & (text[back:] == text[:-back])] = _AGAIN
    pair = mix(name[:-1] * np.uint64(3) + name[1:])[text[1:] == text[:-1]]
    of = np.concatenate([text, text[1:][text[1:] == text[:-1]]]).astype(np.uint64)
    feature = np.concatenate([name, pair]) % np.uint64(BINS - 1) + np.uint64(1)
    key, count = np.unique(of * np.uint64(BINS) + feature, return_counts=True)
    of, feature = (key // np.uint64(BINS)).astype(np.int64), (key % np.uint64(BINS)).astype(np.int64)
    total = np.bincount(of, count, minlength=len(texts))
    starts = np.searchsorted(of, np.arange(len(texts) + 1))
    at = starts[:-1]
    return np.insert(feature, at, 0), np.insert(np.sqrt(count / total[of]), at, 1.0), starts + np.arange(len(texts) + 1)


def learn(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights after ``PASSES`` passes of follow-the-regularised-leader updates."""
    pull, seen = np.zeros(BINS), np.zeros(BINS)
    parts = [features(texts[a:b]) for a, b in slices(texts)]
    examples = [(f[s:e], x[s:e]) for f, x, first in parts for s, e in zip(first[:-1], first[1:])]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > LASSO, (np.sign(z) * LASSO - z) / ((SMOOTH + np.sqrt(n)) / RATE + RIDGE), 0.0)

    for _ in range(PASSES):
        for (feature, value), label in zip(examples, labels.tolist()):
            z, n = pull[feature], seen[feature]
            w = weights(z, n)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            more = n + slope * slope
            pull[feature] = z + slope - (np.sqrt(more) - np.sqrt(n)) / RATE * w
            seen[feature] = more
    return weights(pull, seen).astype(np.float32)


def score(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    out = []
    for a, b in slices(texts):
        feature, value, first = features(texts[a:b])
        out.append(1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[feature] * value, first[:-1]), -30, 30))))
    return pa.array(np.concatenate(out) if out else np.zeros(0))


def train(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          examples: int = 12_000) -> np.ndarray:
    """Weights learnt from at most ``examples`` labelled documents, drawn by a hash of their ids.

    The bound keeps the one task that learns small.  Labels that are null or name
    no document are left out; several labels of one document are averaged.
    Without any label the weights find nothing wrong: every text scores near 1.
    """
    known = labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(doc_id).agg(
        (F.avg(label) >= 0.5).cast("double").alias("label"))
    drawn = known.orderBy(F.xxhash64(doc_id), doc_id).limit(examples)
    rows = documents.select(doc_id, F.col(text).alias("text")).join(F.broadcast(drawn), doc_id).select(
        F.xxhash64(doc_id, "text").alias("turn"), "text", "label")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("turn")
        return pa.table({"weights": [learn(table["text"].combine_chunks(), table["label"].to_numpy()).tobytes()]})

    found = rows.groupBy().applyInArrow(fit, "weights binary").first()
    if found:
        return np.frombuffer(bytes(found.weights), np.float32)
    weights = np.zeros(BINS, np.float32)
    weights[0] = 10
    return weights


def quality_score(documents: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """The probability, from 0 to 1, that a text is good; a null or empty text gets the score of no words."""
    sent = documents.sparkSession.sparkContext.broadcast(weights)
    return F.arrow_udf(lambda t: score(t, sent.value), "double").asNondeterministic()(F.col(text))


def without_low_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns; further options as for ``train``."""
    weights = train(documents, labels, **options)
    rows = documents.select(F.struct("*").alias("row"), F.col(options.get("text", "text")).alias("text"))
    return rows.select("row", quality_score(rows, weights).alias("score")).filter(F.col("score") >= threshold).select("row.*")
