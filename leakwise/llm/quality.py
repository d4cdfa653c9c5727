"""Text quality by ordinal regression on graded ratings.

A text is the mean of hashed character triples plus the share of words that
repeat the one before.  One weight vector serves all grades; ordered
thresholds part them, so the model gives the expected grade and the
probability of reaching a wanted one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.llm.wordhash import word_hashes

#: Most rated documents that the model is fitted on, drawn by hashed id.
FIT_ROWS = 8000
BUCKETS = 1024
#: Weight of an empty prior text, which steadies short ones.
PRIOR_CHARS = 50
STEPS = 400
PENALTY = 1e-3
_RATING = "struct<expected_grade:double,tail_probability:double>"


@dataclass(frozen=True)
class OrdinalModel:
    """Grades from low to high, the thresholds between them, the weights."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: np.ndarray
    offset: float

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade but the lowest, or better; one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def text_buckets(text: bytes) -> np.ndarray:
    """Hashed bucket of every three consecutive bytes."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    code = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(22)


def _repeats(words: np.ndarray) -> float:
    return float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0


def _features(texts: pa.Array) -> pa.Array:
    rows = []
    for text, words in zip(texts.to_pylist(), word_hashes(texts)):
        row = np.zeros(BUCKETS + 1, np.float32)
        if text and len(text) > 2:
            row[:BUCKETS] = np.bincount(text_buckets(text), minlength=BUCKETS) / (len(text) + PRIOR_CHARS)
        row[BUCKETS] = _repeats(words)
        rows.append(row.tobytes())
    return pa.array(rows, pa.binary())


def fit_ordinal(x: np.ndarray, y: np.ndarray, steps: int = STEPS) -> OrdinalModel:
    """Maximum-likelihood proportional-odds model of grades ``y`` on rows ``x``."""
    grades, level = np.unique(y, return_inverse=True)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = ((x - mean) / scale).astype(np.float32)
    n, k = len(y), len(grades)
    share = np.clip(np.cumsum(np.bincount(level, minlength=k))[:-1] / n, 1e-3, 1 - 1e-3)
    theta, w = np.log(share / (1 - share)), np.zeros(z.shape[1])
    moment = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(theta), np.zeros_like(theta)]
    edge = np.arange(k - 1)[None, :]
    for step in range(1, steps + 1):
        s = (z @ w.astype(np.float32)).astype(float)
        below = 1 / (1 + np.exp(np.clip(s[:, None] - theta[None, :], -50, 50)))
        padded = np.hstack([np.zeros((n, 1)), below, np.ones((n, 1))])
        low, high = padded[np.arange(n), level], padded[np.arange(n), level + 1]
        mass = np.maximum(high - low, 1e-12)
        slope = (below * (1 - below)) / mass[:, None]
        grad_w = PENALTY * w - (high + low - 1).astype(np.float32) @ z / n
        grad_t = -((slope * (edge == level[:, None])) - (slope * (edge == level[:, None] - 1))).mean(axis=0)
        for i, (value, grad) in enumerate(((w, grad_w), (theta, grad_t))):
            first, second = moment[2 * i], moment[2 * i + 1]
            first += 0.1 * (grad - first)
            second += 0.01 * (grad**2 - second)
            value -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        theta.sort()
    weights = w / scale
    return OrdinalModel(tuple(float(g) for g in grades), theta, weights, float(-(mean @ weights)))


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    grade: str = "quality",
    rows: int = FIT_ROWS,
) -> OrdinalModel:
    """Fit the model on at most about ``rows`` rated documents.

    Ratings without a grade or a document are left out.  Without any rating
    there is nothing to learn; the model then has no grades and rates nothing.
    """
    rated = ratings.filter(F.col(grade).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(grade).cast("double").alias("grade")
    )
    part = min(1.0, rows / max(1, rated.count()))
    sample = rated.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part * 1_000_000)
    found = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("body"))
        .join(F.broadcast(sample), "id")
        .select("grade", F.arrow_udf(_features, "binary")("body").alias("x"))
        .toArrow()
    )
    if not len(found):
        return OrdinalModel((), np.zeros(0), np.zeros(BUCKETS + 1), 0.0)
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32).reshape(-1, BUCKETS + 1)
    return fit_ordinal(x, np.asarray(found["grade"]))


def rate(model: OrdinalModel, text: str = "text", wanted: float | None = None) -> Column:
    """Struct of ``expected_grade`` and ``tail_probability`` of a text column.

    The tail is the probability of grade ``wanted`` (by default the highest)
    or better.  A null or empty text has the lowest grade for certain.  Both
    are null if the model has no grades.
    """
    if not model.grades:
        return F.lit(None).cast(_RATING)
    grades = np.array(model.grades)
    column = int(np.searchsorted(grades, grades[-1] if wanted is None else wanted)) - 1

    def score(texts: pa.Array) -> pa.Array:
        scores = np.full(len(texts), -np.inf)
        for i, (body, words) in enumerate(zip(texts.to_pylist(), word_hashes(texts))):
            if body:
                total = model.weights[text_buckets(body)].sum() if len(body) > 2 else 0.0
                scores[i] = (
                    total / (len(body) + PRIOR_CHARS) + model.weights[BUCKETS] * _repeats(words) + model.offset
                )
        reach = model.at_least(scores)
        reach[np.isneginf(scores)] = 0
        tail = reach[:, column] if column >= 0 else np.ones(len(scores))
        return pa.StructArray.from_arrays(
            [pa.array(grades[0] + reach @ np.diff(grades)), pa.array(tail)], ["expected_grade", "tail_probability"]
        )

    return F.arrow_udf(score, _RATING)(F.col(text).cast("binary"))
