"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics of its words, letters and lines,
transformed so that they spread evenly. Each class of labelled texts gets a
mean and a covariance of its own. Covariances are drawn towards the pooled one
and towards its diagonal, which keeps them invertible when a class is small or
a statistic never varies in it. The log-density difference of the two classes,
from Mahalanobis distances, is the evidence for good quality; its scale is
fitted to the labels too, as densities are too sure of themselves.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.batches import map_texts
from rentlens.session import written

#: Weight of the pooled covariance in that of a class, and of the diagonal in the pooled one.
TO_POOLED = 0.2
TO_DIAGONAL = 0.1
#: Labelled texts that each class is assumed to have besides those seen, spread like all texts.
PRIOR_TEXTS = 2.0
#: Steps of the fit of the scores' scale; it settles after about ten.
STEPS = 50
#: Evidence beyond this counts as this.
FARTHEST = 32.0
#: Score from which on a text is taken as good.
GOOD = 0.7

STATISTICS = ("length", "word_length", "upper_words", "symbols", "digits", "distinct_words",
              "top_word", "echoes", "repeated_lines", "short_words", "odd_ends")
_FOUND = pa.schema([("statistics", pa.list_(pa.float64()))])
#: White space and the usual punctuation, left out of what is counted as letters and symbols.
_PLAIN = str.maketrans("", "", " \t\n\x0b\x0c\r.,;:'\"()-?!")


def _spread(part: float, whole: float) -> float:
    """The angle of a share; its variance hardly depends on the share itself."""
    return math.asin(math.sqrt((part + 0.25) / (whole + 0.5)))


def describe(text: str) -> list[float]:
    """The transformed ``STATISTICS`` of a text."""
    words = text.split()
    n = len(words)
    counts = Counter(words)
    marks = text.translate(_PLAIN)
    symbols = sum(marks.count(x) for x in set(marks) if not x.isalnum())
    digits = sum(map(marks.count, "0123456789"))
    lines = [line for line in text.split("\n") if line.strip()]
    echoes = sum(map(str.__eq__, words, words[1:]))
    odd_ends = sum(not word[-1].isalnum() and word[-1] not in ".," for word in words)
    return [math.log(n + 1), math.log(len(marks) / max(n, 1) + 1),
            _spread(sum(len(word) > 1 and word.isupper() for word in words), n),
            _spread(symbols, len(marks)), _spread(digits, len(marks)),
            math.log(len(counts) + 1) / math.log(n + 2), _spread(max(counts.values(), default=0), n),
            _spread(echoes, n), _spread(len(lines) - len(set(lines)), len(lines)),
            _spread(sum(len(word) < 4 for word in words), n), _spread(odd_ends, n)]


def describe_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every row; a null text counts as empty."""
    return map_texts(docs, _FOUND, lambda texts: [list(map(describe, texts))])


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log determinants of class 0 and 1, and the scale."""

    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, statistics: np.ndarray) -> np.ndarray:
        """Log density in class 1 less that in class 0, a statistic."""
        away = np.einsum("kij,knj->kni", self.factors, statistics - self.means[:, None])
        density = -0.5 * ((away ** 2).sum(axis=2) + self.log_determinants[:, None])
        return (density[1] - density[0]) / statistics.shape[1]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        return 0.5 * (1.0 + np.tanh(0.5 * (self.slope * self.evidence(statistics) + self.offset)))


def _moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sums and sums of products for each label, in one aggregation."""
    d = len(STATISTICS)
    x = [F.get("statistics", F.lit(i)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    rows = labelled.groupBy("quality").agg(
        F.count("*"), *map(F.sum, x), *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    found = {0: (0.0, np.zeros(d), np.zeros((d, d))), 1: (0.0, np.zeros(d), np.zeros((d, d)))}
    for label, n, *sums in rows:
        products = np.zeros((d, d))
        for (i, j), value in zip(pairs, sums[d:], strict=True):
            products[i, j] = products[j, i] = value
        found[label] = float(n), np.array(sums[:d]), products
    return found


def fit_densities(moments: dict[int, tuple[float, np.ndarray, np.ndarray]]) -> QualityModel:
    """The two class densities, with shrunken covariances."""
    n, sums, products = (sum(x) for x in zip(*moments.values(), strict=True))
    centre = sums / max(n, 1.0)
    overall = products / max(n, 1.0) - np.outer(centre, centre)
    overall += np.diag(1e-4 + 1e-3 * np.diag(overall))
    means, scatters, sizes = [], [], []
    for label in (0, 1):
        size, total, squares = moments[label]
        mean = (total + PRIOR_TEXTS * centre) / (size + PRIOR_TEXTS)
        away = squares - np.outer(total, mean) - np.outer(mean, total) + size * np.outer(mean, mean)
        means.append(mean)
        scatters.append(away + PRIOR_TEXTS * overall)
        sizes.append(size + PRIOR_TEXTS)
    pooled = sum(scatters) / sum(sizes)
    pooled = (1 - TO_DIAGONAL) * pooled + TO_DIAGONAL * np.diag(np.diag(pooled))
    lower = [np.linalg.cholesky((1 - TO_POOLED) * scatter / size + TO_POOLED * pooled)
             for scatter, size in zip(scatters, sizes, strict=True)]
    return QualityModel(np.array(means), np.array([np.linalg.inv(x) for x in lower]),
                        np.array([2 * np.log(np.diag(x)).sum() for x in lower]))


def _apply(formula: Callable[[np.ndarray], np.ndarray], statistics: str) -> Column:
    @F.pandas_udf("double")
    def applied(values: pd.Series) -> pd.Series:
        return pd.Series(formula(np.array(values.tolist(), float).reshape(len(values), -1)))

    return applied(statistics)


def fit_scale(labelled: DataFrame) -> tuple[float, float]:
    """Slope and offset of a logistic regression of ``quality`` on ``evidence``.

    The rows are counted by rounded evidence, so that all steps of the fit work
    on the same few counts. Two made-up rows, not quite sure of their labels,
    keep the slope finite when the classes are far apart.
    """
    place = F.round(F.greatest(F.least("evidence", F.lit(FARTHEST)), F.lit(-FARTHEST)) * 64)
    counts = labelled.groupBy(place.alias("place")).agg(F.count("*"), F.sum("quality")).collect()
    x, n, good = np.array([(-64.0, 1.0, 0.1), (64.0, 1.0, 0.9), *counts], float).T
    x, fit = np.stack([x / 64, np.ones(len(x))]), np.array([1.0, 0.0])
    for _ in range(STEPS):
        p = 0.5 * (1.0 + np.tanh(0.5 * (fit @ x)))
        step = np.linalg.solve((x * (n * p * (1 - p) + 1e-9)) @ x.T, x @ (good - n * p))
        fit = fit + np.clip(step, -1.0, 1.0)
    return float(fit[0]), float(fit[1])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; other rows of it don't
    count, a repeated one counts again. A quarter of the ids, chosen by a
    checksum, is held out: its labels are never learnt. ``score`` is the
    probability that the text is good, from its whole text only, and
    ``predicted`` is 1 from ``GOOD`` on. A null text counts as empty. Without
    any labels all scores are 0.5. Repeated rows and null ids are kept.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    texts = written(describe_texts(docs).withColumn(
        "held_out", F.coalesce(checksum % 4 == 2, F.lit(False))))
    labelled = (texts.where("NOT held_out").select("doc_id", "statistics")
                .join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id"))
    model = fit_densities(_moments(labelled))
    model.slope, model.offset = fit_scale(labelled.select(
        "quality", _apply(model.evidence, "statistics").alias("evidence")))
    scored = texts.select("doc_id", "held_out", _apply(model.score, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
