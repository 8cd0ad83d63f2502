"""Quality score by regularised quadratic discriminant analysis.

A document is described by a few statistics of its text, transformed to be
less skewed. Each class of labelled documents gets a mean and a covariance,
the latter drawn towards its diagonal. The score compares how well the two
classes explain a document: the difference of log densities, each from a
Mahalanobis distance by the class's Cholesky factor, and of the class shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.work import free_name, stored

SHRINKAGE = 0.1  # weight of the diagonal in a class covariance
LEAST_VARIANCE = 1e-4
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SPACES = b" \t\n\r\x0b\x0c"
SENTENCE = b".,;:'\"-?()"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in SENTENCE)
STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "sentence_marks", "distinct_words",
              "repeated_words")
STEADY = 40  # characters added to a text's length, so that a few words give no extreme shares


def statistics(text: str | None) -> list[float]:
    """The transformed ``STATISTICS`` of a whole text; an empty text has no words, shares of 0 and nothing repeated."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(1, len(words)), len(raw)

    def share(kind: bytes) -> float:
        return ((size - len(raw.translate(None, kind))) / (size + STEADY)) ** 0.5

    return [np.log1p(len(words)), np.log1p(size / n), share(UPPER), share(DIGITS), share(SYMBOLS),
            share(SENTENCE), len(set(words)) / n if words else 1.0,
            (sum(map(bytes.__eq__, words, words[1:])) / n) ** 0.5]


class Discriminant:
    """The fitted classes; cached factors make scoring one small product."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE):
        self.shares = (counts + 1) / (counts.sum() + 2)
        self.means, self.inverse, self.log_size = [], [], []
        for n, total, outer in zip(counts, sums, products, strict=True):
            mean = total / max(1, n)
            cov = outer / max(1, n) - np.outer(mean, mean)
            diagonal = np.diag(np.maximum(np.diag(cov), LEAST_VARIANCE))
            factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * diagonal + LEAST_VARIANCE * np.eye(len(mean)))
            self.means.append(mean)
            self.inverse.append(np.linalg.inv(factor))
            self.log_size.append(np.log(np.diag(factor)).sum())
        self.known = counts > 1

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row; the class share if a class has no examples."""
        odds = np.log(self.shares[1]) - np.log(self.shares[0])
        if self.known.all():
            far = [((rows - m) @ f.T) for m, f in zip(self.means, self.inverse, strict=True)]
            density = [-0.5 * (x * x).sum(axis=1) - s for x, s in zip(far, self.log_size, strict=True)]
            odds = odds + density[1] - density[0]
        return 1 / (1 + np.exp(-np.clip(np.broadcast_to(odds, len(rows)), -500, 500)))


def fit(rows: DataFrame) -> Discriminant:
    """Fit to all ``rows`` with ``label`` (0 or 1) and ``stats``. Only sums per class reach the driver."""
    k = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    totals = rows.where("label in (0, 1)").groupBy("label").agg(
        F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    counts, sums, products = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for label, n, *rest in totals:
        counts[label], sums[label] = n, rest[:k]
        for (i, j), value in zip(pairs, rest[k:], strict=True):
            products[label, i, j] = products[label, j, i] = value
    return Discriminant(counts, sums, products)


def score_quality(docs: DataFrame, labels: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``kept`` columns and ``score`` (0 to 1, higher: better) of every document.

    ``labels`` has ``doc_id`` and ``quality``; all its rows with 0 or 1 train
    the model. Null texts count as empty. Every row stays, repeated ones too.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                             [*batch.schema.names[:-1], stats])

    stats = free_name(docs, "stats")
    slim = docs.select("doc_id", *kept, F.col("text").alias(stats))
    schema = slim.withColumn(stats, F.array(F.lit(0.0))).schema
    rows = stored(slim.mapInArrow(described, schema), "text-statistics")
    model = fit(rows.select("doc_id", F.col(stats).alias("stats")).join(
        labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column.flatten().to_numpy().reshape(-1, len(STATISTICS))))

    return rows.withColumn("score", scored(stats)).select("doc_id", *kept, "score")
