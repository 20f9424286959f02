"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed text statistics.  Each class is a normal
distribution whose covariance is shrunk towards the pooled diagonal, and a score is the
difference of the log densities, from Mahalanobis distances through Cholesky factors that
are computed once when the model is fitted.  Class sums and products are Spark aggregates
over every labelled row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderstar.llm.text_statistics import counts

SHRINKAGE = 0.05
ACCEPT_FROM = 0.3


def features(count: Column) -> list[Column]:
    """Transformed statistics: log sizes and log shares, smoothed so that none is infinite."""
    c = count.getField
    share = lambda part, whole: F.log((part + 0.5) / (whole + 1.0))
    words = c("n_words")
    return [
        F.log1p(words.cast("double")),
        F.log((c("word_chars") + 1.0) / (words + 1.0)),
        share(c("n_symbols"), c("word_chars")),
        share(c("n_marks"), c("word_chars")),
        share(c("n_capitals"), c("n_letters")),
        share(c("n_repeat_words"), words),
        share(c("n_dup_lines"), c("n_lines")),
        F.log((c("n_distinct_words") + 1.0) / (words + 1.0)),
    ]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    whiteners: np.ndarray
    log_weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        log_density = [w - 0.5 * np.square((x - m) @ f.T).sum(1) for m, f, w in zip(self.means, self.whiteners, self.log_weights)]
        return 1.0 / (1.0 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))

    def score(self, values: list[Column]) -> Column:
        """The score as a column expression over feature columns."""

        @F.arrow_udf(DoubleType())
        def scored(rows: pa.Array) -> pa.Array:
            flat = rows.flatten().to_numpy(zero_copy_only=False)
            return pa.array(self.scores(flat.reshape(len(rows), -1)))

        return scored(F.array(*values))


def fit(examples: DataFrame, values: list[str], label: str, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit on feature columns ``values`` and ``label`` (0 or 1; rows with another label or a
    null are left out).  A class without examples takes the other's shape with half an
    example's weight; without any example every score is 0.5."""
    d = len(values)
    upper = [(i, j) for i in range(d) for j in range(i, d)]
    known = examples.where(F.col(label).isin(0, 1))
    for v in values:
        known = known.where(F.col(v).isNotNull())
    sums = {
        int(r[0]): np.array(r[1:], float)
        for r in known.groupBy(label).agg(
            F.count(F.lit(1)), *[F.sum(v) for v in values], *[F.sum(F.col(values[i]) * F.col(values[j])) for i, j in upper]
        ).collect()
    }
    if not sums:
        return QuadraticDiscriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))

    def moments(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean, cov = total[1 : d + 1] / total[0], np.zeros((d, d))
        for (i, j), s in zip(upper, total[d + 1 :]):
            cov[i, j] = cov[j, i] = s / total[0] - mean[i] * mean[j]
        return mean, cov

    pooled = np.diag(np.maximum(np.diag(moments(sum(sums.values()))[1]), 1e-6))
    means, whiteners, weights = [], [], []
    for c in (0, 1):
        total = sums.get(c, sums.get(1 - c))
        mean, cov = moments(total)
        share = max(shrinkage, d / (d + total[0]))  # few examples: mostly the pooled diagonal
        factor = np.linalg.cholesky((1 - share) * cov + share * pooled)
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        weights.append(np.log(total[0] if c in sums else 0.5) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(np.array(means), np.array(whiteners), np.array(weights))


def measured(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, list[str]]:
    """(doc_id and one feature column per statistic, names of the feature columns)."""
    made = documents.select(F.col(doc_id).alias("doc_id"), counts(F.col(text).cast("binary")).alias("count"))
    values = features(F.col("count"))
    names = [f"feature_{i}" for i in range(len(values))]
    return made.select("doc_id", *[v.alias(n) for v, n in zip(values, names)]), names


def fit_on_labels(measures: DataFrame, names: list[str], labels: DataFrame, label: str = "quality") -> QuadraticDiscriminant:
    """Fit on the measured documents that ``labels`` (doc_id and ``label``) covers."""
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    return fit(measures.join(known, F.col("doc_id") == F.col("labelled_id")), names, "label")
