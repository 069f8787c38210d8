"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, JASA 1989).

Each class (good or bad) is modelled as a multivariate Gaussian over the text statistics. Spark aggregates the
moments of all labelled rows, so only fixed-size sums are collected to the driver. Each covariance matrix is
regularised and factorised once, and scoring runs as a column expression.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.llm.corpus import with_prediction
from exposurelink.llm.text_statistics import STATISTICS

# Variance floor for every feature, including those that were constant in the training data.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian, stored as its mean and the lower Cholesky factor of its covariance."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, column: str) -> Column:
        """Return an array column's log density up to a constant, from the Mahalanobis distance and determinant."""
        whitening = np.linalg.inv(self.cholesky)
        squared_terms = []
        for axis, (row, centre) in enumerate(
            zip(whitening.tolist(), (whitening @ self.mean).tolist())
        ):
            terms = [
                f"{weight!r}D * {column}[{i}]"
                for i, weight in enumerate(row[: axis + 1])
            ]
            squared_terms.append(f"power({' + '.join(terms)} + {-centre!r}D, 2)")
        return -F.expr(" + ".join(squared_terms)) / 2 - float(
            np.log(np.diag(self.cholesky)).sum()
        )


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of a good document, plus the (bad, good) Gaussians if training saw both classes."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is good given its ``statistics``, and ``predicted``.

        The score depends only on the text. Null and empty texts are also scored, and exactly 0.5 predicts 1.
        Returns one row per input row and overwrites existing columns with the output names.
        """
        log_odds = F.lit(self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density("statistics") - bad.log_density("statistics")
        return with_prediction(features_df, 1 / (1 + F.exp(-log_odds)))


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on the ``statistics`` of all rows whose ``doc_id`` has a ``label`` (1 for good).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the pooled diagonal by
    ``shrinkage``. Rows are not deduplicated. If either class is missing, every document's score is the smoothed
    fraction of good labels. With no labels at all, that is 0.5, which rejects nothing.
    """
    n_features = len(STATISTICS)
    upper_indices = np.triu_indices(n_features)
    sums_sql = ", ".join(f"sum(statistics[{i}])" for i in range(n_features))
    products_sql = ", ".join(
        f"sum(statistics[{i}] * statistics[{j}])" for i, j in zip(*upper_indices)
    )
    moments = (
        features_df.select("doc_id", "statistics")
        .join(labels, "doc_id")
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"array({sums_sql}) AS sums"),
            F.expr(f"array({products_sql}) AS products"),
        )
        .collect()
    )
    counts = {row.label: row.n for row in moments}
    prior_log_odds = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    if len(moments) < 2:
        return QualityModel(prior_log_odds, None)

    means, covariances = {}, {}
    for row in moments:
        second_moment = np.empty((n_features, n_features))
        second_moment[upper_indices] = second_moment[upper_indices[::-1]] = (
            np.array(row.products) / row.n
        )
        means[row.label] = np.array(row.sums) / row.n
        covariances[row.label] = second_moment - np.outer(
            means[row.label], means[row.label]
        )
    pooled_cov = sum(counts[label] * covariances[label] for label in counts) / sum(
        counts.values()
    )

    def build_regularised_gaussian(label: int) -> Gaussian:
        blended_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(pooled_cov) + _MIN_VARIANCE
        )
        return Gaussian(means[label], np.linalg.cholesky(covariance))

    return QualityModel(
        prior_log_odds, (build_regularised_gaussian(0), build_regularised_gaussian(1))
    )
