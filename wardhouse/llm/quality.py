"""A quality classifier using regularised quadratic discriminant analysis of text statistics.

Each class is a Gaussian over the features in :mod:`wardhouse.llm.text_statistics`. Its covariance
is shrunk towards the pooled covariance, then towards the overall feature variances, so that a small
class or a constant feature cannot make it singular (Friedman, "Regularized Discriminant Analysis",
1989). Fitting reads every labelled document but collects only per-class sums to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.frames import apply_text_udf, working_space
from wardhouse.llm.text_statistics import STATISTICS, text_statistics
from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import materialize

POOLING = 0.5
SHRINKAGE = 0.1

# Below 0.5, because dropping a good document costs more than keeping a poor one.
THRESHOLD = 0.3

# Features are prefixed with a constant 1, so the moment matrix also holds the count and the sums.
_MOMENT_MATRIX_DIM = len(STATISTICS) + 1
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior, with a precomputed Cholesky factorisation."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,nj->ni", self.inverse_cholesky, features - self.mean)
        return self.log_scale - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one density each for poor (label 0) and good (label 1) documents."""

    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            return cls(*(ClassDensity.of(prior, *standard_normal) for prior in priors))
        means = sums / counts[:, None]
        scatters = products - sums[:, :, None] * means[:, None, :]
        pooled_cov = scatters.sum(axis=0) / counts.sum()
        between_class_var = (
            counts.prod() / counts.sum() ** 2 * np.square(means[1] - means[0])
        )
        shrinkage_target = np.diag(
            pooled_cov.diagonal() + between_class_var + _MIN_VARIANCE
        )
        blended_covs = (1 - pooling) * scatters / counts[
            :, None, None
        ] + pooling * pooled_cov
        covariances = (1 - shrinkage) * blended_covs + shrinkage * shrinkage_target
        return cls(*map(ClassDensity.of, priors, means, covariances))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, based only on the full text. Null counts as empty."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(text_statistics(texts))),
            "double",
            text,
        )

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self.score() >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage``
    is the weight of the overall variances.

    Null ids, other label values and all other columns are ignored. Labels are deduplicated but
    documents are not, and a document with both labels counts towards both classes. If either class
    is empty, every text scores the Laplace-smoothed prior of label 1, which is 0.5 if both are.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling lies from 0 to 1, and shrinkage above 0 and up to 1")
    labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    features = docs.select(
        "doc_id",
        apply_text_udf(_extract_feature_lists, "array<double>").alias("statistics"),
    )
    moments = np.zeros((2, _MOMENT_MATRIX_DIM, _MOMENT_MATRIX_DIM))
    with working_space(docs.sparkSession):
        # Materialize so that a single task doesn't run two Python steps, each with its own worker.
        examples = materialize(lookup(features, labels, "doc_id"))
        partial_sums = examples.mapInArrow(
            _accumulate_moments, "place long, total double"
        )
        for index, total in partial_sums.groupBy("place").sum("total").collect():
            moments.flat[index] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    rows = pa.FixedSizeListArray.from_arrays(
        text_statistics(texts).ravel(), len(STATISTICS)
    )
    return rows.cast(pa.list_(pa.float64()))


def _accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, _MOMENT_MATRIX_DIM, _MOMENT_MATRIX_DIM))
    for batch in batches:
        features = np.ones((len(batch), _MOMENT_MATRIX_DIM))
        features[:, 1:] = (
            batch["statistics"].flatten().to_numpy().reshape(-1, _MOMENT_MATRIX_DIM - 1)
        )
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += np.einsum("ni,nj->ij", class_features, class_features)
    yield pa.record_batch({"place": np.arange(moments.size), "total": moments.ravel()})
