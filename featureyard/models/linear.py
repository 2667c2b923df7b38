"""Linear models stored as coefficients, so that scoring is a native column expression."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.models.dense import DenseRows, DenseBlock

# Minimal L2 regularization that keeps the system solvable when features are constant or collinear.
RIDGE = 1e-6


class LinearModel(NamedTuple):
    """An intercept and one weight per feature column. Null features are treated as 0."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame | DenseRows,
        feature_cols: Sequence[str],
        label_col: str,
        ridge: float = RIDGE,
    ) -> LinearModel:
        """Fit by least squares in one pass. Weights are rounded so that they do not depend on task completion order."""
        dense_rows = (
            rows
            if isinstance(rows, DenseRows)
            else DenseRows.of(rows, feature_cols, label_col)
        )
        intercept, weights = fit_least_squares(dense_rows, ridge)
        return cls(
            round(intercept, 7),
            dict(zip(feature_cols, weights.round(7).tolist(), strict=True)),
        )

    def prediction(self) -> Column:
        terms = [
            f"{float(weight)!r}D * coalesce(`{name}`, 0D)"
            for name, weight in self.weights.items()
        ]
        return F.expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.prediction())


class _Moments(NamedTuple):
    """Row count, means and sums of centred cross-products for the features and the label (last entry)."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, block: DenseBlock) -> _Moments:
        values = np.vstack([block.inputs, block.labels])
        # Shift by the first value so that constant features have exactly zero variance, with no rounding error.
        shift = values[:, 0].copy()
        values -= shift[:, None]
        means = values.mean(axis=1)
        values -= means[:, None]
        return cls(len(block.labels), shift + means, values @ values.T)

    def merged(self, other: _Moments) -> _Moments:
        row_count = self.rows + other.rows
        delta = other.means - self.means
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.rows * other.rows / row_count)
        )
        return _Moments(
            row_count, self.means + delta * (other.rows / row_count), products
        )


def fit_least_squares(rows: DenseRows, ridge: float) -> tuple[float, np.ndarray]:
    """Fit a ridge regression and return its intercept and weights.

    Requires at least one row. ``ridge`` is equivalent to ``regParam`` in MLlib's ``LinearRegression``.
    """
    count, means, products = rows.seen().map(_Moments.of).treeReduce(_Moments.merged)
    if not np.isfinite(products).all():
        raise ValueError("A linear fit needs finite inputs and labels")
    stddevs = np.sqrt(products.diagonal() / count)
    weights = np.zeros(len(means) - 1)
    nonconstant = np.flatnonzero(stddevs[:-1])
    if stddevs[-1] and len(nonconstant):
        scales = stddevs[nonconstant]
        correlations = (
            products[np.ix_(nonconstant, nonconstant)]
            / count
            / np.outer(scales, scales)
        )
        penalty = ridge / stddevs[-1] * np.eye(len(nonconstant))
        weights[nonconstant] = (
            np.linalg.lstsq(
                correlations + penalty, products[nonconstant, -1] / count / scales
            )[0]
            / scales
        )
    return float(means[-1] - weights @ means[:-1]), weights


def fit_line(rows: DenseRows) -> LinearRegressionModel:
    """Run ``fit_least_squares`` and wrap the result in an MLlib model for scoring and persistence."""
    (intercept, weights), jvm = (
        fit_least_squares(rows, RIDGE),
        rows.packed.sparkSession._jvm,
    )
    mllib = jvm.org.apache.spark.ml
    java_weights = LinearRegressionModel._new_java_array(weights.tolist(), jvm.double)
    java_model = mllib.regression.LinearRegressionModel(
        uuid.uuid4().hex, mllib.linalg.DenseVector(java_weights), intercept
    )
    return LinearRegressionModel(java_model)
