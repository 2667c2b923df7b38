"""Fitted preprocessing that encodes housing features for the price regressors."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.models.dense import DenseRows, DenseBlock
from featureyard.models.linear import LinearModel
from featureyard.models.training import repartition_for_training
from featureyard.operators.columns import split_codegen_method
from featureyard.operators.joins import lookup
from featureyard.operators.splits import FOLDS
from featureyard.plans.housing import BOUNDS, LABEL, NUMBER_INPUTS
from featureyard.session import checkpoint
from featureyard.sources.files import Folder

# Smoothing: each target encoding is shrunk toward the global mean as if it included this many extra average sales.
PRIOR_SALES = 3
# A value is an outlier if it is more than this many standard deviations from the training mean.
OUTLIER_STDDEVS = 4
# Round fitted aggregates so that the model does not depend on task completion order.
_DECIMALS = 9
# Broadcast a column's target encodings up to this size. Larger tables use a shuffle join.
_BROADCAST_BYTES = 32 << 20
# Bytes per row of the encoding table, excluding the string value, keyed by lookup column.
_ROW_BYTES = {"level": 32, "level_without_fold": 48 + 8 * FOLDS}
_TARGET_ENCODING_SCHEMA = (
    "category string, value string, level double, level_without_fold array<double>"
)


class InlierRange(NamedTuple):
    """The training mean of a numeric feature and the bounds used to clip its outliers."""

    lo: float
    mean: float
    hi: float

    @staticmethod
    def aggregate(name: str) -> Column:
        mean = F.avg(name)
        max_deviation = OUTLIER_STDDEVS * F.stddev_pop(name)
        stats = (
            F.greatest(F.min(name), mean - max_deviation),
            mean,
            F.least(F.max(name), mean + max_deviation),
        )
        return F.transform(
            F.array(*stats),
            lambda value: F.coalesce(F.round(value, _DECIMALS), F.lit(0.0)),
        )

    def confine(self, name: str) -> Column:
        return F.least(
            F.greatest(F.coalesce(name, F.lit(self.mean)), F.lit(self.lo)),
            F.lit(self.hi),
        )


@dataclass(frozen=True)
class PriceFeatureEncoder:
    """Encodes each row as a feature vector in three steps, all fitted on the training data only.

    Numeric features are mean-imputed and their outliers clipped, so that a data entry error such as a mistyped fee
    cannot skew a linear model.

    Categorical features are target-encoded. A value's encoding (``level``) is its mean log price per square metre
    relative to the global mean, or 0 if unseen in training. The number of streets grows with the data, so encodings
    are stored in a DataFrame and joined, whereas MLlib's encoders would collect every value to the driver.

    The prediction of a log-linear price model (the trend) is appended as a feature. Size, location and time affect
    price multiplicatively, which trees need many passes over the data to learn but this model captures in one.
    """

    ranges: Mapping[str, InlierRange]
    categories: Sequence[str]
    levels: DataFrame | None
    trend: LinearModel
    level_sizes: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, train: DataFrame, categories: Sequence[str]
    ) -> tuple[PriceFeatureEncoder, DenseRows | None]:
        """Return the fitted encoder and the encoded training rows (None if ``train`` is empty).

        Training rows use out-of-fold encodings to prevent target leakage. Otherwise a rare street would leak the
        row's own price, and the regressor would overfit to the street feature.
        """
        sales = train.withColumn(
            "log_rate", _log_unscaled(LABEL) - _log_unscaled("sqm")
        )
        row_count, global_mean, *range_stats = sales.agg(
            F.count("*"),
            F.round(F.avg("log_rate"), _DECIMALS),
            *map(InlierRange.aggregate, NUMBER_INPUTS),
        ).first()
        ranges = {
            name: InlierRange(*stats) for name, stats in zip(NUMBER_INPUTS, range_stats)
        }
        encodings_df = (
            checkpoint(_fit_target_encodings(sales, categories, global_mean or 0.0))
            if categories
            else None
        )
        encoder = cls(
            ranges,
            tuple(categories),
            encodings_df,
            LinearModel(0.0, {}),
            _encoding_sizes(encodings_df),
        )
        if not row_count:
            return encoder, None

        out_of_fold_df = encoder._fill(
            train, "level_without_fold", F.get("level_without_fold", F.col("fold"))
        )
        partitioned_df = repartition_for_training(
            out_of_fold_df.select("row_id", "fold", LABEL, *encoder._filled),
            "row_id",
            row_count,
        )
        dense_rows = DenseRows.of(partitioned_df, encoder._filled, LABEL)
        trend = LinearModel.fit(
            dense_rows.derived(_to_trend_features),
            [*encoder._filled, *_nonlinear_terms()],
            LABEL,
            ridge=1e-4,
        )
        return replace(encoder, trend=trend), dense_rows.derived(
            partial(_with_trend, *trend)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        return self.numbers(df).select(
            *df.columns, array_to_vector(F.array(*self.names)).alias("features")
        )

    def numbers(self, df: DataFrame) -> DataFrame:
        """Add the encoded features as the scalar columns listed in ``names``."""
        return self._assemble(self._fill(df, "level", F.col("level")))

    @property
    def names(self) -> list[str]:
        return [*self._filled, "_trend"]

    @property
    def _filled(self) -> list[str]:
        return [f"_{name}" for name in (*NUMBER_INPUTS, *self.categories)]

    def _fill(self, df: DataFrame, encoding_col: str, level: Column) -> DataFrame:
        encoded_df = df.withColumns(
            {
                f"_{name}": inlier_range.confine(name)
                for name, inlier_range in self.ranges.items()
            }
        )
        for name in self.categories:
            lookup_df = self.levels.filter(F.col("category") == name).select(
                F.col("value").alias(name), encoding_col
            )
            cardinality, text_bytes = self.level_sizes.get(name, (math.inf, 0))
            if cardinality * _ROW_BYTES[encoding_col] + text_bytes <= _BROADCAST_BYTES:
                joined_df = lookup(encoded_df, F.broadcast(lookup_df), [name])
            else:
                joined_df = lookup(encoded_df, lookup_df, [name], keys_like=df)
            encoded_df = joined_df.select(
                *encoded_df.columns, F.coalesce(level, F.lit(0.0)).alias(f"_{name}")
            )
        return encoded_df

    def _assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the scaled ``_trend`` column. Imputed features do not need ``VectorAssembler``'s per-value checks."""
        trend_df = (
            split_codegen_method(encoded_df)
            .withColumns(_nonlinear_terms())
            .withColumn("_trend", F.exp(self.trend.prediction()))
        )
        return trend_df.withColumn("_trend", BOUNDS[LABEL].scale(F.col("_trend")))

    def save(self, folder: Folder) -> None:
        if self.categories:
            self.levels.write.parquet(folder / "levels")
        folder.write_json(
            "inputs.json",
            {"ranges": self.ranges, "categories": self.categories, "trend": self.trend},
        )

    @classmethod
    def load(cls, folder: Folder) -> PriceFeatureEncoder:
        metadata = folder.read_json("inputs.json")
        encodings_df = (
            folder.spark.read.schema(_TARGET_ENCODING_SCHEMA).parquet(folder / "levels")
            if metadata["categories"]
            else None
        )
        ranges = {
            name: InlierRange(*stats) for name, stats in metadata["ranges"].items()
        }
        return cls(
            ranges,
            metadata["categories"],
            encodings_df,
            LinearModel(*metadata["trend"]),
            _encoding_sizes(encodings_df),
        )


def _log_unscaled(name: str) -> Column:
    return F.log(BOUNDS[name].unscale(F.col(name)))


def _nonlinear_terms() -> dict[str, Column]:
    """Return the trend model's nonlinear terms: log floor area and the square of each numeric feature."""
    squares = {
        f"_{name}_squared": F.expr(f"_{name} * _{name}") for name in NUMBER_INPUTS
    }
    return {"_log_sqm": F.log(BOUNDS["sqm"].unscale(F.col("_sqm"))), **squares}


def _to_trend_features(block: DenseBlock) -> DenseBlock:
    """Append ``_nonlinear_terms`` to the encoded features and convert the labels to log prices."""
    numeric_features = block.inputs[: len(NUMBER_INPUTS)]
    log_sqm = np.log(
        BOUNDS["sqm"].unscale(numeric_features[NUMBER_INPUTS.index("sqm")])
    )
    terms = np.vstack([block.inputs, log_sqm, np.square(numeric_features)])
    return DenseBlock(terms, np.log(BOUNDS[LABEL].unscale(block.labels)), block.folds)


def _with_trend(
    intercept: float, weights: Mapping[str, float], block: DenseBlock
) -> DenseBlock:
    """Append the trend to the encoded features, matching the vectors from ``PriceFeatureEncoder.transform``."""
    log_price, (lo, hi) = np.full(len(block.labels), intercept), BOUNDS[LABEL]
    for weight, term in zip(
        weights.values(), _to_trend_features(block).inputs, strict=True
    ):
        log_price += weight * term
    return block._replace(
        inputs=np.vstack(
            [block.inputs, np.clip((np.exp(log_price) - lo) / (hi - lo), 0, 1)]
        )
    )


def _encoding_sizes(encodings_df: DataFrame | None) -> dict[str, tuple[int, int]]:
    """Return the cardinality and total string bytes of each categorical column's encodings.

    Spark's own size estimate reflects the underlying sales data rather than the aggregated table.
    """
    if encodings_df is None:
        return {}
    sizes = (
        encodings_df.groupBy("category")
        .agg(F.count("*"), F.sum(F.octet_length("value")))
        .collect()
    )
    return {
        category: (cardinality, text_bytes or 0)
        for category, cardinality, text_bytes in sizes
    }


def _fit_target_encodings(
    sales: DataFrame, categories: Sequence[str], global_mean: float
) -> DataFrame:
    def compute_encoding(condition: Column) -> Column:
        deviation = F.when(condition, F.col("log_rate") - global_mean)
        return F.round(F.sum(deviation) / (F.count(deviation) + PRIOR_SALES), _DECIMALS)

    return (
        sales.unpivot(["fold", "log_rate"], list(categories), "category", "value")
        .groupBy("category", "value")
        .agg(
            compute_encoding(F.lit(True)).alias("level"),
            F.array(
                *[compute_encoding(F.col("fold") != fold) for fold in range(FOLDS)]
            ).alias("level_without_fold"),
        )
    )
