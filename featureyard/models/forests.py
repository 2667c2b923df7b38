"""Random forests that can be registered, loaded by version and applied to other tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.parsing import nullify_non_finite
from featureyard.models.training import repartition_for_training, with_feature_vector
from featureyard.session import checkpoint
from featureyard.sources.files import Folder

# Every tree node stores a count per class, so labels with higher cardinality are rejected.
MAX_CLASSES = 10_000


class ForestParams(NamedTuple):
    """Random forest hyperparameters. Training rows must have a unique key, a label and finite feature values."""

    trees: int = 1000
    seed: int = 42
    max_depth: int = 7
    min_leaf_rows: int = 5

    def fit_regressor(
        self,
        train_df: DataFrame,
        key_col: str,
        feature_cols: Sequence[str],
        label_col: str,
    ) -> ForestRegressor:
        """Fit a regressor that considers all features at each split."""
        estimator = RandomForestRegressor(featureSubsetStrategy="all")
        return ForestRegressor(
            self._grow(
                estimator,
                train_df,
                key_col,
                feature_cols,
                F.col(label_col).alias("label"),
            ),
            list(feature_cols),
        )

    def fit_classifier(
        self,
        train_df: DataFrame,
        key_col: str,
        feature_cols: Sequence[str],
        label_col: str,
    ) -> ForestClassifier:
        """Fit a classifier that considers sqrt(n_features) features at each split.

        Each distinct label value, string or numeric, is a class.
        """
        classes = sorted(
            value
            for (value,) in train_df.select(label_col).distinct().take(MAX_CLASSES + 1)
        )
        if len(classes) > MAX_CLASSES:
            raise ValueError(
                f"{label_col} has more than {MAX_CLASSES} values, too many to be classes"
            )
        label_type = train_df.schema[label_col].dataType.simpleString()
        class_index = (
            F.array_position(_as_array(classes, label_type), F.col(label_col)) - 1
        )
        # Set the class count explicitly: MLlib would otherwise infer it, and it requires at least two.
        class_index = class_index.alias(
            "label",
            metadata={"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}},
        )
        model = self._grow(
            RandomForestClassifier(featureSubsetStrategy="sqrt"),
            train_df,
            key_col,
            feature_cols,
            class_index,
        )
        return ForestClassifier(model, list(feature_cols), classes, label_type)

    def _grow(
        self,
        estimator: RandomForestRegressor | RandomForestClassifier,
        train_df: DataFrame,
        key_col: str,
        feature_cols: Sequence[str],
        label_expr: Column,
    ) -> Model | None:
        row_count = train_df.count()
        if not row_count:
            return None
        estimator.setParams(
            numTrees=self.trees,
            seed=self.seed,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
        )
        # Each pass trains all trees at once, so even a few thousand rows justify a separate task.
        features_df = with_feature_vector(train_df, feature_cols).select(
            key_col, "features", label_expr
        )
        return estimator.fit(
            checkpoint(
                repartition_for_training(
                    features_df, key_col, row_count, min_rows_per_task=3000
                )
            )
        )


@dataclass(frozen=True)
class _FittedForest:
    """Base class for fitted forests. If the training set was empty, ``trees`` is None and all outputs are null."""

    trees: Model | None
    inputs: Sequence[str]

    _kind: ClassVar[type[Model]]

    @property
    def input_schema(self) -> str:
        return f"struct<{','.join(f'{name}:double' for name in self.inputs)}>"

    def save(self, folder: Folder) -> None:
        if self.trees is not None:
            self.trees.save(folder / "trees")
        folder.write_json(
            "model.json",
            {name: value for name, value in vars(self).items() if name != "trees"},
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(
            cls._kind.load(folder / "trees") if folder.has("trees") else None,
            **folder.read_json("model.json"),
        )

    def _with_output(
        self, df: DataFrame, output_col: str, output_type: str, output_expr: Column
    ) -> DataFrame:
        """Add ``output_col`` by evaluating ``output_expr`` on MLlib's output columns.

        The result is null for rows where any feature is null, NaN or infinite.
        """
        if self.trees is None:
            return df.withColumn(output_col, F.lit(None).cast(output_type))
        values = [
            nullify_non_finite(F.col(column).cast("double")) for column in self.inputs
        ]
        features_df = df.select(
            F.struct("*").alias("row"),
            (F.size(F.array_compact(F.array(*values))) == len(values)).alias(
                "is_complete"
            ),
            array_to_vector(
                F.array(*[F.coalesce(value, F.lit(0.0)) for value in values])
            ).alias("features"),
        )
        scored_row = F.col("row").withField(
            output_col, F.when(F.col("is_complete"), output_expr)
        )
        return (
            self.trees.transform(features_df)
            .select(scored_row.alias("row"))
            .select("row.*")
        )


@dataclass(frozen=True)
class ForestRegressor(_FittedForest):
    _kind = RandomForestRegressionModel
    output_schema = "struct<estimate:double>"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the predicted value as the ``estimate`` column."""
        return self._with_output(df, "estimate", "double", F.col("prediction"))


@dataclass(frozen=True)
class ForestClassifier(_FittedForest):
    """A fitted random forest classifier. ``classes`` is sorted in ascending order (by code point for strings)."""

    classes: Sequence[Any]
    label_type: str

    _kind = RandomForestClassificationModel

    @property
    def output_schema(self) -> str:
        return f"struct<chances:array<double>,prediction:{self.label_type},probability:double>"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the class probabilities (``chances``), the most probable class (``prediction``) and its ``probability``.

        Ties resolve to the first class in ``classes``.
        """
        scored_df = self._with_output(
            df, "chances", "array<double>", vector_to_array(F.col("probability"))
        )
        best_index = F.array_position("chances", F.array_max("chances")).cast("int") - 1
        prediction = F.get(_as_array(self.classes, self.label_type), best_index)
        return scored_df.withColumns(
            {"prediction": prediction, "probability": F.array_max("chances")}
        )

    def chance_of(self, label: Any) -> Column:
        """Return the probability of ``label`` from ``chances``, or 0 for a class not seen during training."""
        if label in self.classes:
            return F.get("chances", self.classes.index(label))
        return F.when(F.col("chances").isNotNull(), 0.0)


def _as_array(values: Sequence[Any], element_type: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{element_type}>")
