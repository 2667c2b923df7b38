"""Gradient-boosted and stacked regression models that predict an apartment's scaled price.

The training functions take the 'train' rows of ``plans.housing.training_view``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model, regression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.models.binned import Residuals, as_dense, bin_rows
from featureyard.models.boosting import BoostingParams, boost
from featureyard.models.dense import DenseRows
from featureyard.models.forest_files import to_mllib_forest
from featureyard.models.linear import LinearModel, fit_line
from featureyard.models.price_inputs import PriceFeatureEncoder
from featureyard.operators.keyed import union_tables
from featureyard.operators.splits import FOLDS, SEED
from featureyard.plans.housing import CATEGORY_INPUTS, LABEL, NUMBER_INPUTS
from featureyard.session import run_concurrently
from featureyard.sources.files import Folder

# Fits a regressor to the rows from ``PriceFeatureEncoder.fit``. MLlib estimators need ``DenseRows.vectors`` as input.
type Learner = Callable[[DenseRows], Model]


class BaggingParams(NamedTuple):
    """Random forest hyperparameters for the stack. ``forest_inputs`` is the fraction of features tried per split."""

    forest_trees: int = 40
    forest_depth: int = 7
    forest_inputs: float = 0.6

    def fit(self, rows: DataFrame | DenseRows) -> Model:
        """Fit a random forest, training each tree on a bootstrap sample of all rows."""
        if self.forest_trees < 1 or not 0 < self.forest_inputs <= 1:
            raise ValueError(
                f"A forest needs a tree, and a share of the inputs above 0 and at most 1, not {self}"
            )
        rows = as_dense(rows, LABEL)
        bins, blocks = rows.once(bin_rows)
        features_per_split = math.ceil(self.forest_inputs * len(bins.edges))
        with Residuals(bins, blocks, rows.count) as residuals:
            trees = residuals.fit_trees(
                self.forest_depth,
                range(SEED, SEED + self.forest_trees),
                features_per_split,
            )
        return to_mllib_forest(blocks.sparkSession, trees, bins)


@dataclass(frozen=True)
class PriceModel:
    """A fitted feature encoder, one or more MLlib base models, and a linear model that combines their predictions."""

    inputs: PriceFeatureEncoder
    members: Mapping[str, Model]
    combiner: LinearModel

    output_schema = "struct<prediction:double>"

    @property
    def input_schema(self) -> str:
        fields = [f"{name}:double" for name in NUMBER_INPUTS] + [
            f"{name}:string" for name in self.inputs.categories
        ]
        return f"struct<{','.join(fields)}>"

    def transform(self, df: DataFrame, keep_members: bool = False) -> DataFrame:
        """Add ``prediction``. If ``keep_members`` is set, also add each base model's prediction under its name."""
        scored_df = self.combiner.transform(
            _with_member_predictions(self.members, self.inputs.transform(df))
        )
        return scored_df.select(
            *df.columns, *(self.members if keep_members else ()), "prediction"
        )

    def save(self, folder: Folder) -> None:
        save_tasks = [
            partial(member.save, folder / f"members/{name}")
            for name, member in self.members.items()
        ]
        run_concurrently(folder.spark, [partial(self.inputs.save, folder), *save_tasks])
        class_names = {
            name: type(member).__name__ for name, member in self.members.items()
        }
        folder.write_json(
            "model.json", {"members": class_names, "combiner": self.combiner}
        )

    @classmethod
    def load(cls, folder: Folder) -> PriceModel:
        metadata = folder.read_json("model.json")
        class_names = metadata["members"]
        load_tasks = [
            partial(getattr(regression, class_name).load, folder / f"members/{name}")
            for name, class_name in class_names.items()
        ]
        members = dict(zip(class_names, run_concurrently(folder.spark, load_tasks)))
        return cls(
            PriceFeatureEncoder.load(folder),
            members,
            LinearModel(*metadata["combiner"]),
        )


def _with_member_predictions(
    members: Mapping[str, Model], encoded_df: DataFrame
) -> DataFrame:
    for name, member in members.items():
        encoded_df = member.transform(encoded_df).withColumnRenamed("prediction", name)
    return encoded_df


def fit_average(
    train: DataFrame, learners: Mapping[str, Learner], categories: Sequence[str]
) -> PriceModel:
    """Fit all learners on the same rows and weight them equally. If ``train`` is empty, the model predicts 0."""
    encoder, rows = PriceFeatureEncoder.fit(train, categories)
    if rows is None:
        return PriceModel(encoder, {}, LinearModel(0.0, {}))
    models = run_concurrently(
        train.sparkSession, [partial(learner, rows) for learner in learners.values()]
    )
    return PriceModel(
        encoder,
        dict(zip(learners, models)),
        LinearModel(0.0, dict.fromkeys(learners, 1 / len(learners))),
    )


def fit_boosted(
    train: DataFrame,
    categories: Sequence[str],
    boosting: BoostingParams = BoostingParams(),
) -> PriceModel:
    """Fit gradient-boosted trees on the scaled numeric features and the given categorical features."""
    return fit_average(train, {"boosted": _boosting_learner(boosting)}, categories)


def _boosting_learner(boosting: BoostingParams) -> Learner:
    return lambda rows: boost(rows, LABEL, boosting).model()


def stack_learners(
    boosting: BoostingParams = BoostingParams(),
    bagging: BaggingParams = BaggingParams(),
) -> dict[str, Learner]:
    """Return the three base learners for stacking, chosen for their different error patterns."""
    return {
        "boosted": _boosting_learner(boosting),
        "forest": bagging.fit,
        "linear": fit_line,
    }


class StackingResult(NamedTuple):
    """A stacked model, the out-of-fold RMSE of each base model and of the 'stack', and the number of rows evaluated."""

    model: PriceModel
    rmse: dict[str, float]
    held_out_rows: int


def fit_stack(train: DataFrame, learners: Mapping[str, Learner]) -> StackingResult:
    """Fit the base models on all rows, and the combiner on their out-of-fold predictions.

    Each fold is scored using base models and target encodings fitted without that fold.
    """
    fold = F.col("fold")
    train_dfs = [train, *[train.filter(fold != held_out) for held_out in range(FOLDS)]]
    full_model, *fold_models = run_concurrently(
        train.sparkSession,
        [partial(fit_average, df, learners, CATEGORY_INPUTS) for df in train_dfs],
    )
    out_of_fold_dfs = [
        model.transform(train.filter(fold == held_out), keep_members=True).select(
            LABEL, *learners
        )
        for held_out, model in enumerate(fold_models)
        if model.members
    ]
    if not out_of_fold_dfs:
        return StackingResult(full_model, {}, 0)

    errors = [F.col(name) - F.col(LABEL) for name in learners]
    moment_exprs = [
        F.array(*[F.avg(error_i * error_j) for error_j in errors]) for error_i in errors
    ]
    row_count, *means = (
        union_tables(out_of_fold_dfs).agg(F.count("*"), *moment_exprs).first()
    )
    if not row_count:
        return StackingResult(full_model, {}, 0)
    moments = np.array(means)
    weights = _select_ensemble_weights(moments)
    mse_by_model = dict(
        zip(learners, moments.diagonal()), stack=weights @ moments @ weights
    )
    stack = PriceModel(
        full_model.inputs,
        full_model.members,
        LinearModel(0.0, dict(zip(learners, weights.tolist()))),
    )
    return StackingResult(
        stack, {name: math.sqrt(mse) for name, mse in mse_by_model.items()}, row_count
    )


def _select_ensemble_weights(moments: np.ndarray, num_rounds: int = 50) -> np.ndarray:
    """Compute base model weights by greedy ensemble selection (Caruana et al. 2004).

    ``moments`` holds the mean pairwise products of the models' errors. Each round adds, with replacement, the model
    that minimizes the ensemble's squared error. Unlike regression, this never yields negative or very large weights,
    so a few outlier prices cannot push the ensemble outside the range of its base models' predictions.
    """
    counts = np.zeros(len(moments))
    for _ in range(num_rounds):
        counts = min(
            counts + np.eye(len(moments)),
            key=lambda candidate: candidate @ moments @ candidate,
        )
    return counts / num_rounds
