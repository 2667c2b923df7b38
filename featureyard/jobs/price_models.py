"""Jobs that train, tune, register and compare the price models. All prices in this module are scaled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import zip_longest
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.jobs.housing import get_feature_table, load_training_view
from featureyard.models import tuning
from featureyard.models.boosting import BoostingParams
from featureyard.models.linear import LinearModel
from featureyard.models.price import (
    BaggingParams,
    PriceModel,
    fit_boosted,
    fit_stack,
    stack_learners,
)
from featureyard.operators.keyed import union_tables
from featureyard.operators.metrics import regression_metrics
from featureyard.plans.housing import CATEGORY_INPUTS, LABEL
from featureyard.session import checkpoint, run_concurrently, create_local_df
from featureyard.sources.files import Folder
from featureyard.workspace import Workspace

# Registry name for each kind of model.
MODEL_NAMES = {
    "numeric": "price_numeric",
    "boosted": "price_boosted",
    "stack": "price_stack",
}

_SCORED_FIELDS = ("row_id", "split_name", LABEL, "prediction")


class TrainingResult(NamedTuple):
    version: int
    scored: DataFrame


class PriceTrainer:
    """Fits price models on a workspace's feature table, and registers them there with their metrics."""

    def __init__(self, workspace: Workspace, data_dir: str) -> None:
        self.workspace = workspace
        self.view = load_training_view(workspace, data_dir)

    def split(self, *names: str) -> DataFrame:
        return self.view.filter(F.col("split_name").isin(*names))

    def train(self, kind: str) -> TrainingResult:
        """Train one of ``MODEL_NAMES`` with its default hyperparameters."""
        if kind == "stack":
            return self.stack()
        return self.boosted(
            MODEL_NAMES[kind], CATEGORY_INPUTS if kind == "boosted" else ()
        )

    def boosted(
        self,
        name: str,
        categories: Sequence[str],
        boosting: BoostingParams = BoostingParams(),
    ) -> TrainingResult:
        return self.register_boosted(
            name, fit_boosted(self.split("train"), categories, boosting), boosting
        )

    def register_boosted(
        self, name: str, model: PriceModel, boosting: BoostingParams
    ) -> TrainingResult:
        scored = model.transform(self.split("train", "test")).select(*_SCORED_FIELDS)
        tree_count = model.members["boosted"].getNumTrees - 1 if model.members else 0
        fit_metadata = {"categories": model.inputs.categories, "trees_kept": tree_count}
        return self._register(name, model, scored, boosting._asdict() | fit_metadata)

    def search_log(self) -> tuning.SearchLog:
        """Return the hyperparameter search log for the current feature build. Each build starts with an empty log."""
        build_id = get_feature_table(self.workspace).paths()[-1].rpartition("/")[2]
        return tuning.SearchLog(
            Folder(
                self.workspace.spark, f"{self.workspace.root}/searches/price/{build_id}"
            )
        )

    def stack(
        self,
        boosting: BoostingParams = BoostingParams(),
        bagging: BaggingParams = BaggingParams(),
    ) -> TrainingResult:
        model, rmse, holdout_count = fit_stack(
            self.split("train"), stack_learners(boosting, bagging)
        )
        leaderboard_rows = [
            (name, rmse[name], model.combiner.weights.get(name))
            for name in sorted(rmse, key=rmse.get)
        ]
        leaderboard = create_local_df(
            self.workspace.spark,
            leaderboard_rows,
            "member string, rmse double, weight double",
        )
        self.workspace.table("price_leaderboard").publish(leaderboard.coalesce(1))

        best_member = min(
            model.members, key=lambda name: rmse.get(name, 0.0), default="prediction"
        )
        scored = model.transform(self.split("train", "test"), keep_members=True)
        scored = scored.select(
            *_SCORED_FIELDS, F.col(best_member).alias("member_prediction")
        )
        fit_metadata = {
            "held_out_rows": holdout_count,
            "held_out_rmse": rmse,
            "best_member": best_member,
        }
        return self._register(
            MODEL_NAMES["stack"],
            model,
            scored,
            boosting._asdict() | bagging._asdict() | fit_metadata,
        )

    def _register(
        self,
        name: str,
        model: PriceModel,
        scored: DataFrame,
        settings: Mapping[str, Any],
    ) -> TrainingResult:
        scored = checkpoint(scored)
        metrics = {
            f"{row.split_name}_{metric}": row[metric]
            for row in regression_metrics(
                scored, LABEL, "prediction", by=["split_name"]
            ).collect()
            for metric in ("pairs", "zero_targets", "mae", "mape", "rmse", "r2")
        }
        version = self.workspace.models.register(name, model, metrics, settings)
        self.workspace.report(name, version=version, **metrics)
        return TrainingResult(version, scored)


def load_price_models(
    workspace: Workspace,
    data_dir: str,
    versions: Mapping[str, int | None],
    trainer: PriceTrainer | None = None,
) -> dict[str, PriceModel]:
    """Load the requested version of each model kind. ``None`` loads the latest, training one first if none exists."""
    registry = workspace.models
    missing_kinds = [
        kind
        for kind in versions
        if versions[kind] is None and not registry.versions(MODEL_NAMES[kind])
    ]
    if missing_kinds and trainer is None:
        trainer = PriceTrainer(workspace, data_dir)

    def load_or_train(kind: str) -> PriceModel:
        version = (
            trainer.train(kind).version if kind in missing_kinds else versions[kind]
        )
        return registry.load(PriceModel, MODEL_NAMES[kind], version)

    return dict(
        zip(
            versions,
            run_concurrently(
                workspace.spark, [partial(load_or_train, kind) for kind in versions]
            ),
        )
    )


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train and register boosted trees that include street and agency features, and return their predictions."""
    trainer = PriceTrainer(Workspace(spark, work_dir), data_dir)
    return trainer.boosted(MODEL_NAMES["boosted"], CATEGORY_INPUTS, boosting).scored


def train_numeric_price_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train and register the default valuation model: boosted trees on numeric features only."""
    return (
        PriceTrainer(Workspace(spark, work_dir), data_dir)
        .boosted(MODEL_NAMES["numeric"], (), boosting)
        .scored
    )


def train_stacked_price_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    boosting: BoostingParams = BoostingParams(),
    bagging: BaggingParams = BaggingParams(),
) -> DataFrame:
    """Train and register a stacked ensemble, publish its leaderboard, and return ensemble and best-member predictions."""
    return (
        PriceTrainer(Workspace(spark, work_dir), data_dir)
        .stack(boosting, bagging)
        .scored
    )


def tune_price_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    grid: str | tuning.ParamGrid = "quick",
    patience: int = 0,
) -> DataFrame:
    """Cross-validate depth, tree count and learning rate, then refit and register the best candidate.

    ``grid`` is 'quick', 'full' or a custom grid, and ``patience`` enables early stopping for every fit. Returns each
    candidate's score on each fold. Scores are persisted incrementally, so resuming an interrupted search or extending
    the grid computes only the missing scores, as long as the feature table is unchanged.
    """
    candidates = tuning.get_param_grid(grid) if isinstance(grid, str) else grid
    trainer = PriceTrainer(Workspace(spark, work_dir), data_dir)
    scores = tuning.cross_validate(
        trainer.split("train"), candidates, trainer.search_log(), patience
    )
    mean_r2 = tuning.mean_scores(scores)
    best_params = next(iter(mean_r2))
    trainer.boosted(MODEL_NAMES["boosted"], CATEGORY_INPUTS, best_params)
    return create_local_df(
        spark,
        [
            (
                params.max_depth,
                params.trees,
                params.learning_rate,
                fold,
                row_count,
                r2,
                mean_r2[params],
                params == best_params,
            )
            for params, fold, row_count, r2 in scores
        ],
        "max_depth int, trees int, learning_rate double, "
        "fold int, fold_rows bigint, r2 double, mean_r2 double, best boolean",
    )


def boosting_error_curve(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    boosting: BoostingParams = BoostingParams(max_depth=4, trees=30, learning_rate=0.1),
    model_version: int | None = None,
) -> DataFrame:
    """Compute the numeric model's train and test RMSE after each boosting round, to help choose the tree count.

    ``model_version`` selects a registered model. If omitted, a model is fitted as in ``train_numeric_price_model``.
    """
    trainer = PriceTrainer(Workspace(spark, work_dir), data_dir)
    if model_version is None:
        model = fit_boosted(trainer.split("train"), (), boosting)
    else:
        model = trainer.workspace.models.load(
            PriceModel, MODEL_NAMES["numeric"], model_version
        )
    curve_tasks = [
        partial(tuning.error_curve, model, trainer.split(name))
        for name in ("train", "test")
    ]
    (train_count, train_errors), (test_count, test_errors) = run_concurrently(
        spark, curve_tasks
    )
    errors_by_round = zip_longest(
        train_errors or [None] * (boosting.trees + 1), test_errors
    )
    return create_local_df(
        spark,
        [
            (round_no, train_count, test_count, *errors)
            for round_no, errors in enumerate(errors_by_round)
        ],
        "round_no int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double",
    )


def score_sales_by_version(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_name: str = "price",
) -> DataFrame:
    """Score the whole feature table with every registered version of a model, and store the residuals.

    If no versions are registered, version 1 is trained on numeric features only and version 2 adds street and agency.
    """
    workspace = Workspace(spark, work_dir)
    trainer = PriceTrainer(workspace, data_dir)
    if not workspace.models.versions(model_name):
        fit_tasks = [
            partial(fit_boosted, trainer.split("train"), categories)
            for categories in ((), CATEGORY_INPUTS)
        ]
        for model in run_concurrently(spark, fit_tasks):
            trainer.register_boosted(model_name, model, BoostingParams())

    def score_version(version: int) -> DataFrame:
        scored = workspace.models.load(PriceModel, model_name, version).transform(
            trainer.view
        )
        return scored.select(
            "row_id",
            F.lit(version).alias("model_version"),
            "split_name",
            LABEL,
            "prediction",
        )

    scored = run_concurrently(
        spark,
        [
            partial(score_version, version)
            for version in workspace.models.versions(model_name)
        ],
    )
    residuals = union_tables(scored).withColumn(
        "residual", F.col("prediction") - F.col(LABEL)
    )
    return workspace.table("scored_sales").publish(residuals)


def compare_price_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    numeric_version: int | None = None,
    boosted_version: int | None = None,
    stack_version: int | None = None,
) -> DataFrame:
    """Evaluate the three registered price models and a mean baseline on the same test set."""
    workspace = Workspace(spark, work_dir)
    trainer = PriceTrainer(workspace, data_dir)
    versions = {
        "numeric": numeric_version,
        "boosted": boosted_version,
        "stack": stack_version,
    }
    (mean_price,) = trainer.split("train").agg(F.avg(LABEL)).first()
    models = {
        **load_price_models(workspace, data_dir, versions, trainer),
        "mean": LinearModel(mean_price or 0.0, {}),
    }

    predictions = workspace.table("price_test_predictions").publish(
        union_tables(
            [
                model.transform(trainer.split("test")).select(
                    F.lit(name).alias("model_name"), "row_id", LABEL, "prediction"
                )
                for name, model in models.items()
            ]
        )
    )
    names_df = create_local_df(spark, [(name,) for name in models], "model_name string")
    metrics = names_df.join(
        regression_metrics(predictions, LABEL, "prediction", by=["model_name"]),
        "model_name",
        "left",
    )
    filled_metrics = metrics.withColumnRenamed("pairs", "test_rows").fillna(
        0, ["test_rows", "zero_targets"]
    )
    comparison = filled_metrics.select(
        "model_name", "test_rows", "zero_targets", "mae", "mape", "rmse", "r2"
    )
    return workspace.table("price_model_comparison").publish(comparison)


JOBS = (
    train_price_model,
    train_numeric_price_model,
    train_stacked_price_model,
    tune_price_model,
    boosting_error_curve,
    score_sales_by_version,
    compare_price_models,
)
