"""Resumable hyperparameter grid search for the boosted price model."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.models.boosting import (
    BoostingParams,
    Ensemble,
    BinnedDataset,
    boost,
    count_and_errors,
    staged_errors,
)
from featureyard.models.price import PriceModel
from featureyard.models.price_inputs import PriceFeatureEncoder
from featureyard.operators.splits import FOLDS
from featureyard.plans.housing import CATEGORY_INPUTS, LABEL
from featureyard.session import checkpoint, run_concurrently
from featureyard.sources.files import Folder

# Checkpoint interval: an interrupted candidate loses at most this many trees.
TREES_PER_SAVE = 250


class ParamGrid(NamedTuple):
    depths: Sequence[int]
    trees: Sequence[int]
    learning_rates: Sequence[float]

    def lines(self, patience: int) -> list[list[BoostingParams]]:
        """Return the candidates grouped by depth and learning rate, each group sorted by ascending tree count."""
        return [
            [
                BoostingParams(depth, num_trees, rate, patience)
                for num_trees in sorted(set(self.trees))
            ]
            for depth, rate in sorted(set(product(self.depths, self.learning_rates)))
        ]


PARAM_GRIDS = {
    "quick": ParamGrid(depths=(4, 6), trees=(10, 30), learning_rates=(0.1,)),
    "full": ParamGrid(
        depths=(4, 6, 8, 10),
        trees=(500, 3000, 5000),
        learning_rates=(0.01, 0.001, 0.00001),
    ),
}


def get_param_grid(name: str) -> ParamGrid:
    if name not in PARAM_GRIDS:
        raise ValueError(f"grid must be one of {tuple(PARAM_GRIDS)}, not {name!r}")
    return PARAM_GRIDS[name]


class FoldScore(NamedTuple):
    candidate: BoostingParams
    fold: int
    rows: int
    r2: float | None


class SearchLog:
    """Persistent search state: one small score file per candidate and fold, plus ensemble checkpoints to resume from.

    A folder is valid for only one build of the features. Entries are written atomically, after the ensemble they
    reference, so any entry left by an interrupted run is safe to reuse.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def has(self, candidate: BoostingParams, fold: int) -> bool:
        return self.folder.has(self._score_file(candidate, fold))

    def score(self, candidate: BoostingParams, fold: int) -> FoldScore:
        entry = self.folder.read_json(self._score_file(candidate, fold))
        return FoldScore(candidate, fold, entry["rows"], entry["r2"])

    def record(self, score: FoldScore) -> None:
        self.folder.write_json(
            self._score_file(score.candidate, score.fold),
            {"rows": score.rows, "r2": score.r2},
        )

    def keep(self, candidate: BoostingParams, fold: int, ensemble: Ensemble) -> None:
        """Checkpoint the ensemble for reuse by any candidate that differs from this one only in tree count."""
        group_dir = self._line(candidate, fold)
        entry = f"{len(ensemble.trees)}.json"
        checkpoint_id = uuid.uuid4().hex
        if not group_dir.has(entry):
            ensemble.save(Folder(group_dir.spark, group_dir / checkpoint_id))
            group_dir.write_json(entry, checkpoint_id)

    def head_start(
        self, candidate: BoostingParams, fold: int, cached: Ensemble | None
    ) -> Ensemble | None:
        """Return the largest ensemble available to warm-start the candidate, either a checkpoint or ``cached``."""
        group_dir = self._line(candidate, fold)
        min_trees = len(cached.trees) + 1 if cached else 0
        tree_counts = [
            int(name.removesuffix(".json"))
            for name in group_dir.names()
            if name.endswith(".json")
        ]
        if usable_counts := [
            count for count in tree_counts if min_trees <= count <= candidate.trees
        ]:
            return Ensemble.load(
                Folder(
                    group_dir.spark,
                    group_dir / group_dir.read_json(f"{max(usable_counts)}.json"),
                )
            )
        return cached

    def _line(self, candidate: BoostingParams, fold: int) -> Folder:
        settings = {
            name: value
            for name, value in candidate._asdict().items()
            if name != "trees"
        }
        return Folder(
            self.folder.spark,
            self.folder / f"trees/{_format_params(**settings, fold=fold)}",
        )

    @staticmethod
    def _score_file(candidate: BoostingParams, fold: int) -> str:
        return f"{_format_params(**candidate._asdict(), fold=fold)}.json"


def _format_params(**settings: float) -> str:
    return "-".join(f"{name}_{value!r}" for name, value in settings.items())


def fit_candidate(
    rows: DataFrame | BinnedDataset,
    candidate: BoostingParams,
    fold: int,
    log: SearchLog,
    cached: Ensemble | None = None,
) -> Ensemble:
    """Fit a candidate from the largest available warm start, checkpointing every ``TREES_PER_SAVE`` trees."""
    ensemble = log.head_start(candidate, fold, cached)
    completed_intervals = len(ensemble.trees) // TREES_PER_SAVE if ensemble else 0
    for num_trees in range(
        (completed_intervals + 1) * TREES_PER_SAVE, candidate.trees, TREES_PER_SAVE
    ):
        ensemble = boost(rows, LABEL, candidate._replace(trees=num_trees), ensemble)
        if len(ensemble.trees) < num_trees:
            return ensemble
        log.keep(candidate, fold, ensemble)
    return boost(rows, LABEL, candidate, ensemble)


def cross_validate(
    train: DataFrame, grid: ParamGrid, log: SearchLog, patience: int = 0
) -> list[FoldScore]:
    """Score every candidate on every fold, fitting both the model and the category encoding on the other folds.

    Only scores missing from ``log`` are computed. A smaller boosted ensemble is a prefix of a larger one, so each
    candidate warm-starts from the previous one, or from its latest checkpoint after an interruption.
    """
    lines = grid.lines(patience)
    run_concurrently(
        train.sparkSession,
        [partial(_score_fold, train, lines, fold, log) for fold in range(FOLDS)],
    )
    return [
        log.score(candidate, fold)
        for group in lines
        for candidate in group
        for fold in range(FOLDS)
    ]


def _score_fold(
    train: DataFrame,
    lines: Sequence[Sequence[BoostingParams]],
    fold: int,
    log: SearchLog,
) -> None:
    pending = {
        candidate
        for group in lines
        for candidate in group
        if not log.has(candidate, fold)
    }
    if not pending:
        return
    train_folds = train.filter(F.col("fold") != fold)
    validation_fold = train.filter(F.col("fold") == fold)
    encoder, encoded_train = PriceFeatureEncoder.fit(train_folds, CATEGORY_INPUTS)
    num_rows, variance = validation_fold.agg(F.count("*"), F.var_pop(LABEL)).first()
    if encoded_train is None or not variance:
        for candidate in pending:
            log.record(FoldScore(candidate, fold, num_rows, None))
        return
    encoded_validation = checkpoint(
        encoder.transform(validation_fold).select("features", LABEL)
    )
    binned_train = BinnedDataset(encoded_train, LABEL, lines[0][0].patience)

    def score_group(group: Sequence[BoostingParams]) -> None:
        ensemble = None
        for candidate in group:
            if candidate in pending:
                ensemble = fit_candidate(binned_train, candidate, fold, log, ensemble)
                if candidate != group[-1]:
                    log.keep(candidate, fold, ensemble)
                r2 = (
                    1
                    - staged_errors(ensemble.model(), encoded_validation, LABEL)[-1]
                    / variance
                )
                log.record(FoldScore(candidate, fold, num_rows, r2))

    run_concurrently(
        train.sparkSession, [partial(score_group, group) for group in lines], limit=2
    )


def mean_scores(scores: Sequence[FoldScore]) -> dict[BoostingParams, float | None]:
    """Return each candidate's mean R2 over the folds that have one, best first. Ties go to the simpler candidate."""
    per_candidate: dict[BoostingParams, list[float]] = {
        score.candidate: [] for score in scores
    }
    for score in scores:
        if score.r2 is not None:
            per_candidate[score.candidate].append(score.r2)
    means = {
        candidate: fmean(values) if values else None
        for candidate, values in sorted(per_candidate.items())
    }
    return dict(
        sorted(
            means.items(), key=lambda entry: math.inf if entry[1] is None else -entry[1]
        )
    )


def error_curve(model: PriceModel, sales: DataFrame) -> tuple[int, list[float]]:
    """Return the number of sales and the boosted model's RMSE on them after 0, 1, ... trees.

    The curve is empty if there are no sales or no fitted model.
    """
    if not model.members:
        return sales.count(), []
    count, errors = count_and_errors(
        model.members["boosted"], model.inputs.numbers(sales), model.inputs.names, LABEL
    )
    return count, list(map(math.sqrt, errors))
