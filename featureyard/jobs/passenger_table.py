"""Maintenance of the passenger feature table, which stores passenger counts per feature combination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.models.forests import ForestParams, ForestRegressor
from featureyard.operators.keyed import upsert_changelog
from featureyard.operators.metrics import regression_metrics
from featureyard.plans import passengers
from featureyard.plans.passengers import AGE_COUNTS, FEATURE_KEY, LABEL
from featureyard.session import checkpoint, run_concurrently
from featureyard.sources.registry import UnknownModel
from featureyard.workspace import Workspace

AGE_MODEL = "passenger_age"

_ID_COLUMNS = ["passenger_id"]


def impute_and_report(
    workspace: Workspace, encoded: DataFrame, forest: ForestParams
) -> tuple[ForestRegressor, DataFrame]:
    """Fit the age model, impute missing ages, and report the test set MAE in years."""
    split_df = passengers.with_age_split(encoded, forest.seed)
    model = passengers.fit_age_model(split_df, forest)
    imputed = checkpoint(passengers.impute_ages(split_df, model))
    metrics = regression_metrics(
        imputed.filter(F.col("split_name") == "test"), "exact_age", "estimate"
    ).first()
    workspace.report("age_model", test_rows=metrics.pairs, mae=metrics.mae)
    return model, imputed


class PassengerTable:
    """One version of the feature table, with its source passenger records and pinned age model.

    The imputed age is part of the key, so a new model requires a ``rebuild``. Between rebuilds, ``add`` reuses the
    model and updates only the counts affected by a batch. It writes the changelog to a write-ahead journal, then
    applies it to each table under the same commit label, so the next load completes an interrupted one exactly once.
    """

    def __init__(self, workspace: Workspace, version: int = 1) -> None:
        self.workspace = workspace
        self.group = workspace.features.group(
            "passengers", version, FEATURE_KEY, counts=AGE_COUNTS
        )
        self.by_id = workspace.features.group("passengers_by_id", version, _ID_COLUMNS)
        self._journal = workspace.table(f"passenger_changes_v{version}")
        self._unusable = workspace.table("unusable_passengers", key=_ID_COLUMNS)

    def age_model_version(self) -> int | None:
        """Return the model version recorded in the commit label of the latest completed rebuild, if any."""
        versions = reversed(self.workspace.models.versions(AGE_MODEL))
        return next(
            (
                version
                for version in versions
                if self.group.table.has(f"ages-v{version}")
            ),
            None,
        )

    def age_model(self) -> ForestRegressor:
        if (version := self.age_model_version()) is None:
            raise UnknownModel(
                f"Version {self.group.version} of the passenger features has had no full load yet"
            )
        return self.workspace.models.load(ForestRegressor, AGE_MODEL, version)

    def rebuild(self, encoded: DataFrame, forest: ForestParams) -> None:
        """Upsert the passengers, train and register a new age model on all stored records, and rewrite the table."""
        if self.age_model_version() is None:
            self.by_id.upsert(encoded)
        else:
            self.add(encoded)
        workspace = self.workspace
        all_passengers = self.by_id.read()

        def write_features() -> None:
            model, imputed = impute_and_report(workspace, all_passengers, forest)
            version = workspace.models.register(
                AGE_MODEL, model, workspace.last_report("age_model"), forest._asdict()
            )
            self.group.table.publish(
                passengers.feature_rows(imputed), f"ages-v{version}"
            )

        rejected = all_passengers.select(
            *_ID_COLUMNS, passengers.rejection_reason(LABEL).alias("reason")
        ).dropna()
        run_concurrently(
            workspace.spark, [write_features, lambda: self._unusable.publish(rejected)]
        )

    def add(self, encoded: DataFrame) -> None:
        """Add new passengers to the counts and move updated ones to their new key. Unchanged records are skipped."""
        model = self.age_model()
        self._apply_journal(model)
        # New IDs are usually higher than stored IDs, so Parquet predicate pushdown on this range skips most stored rows.
        min_id, max_id = encoded.agg(F.min(*_ID_COLUMNS), F.max(*_ID_COLUMNS)).first()
        existing = self.by_id.table.read(encoded).filter(
            F.col(*_ID_COLUMNS).between(min_id, max_id) | F.col(*_ID_COLUMNS).isNull()
        )
        changes = checkpoint(upsert_changelog(existing, encoded, _ID_COLUMNS))
        if not changes.isEmpty():
            self._journal.publish(changes)
            self._apply_journal(model)

    def _apply_journal(self, model: ForestRegressor) -> None:
        """Apply the latest journal entry, if pending. Passengers that are now valid get a null rejection reason."""
        commit_label = "".join(
            f"v{self.group.version}-{path.rpartition('/')[2]}"
            for path in self._journal.paths()
        )
        if not commit_label or self.by_id.table.has(commit_label):
            return
        changes = self._journal.read()
        is_addition = F.col("sign") > 0
        reason = passengers.rejection_reason(LABEL)
        count_deltas = passengers.feature_rows(
            passengers.impute_ages(changes, model), F.col("sign")
        )
        rejection_updates = (
            changes.filter(reason.isNotNull())
            .groupBy(*_ID_COLUMNS)
            .agg(F.max(F.when(is_addition, reason)).alias("reason"))
        )
        run_concurrently(
            self.workspace.spark,
            [
                lambda: self.group.add_to_counts(count_deltas, commit_label),
                lambda: self._unusable.add(rejection_updates, commit_label),
            ],
        )
        self.by_id.table.add(changes.filter(is_addition).drop("sign"), commit_label)
