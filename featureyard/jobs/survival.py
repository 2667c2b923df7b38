"""Jobs that train, compare and apply the survival models."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.functions.choices import recode
from featureyard.jobs.passenger_table import PassengerTable, impute_and_report
from featureyard.jobs.passengers import QUICK_FOREST, read_encoded_passengers
from featureyard.jobs.reports import report_classifiers
from featureyard.models.forests import ForestParams, ForestClassifier
from featureyard.models.knn import KnnClassifier
from featureyard.operators.encoding import ordinal_encode
from featureyard.operators.joins import without_match
from featureyard.operators.metrics import outcome_counts
from featureyard.operators.neighbours import NeighbourIndex
from featureyard.operators.splits import random_split
from featureyard.plans import monitoring, passengers
from featureyard.plans.passengers import INPUTS, FEATURE_KEY, LABEL, TEST_FRACTION
from featureyard.session import checkpoint, run_concurrently
from featureyard.sources.layouts import COMMA_DELIMITED
from featureyard.sources.tables import read_table
from featureyard.workspace import Workspace

# KNN_MODEL is evaluated on a hold-out set; SERVING_MODEL is fitted on all complete passenger records.
KNN_MODEL = "survival_knn"
SERVING_MODEL = "survival_serving"
FOREST_MODEL = "survival_forest"
KNN_TEST_FRACTION = 0.2


def load_survival_model(
    workspace: Workspace, data_dir: str, version: int | None
) -> tuple[KnnClassifier, int]:
    """Return the KNN serving model and its version, defaulting to the latest.

    If no version is specified and none exists, first fit and register a model on all complete passenger records.
    """
    registry = workspace.models
    if version is None and not registry.versions(SERVING_MODEL):
        complete_df = passengers.deduplicate_complete_passengers(
            read_encoded_passengers(workspace.spark, data_dir)
        )
        registry.register(
            SERVING_MODEL,
            KnnClassifier.fit(complete_df, INPUTS, LABEL, F.col("passenger_id")),
            metrics={},
        )
    version = registry.card(SERVING_MODEL, version)["version"]
    return registry.load(KnnClassifier, SERVING_MODEL, version), version


def build_log_entries(scored_df: DataFrame, version: int) -> DataFrame:
    """Build prediction log entries for passengers with a non-null prediction."""
    entries_df = scored_df.withColumns(
        {"model_version": F.lit(version), "scored_at": F.current_timestamp()}
    )
    return entries_df.dropna(subset="prediction").select(
        "passenger_id", "model_version", "prediction", LABEL, "scored_at"
    )


def _evaluate(
    workspace: Workspace,
    name: str,
    scored_df: DataFrame,
    prediction_cols: dict[str, str],
) -> dict[str, float]:
    return report_classifiers(
        workspace,
        name,
        scored_df.filter(F.col("split_name") == "test"),
        LABEL,
        prediction_cols,
    )


def _fit_and_apply_forest(
    rows: DataFrame, forest: ForestParams
) -> tuple[ForestClassifier, DataFrame]:
    """Fit a forest and add each row's survival ``probability`` (0.5 without training data) and ``prediction``."""
    model = forest.fit_classifier(
        rows.filter(F.col("split_name") == "train"), "passenger_id", INPUTS, LABEL
    )
    probability = F.coalesce(model.chance_of(1), F.lit(0.5))
    return model, model.transform(rows).withColumns(
        {"probability": probability, "prediction": (probability > 0.5).cast("int")}
    )


def train_survival_knn(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, version: int = 1
) -> DataFrame:
    """Train and register a KNN classifier (k=5) on the passenger feature table, evaluated on a random 20% hold-out.

    ``version`` is the feature table version. The table is built first if it does not exist in the workspace.
    """
    workspace = Workspace(spark, work_dir)
    table = PassengerTable(workspace, version)
    if not table.group.table.exists():
        table.rebuild(read_encoded_passengers(spark, data_dir), QUICK_FOREST)
    view = workspace.features.view(table.group.name, version, table.group, [LABEL])
    split_df = view.training_data().select(
        *FEATURE_KEY, random_split(FEATURE_KEY, KNN_TEST_FRACTION).alias("split_name")
    )
    train_df, test_df = (
        split_df.filter(F.col("split_name") == name) for name in ("train", "test")
    )

    model = KnnClassifier.fit(
        train_df, INPUTS, LABEL, example_id=F.xxhash64(*FEATURE_KEY)
    )
    scored_df = checkpoint(model.transform(test_df).drop("votes"))
    accuracy = _evaluate(workspace, KNN_MODEL, scored_df, {"knn": "prediction"}).get(
        "knn"
    )
    settings = {"k": model.index.k, "feature_version": version}
    workspace.models.register(KNN_MODEL, model, {"accuracy": accuracy}, settings)
    return scored_df.unionByName(train_df, allowMissingColumns=True)


def train_survival_forest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    forest: ForestParams = QUICK_FOREST,
) -> DataFrame:
    """Train and register a forest on passengers of known age, and predict survival probabilities, labelled or not."""
    split = F.when(F.col(LABEL).isNull(), "unlabelled").otherwise(
        random_split(["passenger_id"], TEST_FRACTION)
    )
    split_df = (
        read_encoded_passengers(spark, data_dir)
        .filter(passengers.has_all_inputs())
        .withColumn("split_name", split)
    )
    model, scored_df = _fit_and_apply_forest(split_df, forest)
    scored_df = checkpoint(
        scored_df.select(
            "passenger_id", LABEL, "split_name", "probability", "prediction"
        )
    )
    workspace = Workspace(spark, work_dir)
    accuracy = _evaluate(
        workspace, FOREST_MODEL, scored_df, {"forest": "prediction"}
    ).get("forest")
    settings = {**forest._asdict(), "classes": model.classes}
    workspace.models.register(FOREST_MODEL, model, {"accuracy": accuracy}, settings)
    return scored_df


def compare_survival_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    forest: ForestParams = QUICK_FOREST,
) -> DataFrame:
    """Compare KNN and a random forest on ordinal-encoded passenger features, using the same hold-out set."""
    workspace = Workspace(spark, work_dir)
    _, imputed_df = impute_and_report(
        workspace, read_encoded_passengers(spark, data_dir), forest
    )
    labelled_df = imputed_df.select("passenger_id", *FEATURE_KEY).dropna()
    encoded_df = ordinal_encode(labelled_df, {name: name for name in INPUTS})
    split_df = checkpoint(
        encoded_df.withColumn(
            "split_name", random_split(["passenger_id"], TEST_FRACTION)
        )
    )
    is_test = F.col("split_name") == "test"
    train_df = split_df.filter(~is_test)
    test_df = split_df.filter(is_test)

    knn_scored_df, (_, forest_scored_df), _ = run_concurrently(
        spark,
        [
            lambda: KnnClassifier.fit(
                train_df, INPUTS, LABEL, F.col("passenger_id")
            ).transform(test_df),
            lambda: _fit_and_apply_forest(split_df, forest),
            lambda: workspace.table(
                "ranked_passengers", layout=COMMA_DELIMITED
            ).publish(split_df),
        ],
    )
    knn_predictions_df = knn_scored_df.select(
        "passenger_id", F.col("prediction").alias("knn_prediction")
    )
    forest_prediction = F.when(is_test, F.col("prediction")).alias("forest_prediction")
    joined_df = forest_scored_df.join(knn_predictions_df, "passenger_id", "left")
    comparison_df = checkpoint(
        joined_df.select(
            "passenger_id", LABEL, "split_name", "knn_prediction", forest_prediction
        )
    )
    _evaluate(
        workspace,
        "survival_comparison",
        comparison_df,
        {"knn": "knn_prediction", "forest": "forest_prediction"},
    )
    return comparison_df


def survival_batch_inference(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_version: int | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Score all passengers with a registered KNN model, and update the prediction history and monitoring tables.

    Each passenger is logged once per model version and ``run_date`` (today by default), so a rerun
    appends only new passengers to the history.
    """
    workspace = Workspace(spark, work_dir)
    model, version = load_survival_model(workspace, data_dir, model_version)
    encoded_df = read_encoded_passengers(spark, data_dir)
    predictions_df = model.transform(encoded_df.select("passenger_id", *INPUTS)).select(
        "passenger_id", "prediction"
    )
    scored_df = checkpoint(
        predictions_df.join(encoded_df.select("passenger_id", LABEL), "passenger_id")
    )

    history_table = workspace.table("survival_history")
    run_date = run_date or datetime.now(UTC).date()
    entries_df = build_log_entries(scored_df, version).withColumn(
        "run_date", F.lit(run_date)
    )
    if history_table.exists():
        logged_df = history_table.read().filter(
            (F.col("run_date") == run_date) & (F.col("model_version") == version)
        )
        entries_df = without_match(entries_df, logged_df, ["passenger_id"])
    history_table.add(entries_df)
    _publish_monitor(workspace, history_table.read())

    prediction = F.col("prediction")
    outcome = recode(prediction, passengers.OUTCOMES).alias("outcome")
    return scored_df.select(
        "passenger_id",
        prediction,
        outcome,
        LABEL,
        (prediction == F.col(LABEL)).alias("correct"),
    )


def _publish_monitor(workspace: Workspace, history_df: DataFrame) -> None:
    """Publish the five latest entries, and the confusion matrix once exactly two classes have been predicted."""

    def publish_latest() -> None:
        latest_df = history_df.orderBy(
            F.desc("scored_at"), F.desc("passenger_id")
        ).limit(5)
        workspace.table("survival_history_latest").publish(latest_df)

    def publish_confusion_matrix() -> None:
        counts_df = checkpoint(
            outcome_counts(history_df, LABEL, "prediction", monitoring.VERSION_KEY)
        )
        if not monitoring.publication_status(counts_df).filter("published").isEmpty():
            workspace.table("survival_history_confusion").publish(
                monitoring.published_matrices(counts_df)
            )

    run_concurrently(workspace.spark, [publish_latest, publish_confusion_matrix])


def score_feature_view(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    view_name: str = "passengers",
    view_version: int = 1,
    model_version: int | None = None,
) -> DataFrame:
    """Score a stored feature view's inputs with a model from ``train_survival_knn``, then join the labels.

    The features and model are built first only if ``model_version`` is omitted and no such model is registered.
    """
    workspace = Workspace(spark, work_dir)
    if model_version is None and not workspace.models.versions(KNN_MODEL):
        train_survival_knn(spark, data_dir, workspace.root, version=view_version)
    model = workspace.models.load(KnnClassifier, KNN_MODEL, model_version)
    view = workspace.features.stored_view(view_name, view_version)
    predictions_df = checkpoint(
        model.transform(view.batch_data().select(*INPUTS).distinct())
    )
    return (
        view.training_data()
        .join(predictions_df, list(INPUTS), "left")
        .select(
            *FEATURE_KEY,
            random_split(FEATURE_KEY, KNN_TEST_FRACTION).alias("split_name"),
            "prediction",
            (F.col("prediction") == F.col(LABEL)).alias("correct"),
        )
    )


def answer_survival_forms(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    forms: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Predict whether each passenger would have survived in First, Second and Third class.

    ``forms`` is a Parquet path of forms to score instead: ``passenger_id``, ``class_name``, ``sex``, ``age``,
    ``sibsp``, ``parch``, ``fare`` and ``embarked``. An invalid form gets an ``error`` and no prediction.
    """
    model, _ = load_survival_model(Workspace(spark, work_dir), data_dir, model_version)
    if forms:
        forms_df = spark.read.parquet(forms)
    else:
        forms_df = passengers.expand_forms_by_class(
            read_table(spark, data_dir, "passengers")
        )
    outcome = recode(F.col("prediction"), passengers.OUTCOMES).alias("outcome")
    scored_df = model.transform(passengers.encode_forms(forms_df))
    return scored_df.select(
        "passenger_id", "class_name", "prediction", outcome, "error"
    )


def approx_passenger_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5, slack: float = 1.0
) -> DataFrame:
    """Find approximate nearest neighbours for each complete passenger record, pruning the least promising cells.

    Each distance is at most ``1 + slack`` times that of the exact neighbour, and nearly all results are exact.
    """
    complete_df = checkpoint(
        passengers.deduplicate_complete_passengers(
            read_encoded_passengers(spark, data_dir)
        )
    )
    neighbours_df = NeighbourIndex.build(
        complete_df, INPUTS, "passenger_id", LABEL, k + 1
    ).search(complete_df, slack)
    top_k = F.slice(
        F.filter(
            "neighbours", lambda neighbour: neighbour["id"] != F.col("passenger_id")
        ),
        1,
        k,
    )
    return neighbours_df.select(
        "passenger_id", F.posexplode(top_k).alias("position", "neighbour")
    ).select(
        "passenger_id",
        (F.col("position") + 1).alias("place"),
        F.col("neighbour.id").alias("neighbour_id"),
        F.col("neighbour.label").alias("neighbour_survived"),
        "neighbour.distance",
    )


JOBS = (
    train_survival_knn,
    train_survival_forest,
    compare_survival_models,
    survival_batch_inference,
    score_feature_view,
    answer_survival_forms,
    approx_passenger_neighbours,
)
