"""Tests for daily incremental loads of the passenger feature table, using synthetic CSV rows."""

import math

import pytest

from featureyard.jobs.passenger_table import AGE_MODEL, PassengerTable
from featureyard.jobs.passengers import (
    daily_passenger_features,
    load_passenger_features,
    read_encoded_passengers,
)
from featureyard.models.forests import ForestParams, ForestRegressor
from featureyard.plans.passengers import (
    AGE_INPUTS,
    FEATURE_KEY,
    feature_rows,
    impute_ages,
)
from featureyard.sources.registry import UnknownModel
from featureyard.sources.stored import StoredTable
from tests.support import read_arrow, rows

FOREST = ForestParams(trees=5)
HEADER = "age,passenger_id,sex,survived,pclass,sibsp,parch,fare,embarked,full_name,ticket,cabin\n"


@pytest.fixture
def deliver(spark, workspace, tmp_path):
    def load_daily_batch(*records: str):
        path = tmp_path / f"day-{len(list(tmp_path.glob('day-*')))}.csv"
        path.write_text(
            HEADER + "".join(f"{record},0,3,0,0,8,S,,,\n" for record in records)
        )
        return daily_passenger_features(
            spark, "no tables are read", workspace.root, passengers_csv=str(path)
        )

    return load_daily_batch


@pytest.fixture
def table(spark, tables, workspace, monkeypatch) -> PassengerTable:
    """Backfill eight 30-year-old passengers with identical features, then make any model refit raise an error."""
    tables.add("passengers", *[{}] * 8)
    load_passenger_features(spark, tables.dir, workspace.root, forest=FOREST)
    monkeypatch.delattr(ForestParams, "fit_regressor")
    return PassengerTable(workspace)


def counts(table: PassengerTable) -> list[tuple]:
    return rows(table.group.read(), "age", "known_ages", "imputed_ages")


def test_daily_load_upserts_only_affected_keys_and_matches_full_rebuild(
    spark, medium_dir, tables, workspace
):
    pdf = daily_passenger_features(
        spark, medium_dir, workspace.root, forest=FOREST
    ).toPandas()
    table = PassengerTable(workspace)
    source_table = read_arrow(medium_dir, "passengers").sort_by("passenger_id")
    assert rows(table.group.read()) == rows(
        feature_rows(
            impute_ages(read_encoded_passengers(spark, medium_dir), table.age_model())
        )
    )

    backfill = source_table[: -math.ceil(len(source_table) / 10)]
    assert (
        (pdf.load_name == "backfill")
        == pdf.passenger_id.isin(backfill["passenger_id"].to_pylist())
    ).all()
    by_key = pdf.groupby(list(FEATURE_KEY))
    is_daily = pdf.load_name == "daily"
    assert (pdf.merged == by_key.passenger_id.transform("size")).all()
    daily_fraction = is_daily.groupby(by_key.ngroup()).transform("mean")
    assert (
        pdf.key_change
        == daily_fraction.map({0: "unchanged", 1: "inserted"}).fillna("updated")
    ).all()
    assert (
        pdf.key_change.nunique() == 3
        and pdf[pdf.imputed].groupby(list(AGE_INPUTS)).age.nunique().max() == 1
    )

    base_df, update_df = (
        spark.read.parquet(path) for path in table.group.table.paths()
    )
    assert rows(update_df, *FEATURE_KEY) == rows(
        spark.createDataFrame(pdf[is_daily][list(FEATURE_KEY)]).distinct()
    )
    tables.add_file("passengers", backfill)
    backfill_only_df = load_passenger_features(spark, tables.dir, forest=FOREST)
    assert rows(base_df, *backfill_only_df.columns) == rows(backfill_only_df)


def test_corrections_update_feature_key_and_are_idempotent(table, deliver, workspace):
    workspace.models.register(AGE_MODEL, ForestRegressor(None, AGE_INPUTS), {})
    result_df = deliver(",9,male", "40,10,male", "40,10,male", "30,11,unknown")
    assert rows(result_df, "passenger_id", "age", "merged", "key_change") == [
        (9, 30, 9, "updated"),
        (10, 40, 1, "inserted"),
    ]
    assert rows(workspace.table("unusable_passengers").read()) == [(11, "sex")]

    corrections = "41,10,male", "30,11,male", "30,1,male"
    deliver(*corrections)
    assert counts(table) == [(30, 9, 1), (41, 1, 0)]
    assert rows(workspace.table("unusable_passengers").read()) == [(11, None)]
    paths_before_rerun = table.group.table.paths(), table.by_id.table.paths()
    deliver(*corrections)
    assert (table.group.table.paths(), table.by_id.table.paths()) == paths_before_rerun


def test_load_interrupted_after_any_write_does_not_double_count(
    table, deliver, monkeypatch
):
    original_write = StoredTable._write
    for passenger_id, table_path in enumerate(
        ["passenger_changes_v1", "groups/passengers/v1", "passengers_by_id/v1"], 9
    ):

        def write_then_raise(
            self, *args, table_path=table_path, journal_paths=table._journal.paths()
        ):
            original_write(self, *args)
            if (
                self.folder.path.endswith(table_path)
                and table._journal.paths() != journal_paths
            ):
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "_write", write_then_raise)
            deliver(f"30,{passenger_id},male")
    deliver("30,9,male", "30,10,male", "30,11,male")
    assert counts(table) == [(30, 11, 0)]


def test_daily_load_without_backfill_raises_model_not_found(deliver):
    with pytest.raises(UnknownModel, match="no full load"):
        deliver("30,1,male")
