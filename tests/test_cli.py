"""Tests for the command-line interface."""

from datetime import date

import pytest

from featureyard import cli
from featureyard.workspace import Workspace
from tests.support import rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    for name, job in cli.get_all_jobs().items():
        assert (
            parser.parse_args([name.replace("_", "-"), "--data-dir", "tables"]).job
            is job
        )


def test_options_are_parsed_by_type():
    options = cli.build_parser().parse_args(
        ["daily-housing-features", "--data-dir", "x", "--run-date", "2023-01-02"]
    )
    assert (options.run_date, options.work_dir) == (date(2023, 1, 2), None)


def test_result_is_written_to_parquet_or_printed(spark, run, tables, tmp_path, capsys):
    tables.add(
        "raw_sales", dict(agency="Small"), dict(agency="Large"), dict(agency="Large")
    )
    run(
        "top-agencies",
        "--data-dir",
        tables.dir,
        "--places",
        1,
        "--output",
        tmp_path / "top",
    )
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == [("Large", 1, 2)]
    run("top-agencies", "--data-dir", tables.dir)
    assert "Small" in capsys.readouterr().out


def test_unknown_model_exits_with_error_message(run, small_dir):
    with pytest.raises(SystemExit, match="No model named 'survival_serving'"):
        run("survival-batch-inference", "--data-dir", small_dir, "--model-version", 3)


def test_grouped_options_are_passed_to_model(spark, run, small_dir, tmp_path):
    run(
        "train-numeric-price-model",
        "--data-dir",
        small_dir,
        "--work-dir",
        tmp_path,
        "--trees",
        2,
    )
    settings = Workspace(spark, str(tmp_path)).models.card("price_numeric")["settings"]
    assert (settings["trees"], settings["max_depth"]) == (2, 6)
