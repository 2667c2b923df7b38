"""Smoke tests that run every job on empty tables and on rows whose nullable columns are all null."""

from contextlib import nullcontext

import pytest
from pyspark.sql.types import StructType

from featureyard.cli import get_all_jobs
from featureyard.sources.registry import UnknownModel
from featureyard.sources.tables import SCHEMAS
from tests.support import InputTables

# Non-nullable columns, in addition to each table's ID column.
REQUIRED_COLUMNS = {
    "raw_sales": ["file_no", "link"],
    "search_pages": ["district", "page_no", "fetched_at", "http_status"],
    "listing_pages": ["listing_path", "fetched_at", "http_status"],
    "gazetteer": ["street_name", "street_no"],
    "valuation_requests": ["requested_at"],
    "prediction_log": ["logged_text", "model_version"],
    "flowers": ["feed", "measured_at"],
    "speech_clips": ["split_name"],
    "voice_clips": ["split_name"],
    "speech_models": [
        "model_name",
        "symbols",
        "hidden_weights",
        "hidden_bias",
        "output_weights",
        "output_bias",
    ],
    "speech_evals": ["run_name", "train_step", "clip_id"],
    "guess_rounds": ["played_at"],
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory, run_ahead):
    inputs = {
        content: InputTables(tmp_path_factory.mktemp("sparse"))
        for content in ("no rows", "only nulls")
    }
    inputs["only nulls"].add("macro_series", dict(series_name="gdp"))
    for name in SCHEMAS.keys() - {"macro_series"}:
        nullable_columns = set(StructType.fromDDL(SCHEMAS[name]).names[1:]) - set(
            REQUIRED_COLUMNS.get(name, [])
        )
        inputs["only nulls"].add(name, dict.fromkeys(nullable_columns))
    return run_ahead(
        lambda name, content: get_all_jobs()[name](
            spark, inputs[content].dir
        ).collect(),
        "name",
        "content",
    )


@pytest.mark.parametrize("content", ["no rows", "only nulls"])
@pytest.mark.parametrize("name", get_all_jobs())
def test_job_runs(runs, name, content):
    is_model_missing = (
        name in ("transcribe_clips", "finetune_speech_model") and content == "no rows"
    )
    with pytest.raises(UnknownModel) if is_model_missing else nullcontext():
        runs[name, content].result()
