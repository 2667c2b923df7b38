"""Tests for speech jobs on a file of synthetic clips whose single row group is too large for the heap."""

import numpy as np
import pyarrow as pa
import pytest

from featureyard.jobs import speech_models
from featureyard.models.speech_tuning import TrainingSchedule
from featureyard.sources.tables import read_audio_table
from tests.support import InputTables, rows

CLIPS, SAMPLES = 600, 200_000


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a corpus where only the first two clips have a valid sampling rate; the rest are read but not processed."""
    samples = pa.array([np.zeros(SAMPLES, np.float32)])
    rates = [pa.array([16000 * (clip_id < 2)], pa.int32()) for clip_id in range(CLIPS)]
    audio_chunks = [
        pa.StructArray.from_arrays([samples, rate], ["samples", "sampling_rate"])
        for rate in rates
    ]
    tables = InputTables(tmp_path_factory.mktemp("corpus"))
    tables.add("speech_models", {})
    tables.add_file(
        "voice_clips",
        pa.table(
            {
                "clip_id": range(CLIPS),
                "split_name": ["test", "train"] * (CLIPS // 2),
                "audio": pa.chunked_array(audio_chunks),
                "sentence": ["a"] * CLIPS,
            }
        ),
    )
    return tables.dir


def test_read_audio_table_inherits_session_config_without_modifying_it(spark, corpus):
    original_conf = spark.conf.getAll
    session = read_audio_table(spark, corpus, "voice_clips").sparkSession
    assert spark.conf.getAll == original_conf
    assert (
        session.conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )


def test_evaluation_handles_large_row_group(spark, corpus):
    assert rows(
        speech_models.evaluate_speech_models(spark, corpus), "clips", "edits"
    ) == [(1, 0)]


def test_transcription_handles_large_row_group(spark, corpus, workspace):
    result_df = speech_models.transcribe_clips(spark, corpus, workspace.root)
    expected = [
        (clip_id, segment_no, "a") for clip_id in (0, 1) for segment_no in (-1, 0, 1)
    ]
    assert (
        rows(result_df, "clip_id", "segment_no", "transcript") == expected
        and result_df.sparkSession is spark
    )
    assert workspace.table("transcripts_refused").read().count() == CLIPS - 2


def test_finetuning_handles_large_row_group(spark, corpus):
    scores_df = speech_models.finetune_speech_model(
        spark, corpus, schedule=TrainingSchedule(steps=2, warmup_steps=1)
    )
    assert rows(scores_df, "train_step", "clips", "edits") == [(0, 1, 0), (2, 1, 0)]
