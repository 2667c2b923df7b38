"""Tests for forced alignment and speech model fine-tuning. All sentences are synthetic."""

from itertools import combinations

import numpy as np
import pytest

from featureyard.jobs import speech_models
from featureyard.kernels.alignment import align, encode_sentence
from featureyard.kernels.descent import adam_step, loss_and_gradient
from featureyard.models import speech_tuning
from featureyard.models.speech import FrameNetwork, stored_frames
from featureyard.models.speech_tuning import (
    TrainingSchedule,
    shuffled_batches,
    fine_tune,
)
from featureyard.session import create_local_df
from tests import brute_force
from tests.support import collect_column, read_arrow, rows


def create_random_network() -> FrameNetwork:
    rng = np.random.default_rng(0)
    return FrameNetwork(
        ["a", "b", " "],
        *[rng.normal(0, 0.3, shape) for shape in [(5, 80), 5, (3, 5), 3]],
    )


def test_encode_sentence_normalizes_text_and_separates_repeated_letters():
    symbols = ["", " ", "l", "å"]
    assert [
        symbols[symbol_id] for symbol_id in encode_sentence("Åll,\n ? l", symbols)
    ] == [" ", "å", "l", "", "l", " ", "l", " "]
    assert encode_sentence("?", symbols) == [1]


@pytest.mark.parametrize("seed", range(5))
def test_alignment_matches_brute_force_best_path(seed):
    logits = np.random.default_rng(seed).normal(0, 2, (9, 3))
    symbol_ids = [0, 2, 1, 0]
    posteriors = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    scaled_likelihoods = posteriors / posteriors.mean(axis=0)
    paths = [
        np.repeat(symbol_ids, np.diff([0, *boundaries, 9]))
        for boundaries in combinations(range(1, 9), 3)
    ]
    assert (
        align(logits, symbol_ids).tolist()
        == max(
            paths, key=lambda path: scaled_likelihoods[range(9), path].prod()
        ).tolist()
    )
    assert not len(align(logits[:3], symbol_ids)) and not len(align(logits, []))


def test_gradient_matches_finite_differences():
    model = create_random_network()
    rng = np.random.default_rng(1)
    frames = rng.normal(size=(30, 80))
    labels = rng.integers(0, 3, 30)

    def compute_loss(perturbation):
        logits = model.with_parameters(model.parameters() + perturbation).scores(frames)
        return np.mean(np.logaddexp.reduce(logits, axis=1) - logits[range(30), labels])

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(model.parameters()))
    ]
    actual_loss, gradient = loss_and_gradient(model.layers, frames, labels)
    assert actual_loss == pytest.approx(compute_loss(0)) and gradient == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_learning_rate_warms_up_and_decays():
    assert [
        TrainingSchedule(6, 2, learning_rate=4).rate_at(step) for step in range(1, 7)
    ] == [2, 4, 4, 3, 2, 1]


def test_each_epoch_reshuffles_and_uses_every_clip_once(spark):
    batches = [[] for _ in range(7)]
    for step, clip_id in rows(
        shuffled_batches(spark.range(37).toDF("clip_id"), TrainingSchedule(steps=7))
    ):
        batches[step - 1].append(clip_id)
    assert (
        list(map(len, batches)) == [16, 16, 5, 16, 16, 5, 16]
        and batches[0] != batches[3] != batches[6]
    )
    assert (
        sorted(np.concatenate(batches[:3]))
        == sorted(np.concatenate(batches[3:6]))
        == list(range(37))
    )


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 30_000])
def test_fine_tuning_matches_sequential_training_regardless_of_task_count(
    spark, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(speech_tuning, "BYTES_PER_TASK", bytes_per_task)
    rng = np.random.default_rng(2)
    schedule = TrainingSchedule(7, 2, 3, 0.05, checkpoint_steps=4)
    clips = [
        (
            clip_id,
            rng.normal(size=(9 + clip_id, 80)).astype("<f4").tobytes(),
            [2, clip_id % 2, 2],
        )
        for clip_id in range(8)
    ]
    clips_df = create_local_df(
        spark, clips, "clip_id bigint, frames binary, labels array<int>"
    )
    batch_assignments = rows(shuffled_batches(clips_df, schedule))

    model = aligner = create_random_network()
    optimizer_state = np.outer([1, 0, 0], model.parameters())
    losses = {}
    for step in range(1, 8):
        batch = [
            (stored_frames(clips[clip_id][1]), clips[clip_id][2])
            for batch_step, clip_id in batch_assignments
            if batch_step == step
        ]
        labels = np.concatenate(
            [align(aligner.scores(frames), symbol_ids) for frames, symbol_ids in batch]
        )
        losses[step], gradient = loss_and_gradient(
            model.layers, np.vstack([frames for frames, _ in batch]), labels
        )
        adam_step(optimizer_state, gradient, step, schedule.rate_at(step))
        model = model.with_parameters(optimizer_state[0].copy())
        aligner = model if step == 4 else aligner

    start, middle, end = fine_tune(create_random_network(), clips_df, schedule)
    assert (start.step, middle.step, end.step) == (
        0,
        4,
        7,
    ) and middle.losses | end.losses == pytest.approx(losses)
    assert end.model.parameters() == pytest.approx(model.parameters(), abs=1e-6)
    assert all(
        (before != after).any()
        for before, after in zip(start.model.layers, end.model.layers)
    )


def test_registered_model_lowers_wer_on_held_out_clips(spark, medium_dir, workspace):
    scores = sorted(
        speech_models.finetune_speech_model(spark, medium_dir, workspace.root).collect()
    )
    (best,) = [row for row in scores if row.best]
    assert [row.train_step for row in scores] == [0, 1000, 2000, 3000, 4000]
    assert (
        best == min(scores, key=lambda row: row.wer) and best.wer < 0.75 * scores[0].wer
    )
    assert (
        scores[0][1:5]
        == max(speech_models.evaluate_speech_models(spark, medium_dir).collect())[2:6]
    )
    assert workspace.models.versions(speech_models.CHECKPOINTS) == [1, 2, 3, 4, 5]
    assert workspace.models.card(speech_models.TUNED_MODEL)["metrics"] == {
        "wer": best.wer
    }
    loss_df = workspace.table("speech_training_loss").read()
    assert (
        collect_column(loss_df, "train_step") == list(range(25, 4001, 25))
        and collect_column(loss_df, "loss")[-1] < collect_column(loss_df, "loss")[0]
    )

    clips = read_arrow(medium_dir, "voice_clips").drop_columns("audio").to_pylist()
    references = {
        row["clip_id"]: (row["sentence"] or "").split()
        for row in clips
        if row["split_name"] == "test"
    }
    transcripts_df = speech_models.transcribe_clips(
        spark, medium_dir, workspace.root, tuned_version=1
    ).filter("segment_no = -1")
    pairs = [
        (references[clip_id], text.split())
        for clip_id, text in rows(transcripts_df, "clip_id", "transcript")
        if references.get(clip_id)
    ]
    assert sum(brute_force.word_edits(*pair) for pair in pairs) == best.edits


def test_keeps_base_model_without_valid_training_clips(spark, tables, workspace):
    too_short_clip = dict(
        split_name="train",
        sentence="a " * 50,
        audio=dict(samples=[0.5] * 200, sampling_rate=16_000),
    )
    tables.add("speech_models", {})
    tables.add(
        "voice_clips", {}, too_short_clip, dict(split_name="train", sentence=None)
    )
    scores_df = speech_models.finetune_speech_model(spark, tables.dir, workspace.root)
    assert rows(scores_df, "train_step", "edits", "best") == [
        (step, 0, step == 0) for step in range(0, 4001, 1000)
    ]
    assert rows(workspace.table("voice_features_refused").read()) == [(3, "no_words")]
