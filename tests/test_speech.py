"""Tests for the speech corpus, speech models and guessing game. All audio and text is synthetic."""

import math

import numpy as np
import pytest

from featureyard.jobs import speech, speech_models
from featureyard.kernels.sound import resample
from featureyard.plans import audio
from featureyard.sources.files import Folder
from featureyard.sources.registry import UnknownModel
from featureyard.sources.vocabulary import Vocabulary
from tests import brute_force
from tests.support import assert_same_rows, collect_column, read_arrow, rows

PREFIX_TOKEN_IDS = "50258,50273,50359,50363"


def clip(samples, sampling_rate, **fields) -> dict:
    return dict(audio=dict(samples=samples, sampling_rate=sampling_rate), **fields)


def generate_noise(length: int) -> np.ndarray:
    return np.random.default_rng(length).uniform(-1, 1, length).astype(np.float32)


@pytest.fixture(scope="module")
def encoding():
    return Vocabulary().load()


def test_splits_keep_clips_without_audio_and_load_independently(
    spark, tables, workspace
):
    tables.add(
        "speech_clips",
        clip([0.5, None, math.nan, -math.inf, -1], 8000, split_name="validation"),
        clip([], None, split_name="test"),
        dict(audio=None, sentence=None),
        dict(split_name="Train"),
    )
    assert rows(speech.store_speech_splits(spark, tables.dir, workspace.root)) == [
        (1, "train", "hej du", 8000, 5, 1.25),
        (2, "test", "hej du", None, 0, 0.0),
        (3, "train", None, None, None, None),
    ]
    test_df = speech.load_split(workspace, "speech_splits", "test")
    assert (
        sorted(test_df.columns) == ["audio", "clip_id", "sentence", "split_name"]
        and test_df.count() == 1
    )


def test_stores_resampled_clips_and_rejects_invalid_clips(spark, tables, workspace):
    tables.add(
        "speech_clips",
        clip(generate_noise(1000), 44_100),
        clip([0.25, None, math.inf], 16_000),
        clip([0] * 9, 8000),
        clip([], 8000),
        clip([1], 0),
        dict(audio=None),
    )
    reference = brute_force.resample(generate_noise(1000), 44_100)
    assert rows(speech.resample_clips(spark, tables.dir, workspace.root)) == [
        (
            1,
            44_100,
            363,
            pytest.approx(np.sqrt(np.mean(reference**2)), rel=1e-3),
            pytest.approx(reference[181], abs=1e-3),
        ),
        (2, 16_000, 3, pytest.approx(0.25 / math.sqrt(3)), 0),
        (3, 8000, 18, 0, 0),
    ]
    stored_audio = collect_column(workspace.table("resampled_clips").read(), "audio")
    assert stored_audio[0].samples == pytest.approx(reference, abs=1e-3) and tuple(
        stored_audio[1]
    ) == ([0.25, 0, 0], 16_000)
    assert rows(workspace.table("resampled_clips_refused").read()) == [
        (4, "no_samples"),
        (5, "no_rate"),
        (6, "no_samples"),
    ]


def test_segments_cover_ten_seconds_without_padding(spark, tables):
    tables.add(
        "speech_clips",
        clip(range(25), 2),
        clip([1, 1, 1, 1, math.nan], 1),
        clip([1] * 6, 1),
        clip([3], 2**31 - 1),
    )
    assert rows(speech.segment_clips(spark, tables.dir)) == [
        (1, 0, 0, 10, 0, 9, 285),
        (1, 1, 10, 10, 10, 19, 2185),
        (2, 0, 0, 5, 1, 0, 4),
        (3, 0, 0, 5, 1, 1, 5),
        (3, 1, 5, 1, 1, 1, 1),
        (4, 0, 0, 1, 3, 3, 9),
    ]


def test_log_mel_matches_reference_and_rejects_other_sampling_rates(
    spark, tables, workspace
):
    tables.add(
        "speech_clips",
        clip(generate_noise(1000), 16_000),
        clip(generate_noise(10), 48_000),
    )
    reference = brute_force.log_mel(generate_noise(1000))
    bands = np.array(rows(speech.log_mel_features(spark, tables.dir, workspace.root)))
    expected = [
        [1, band, values.max(), values.mean(), values[:7].mean()]
        for band, values in enumerate(reference)
    ]
    np.testing.assert_allclose(bands, expected, atol=1e-6)
    assert rows(workspace.table("log_mel_refused").read()) == [(2, "other_rate")]


def test_stores_full_feature_matrices_by_split(spark, tables, workspace):
    tables.add(
        "speech_clips",
        clip(generate_noise(900), 48_000, split_name="test"),
        clip([0, 0], 8000, sentence=""),
        dict(sentence=None),
    )
    reference = brute_force.log_mel(brute_force.resample(generate_noise(900), 48_000))
    summary_df = speech.build_speech_features(spark, tables.dir, workspace.root)
    assert rows(summary_df.drop("label_ids")) == [
        (
            1,
            "test",
            300,
            pytest.approx(reference.max(), abs=1e-3),
            pytest.approx(reference[:60, :2].mean(), abs=1e-3),
        ),
        (2, "train", 4, -1.5, -1.5),
    ]
    assert collect_column(summary_df, "label_ids")[1] == f"{PREFIX_TOKEN_IDS},50257"
    (features,) = collect_column(speech.load_features(workspace, "test"), "features")
    np.testing.assert_allclose(features, reference, atol=0.01)
    assert rows(workspace.table("speech_features_refused").read()) == [
        (3, "no_sentence")
    ]


def test_tokenization_round_trip_preserves_sentences(spark, tables):
    sentences = ["Två  ord\n", " e\u0301 🙂", "<|endoftext|>", "lång " * 5000, ""]
    tables.add("speech_clips", *[dict(sentence=text) for text in [*sentences, None]])
    *encoded, null_row = rows(speech.tokenize_sentences(spark, tables.dir))
    assert null_row == (6, None, None) and encoded[-1] == (
        5,
        f"{PREFIX_TOKEN_IDS},50257",
        5,
    )
    tables.add(
        "speech_evals",
        *[dict(pred_ids=list(map(int, ids.split(",")))) for _, ids, _ in encoded],
    )
    expected = [
        (clip_id, text, token_count - 5)
        for (clip_id, _, token_count), text in zip(encoded, sentences)
    ]
    assert rows(speech.decode_predictions(spark, tables.dir)) == expected


def test_decodes_multi_token_characters_and_replaces_invalid_utf8(
    spark, tables, encoding
):
    first, second = (
        encoding.encode_single_token(bytes([byte])) for byte in "å".encode()
    )
    token_sequences = [[first, -100, None, 50256, second], [second, first], None]
    tables.add("speech_evals", *[dict(pred_ids=ids) for ids in token_sequences])
    assert rows(speech.decode_predictions(spark, tables.dir)) == [
        (1, "å", 2),
        (2, "\ufffd\ufffd", 2),
        (3, "", 0),
    ]


def test_drops_start_token_only_if_every_sequence_in_batch_has_it(
    spark, tables, encoding
):
    sentences = ["a", *[""] * 7, "", None]
    tables.add(
        "speech_clips",
        *[dict(split_name="test", sentence=text) for text in sentences],
        dict(sentence=None),
    )
    padded = rows(speech.pad_label_batches(spark, tables.dir))
    assert padded[:2] == [
        (
            1,
            "test",
            0,
            f"50273,50359,50363,{encoding.encode_single_token('a')},50257",
            5,
            0,
        ),
        (2, "test", 0, "50273,50359,50363,50257,-100", 5, 1),
    ]
    assert padded[8:] == [
        (9, "test", 1, f"{PREFIX_TOKEN_IDS},50257", 5, 0),
        (10, "test", 1, "-100,-100,-100,-100,-100", 5, 5),
        (11, "train", 0, "", 0, 0),
    ]


def test_word_errors_match_brute_force(spark, medium_dir, encoding):
    sentences = dict(
        zip(
            *read_arrow(medium_dir, "speech_clips")
            .select(["clip_id", "sentence"])
            .to_pydict()
            .values()
        )
    )
    expected = {}
    for eval_row in (
        read_arrow(medium_dir, "speech_evals").sort_by("eval_id").to_pylist()
    ):
        reference = (sentences.get(eval_row["clip_id"]) or "").split()
        tokens = [
            token for token in eval_row["pred_ids"] or [] if token in range(50256)
        ]
        hypothesis = (
            b"".join(encoding.decode_tokens_bytes(tokens))
            .decode(errors="replace")
            .split()
        )
        if reference:
            key = eval_row["run_name"], eval_row["train_step"], eval_row["clip_id"]
            expected[key] = (
                *key,
                len(reference),
                len(hypothesis),
                brute_force.word_edits(reference, hypothesis),
            )
    assert_same_rows(
        rows(speech.clip_word_errors(spark, medium_dir)), expected.values()
    )


def test_wer_is_micro_averaged_and_ties_prefer_earlier_checkpoint(
    spark, tables, workspace, encoding
):
    tables.add(
        "speech_clips", dict(sentence="a b c d"), dict(sentence="f"), dict(sentence=" ")
    )
    predictions = [
        (1, "superseded"),
        (1, "a x c d e"),
        (2, "f"),
        (3, "no words"),
        (9, "no clip"),
    ]
    for step in (2000, 1000):
        tables.add(
            "speech_evals",
            *[
                dict(train_step=step, clip_id=clip_id, pred_ids=encoding.encode(text))
                for clip_id, text in predictions
            ],
        )
    scores_df = speech.evaluate_speech_checkpoints(spark, tables.dir, workspace.root)
    assert rows(scores_df) == [
        ("a", 1000, 2, 5, 2, 40.0, True),
        ("a", 2000, 2, 5, 2, 40.0, False),
    ]
    assert workspace.last_report("evaluate_speech_checkpoints") == {
        "outputs": 8,
        "without_sentence": 4,
    }
    assert collect_column(
        workspace.table("best_speech_checkpoints").read(), "train_step"
    ) == [1000]


def test_guess_scores_count_duplicate_words_and_are_truncated(spark, tables):
    words = list(map(str, range(100)))
    rounds = [
        dict(round_id=1, actual_text="ja nej", guess_1=" Ja ja JA\n", guess_2="ja,"),
        dict(
            round_id=2,
            actual_text=" ".join(words),
            guess_1=" ".join(words[:28]),
            guess_2=" ".join(words[:29]),
        ),
        dict(round_id=3, actual_text=None, guess_1="x", guess_2=""),
        dict(
            round_id=4,
            actual_text=" ".join(map(str, range(200_000))),
            guess_1="7 x 19 7 " * 100_000,
            guess_2=None,
        ),
    ]
    tables.add("guess_rounds", *rounds, *rounds)
    assert rows(speech.judge_guess_rounds(spark, tables.dir)) == [
        (1, 2, 150, 0, "player_1"),
        (2, 100, 28, 28, "draw"),
        (3, 1, 0, 100, "player_2"),
        (4, 200_000, 150, 0, "player_1"),
    ]


def test_supplied_model_receives_every_segment_at_16_khz(spark, tables):
    class SampleCounter:
        def start(self):
            return lambda waveform: str(len(waveform))

    tables.add("speech_clips", clip(generate_noise(16 * 8000), 8000), clip([], 8000))
    transcripts_df = speech_models.transcribe_clips(
        spark, tables.dir, corpus="speech_clips", model=SampleCounter(), segments=9
    )
    assert collect_column(transcripts_df, "transcript", by="segment_no") == [
        "256000",
        "80000",
        "80000",
        "80000",
        "16000",
    ]


def test_batched_transcription_matches_per_clip_transcription(spark, medium_dir):
    model_id, model = speech_models.load_speech_model(spark, medium_dir)
    transcribe, expected = model.start(), []
    for row in read_arrow(medium_dir, "voice_clips").to_pylist():
        samples, rate = (row["audio"] or dict.fromkeys("ab")).values()
        segments = (
            [samples, samples[: 5 * rate], samples[5 * rate : 10 * rate]]
            if samples and rate
            else []
        )
        for segment_no, segment in enumerate(filter(None, segments), -1):
            waveform = resample(np.array(segment), rate)
            expected.append(
                (
                    row["clip_id"],
                    segment_no,
                    model_id,
                    len(waveform),
                    transcribe(waveform),
                )
            )
    assert rows(speech_models.transcribe_clips(spark, medium_dir)) == sorted(expected)


def test_workers_load_model_from_saved_path(spark, tables, tmp_path):
    tables.add("speech_models", {})
    model_folder = Folder(spark, str(tmp_path / "a model"))
    silence_df = spark.range(70, numPartitions=2).selectExpr(
        "unhex(repeat('00', 640)) AS frames"
    )
    transcripts_df = audio.transcribe_in_batches(silence_df, model_folder)
    speech_models.load_speech_model(spark, tables.dir)[1].save(model_folder)
    assert rows(transcripts_df) == [("a",)] * 70


def test_unknown_model_id_raises_model_not_found(spark, small_dir):
    with pytest.raises(UnknownModel, match="no model with the id 99"):
        speech_models.transcribe_clips(spark, small_dir, model_id=99)


def test_transcribes_audio_beyond_first_thirty_seconds(spark, tables):
    tables.add(
        "speech_models",
        dict(symbols=["a", " "], hidden_weights=[1] * 80, output_bias=[0, 1]),
    )
    tables.add(
        "voice_clips",
        clip(
            np.concatenate(
                [generate_noise(8000), np.zeros(31 * 16_000), generate_noise(8000)]
            ),
            16_000,
        ),
    )
    assert (
        collect_column(
            speech_models.transcribe_clips(spark, tables.dir),
            "transcript",
            by="segment_no",
        )[0]
        == "a a"
    )


def test_evaluates_models_on_test_split_transcripts(spark, medium_dir):
    clips = read_arrow(medium_dir, "voice_clips").drop_columns("audio").to_pylist()
    references = {
        row["clip_id"]: (row["sentence"] or "").split()
        for row in clips
        if row["split_name"] == "test"
    }
    scores = sorted(speech_models.evaluate_speech_models(spark, medium_dir).collect())
    for score in scores:
        transcripts_df = speech_models.transcribe_clips(
            spark, medium_dir, model_id=score.model_id
        ).filter("segment_no = -1")
        pairs = [
            (references[clip_id], text.split())
            for clip_id, text in rows(transcripts_df, "clip_id", "transcript")
            if references.get(clip_id)
        ]
        word_count = sum(len(pair[0]) for pair in pairs)
        edit_count = sum(brute_force.word_edits(*pair) for pair in pairs)
        assert score[2:6] == (
            len(pairs),
            word_count,
            edit_count,
            pytest.approx(100 * edit_count / word_count),
        )
    assert [score.best for score in scores] == [False, True] and scores[1].wer < 60


def test_evaluation_prefers_older_model_on_tie_and_rejects_invalid_clips(
    spark, tables, workspace, monkeypatch
):
    monkeypatch.setattr(speech_models, "MODELS_PER_PASS", 2)
    tables.add("speech_models", dict(output_bias=[0, 9]), {}, {})
    tables.add(
        "voice_clips",
        {},
        dict(sentence="A a"),
        dict(sentence=" "),
        clip([], 8000),
        dict(split_name="Test"),
    )
    scores_df = speech_models.evaluate_speech_models(spark, tables.dir, workspace.root)
    assert rows(scores_df, "model_id", "clips", "edits", "best") == [
        (1, 2, 3, False),
        (2, 2, 1, True),
        (3, 2, 1, False),
    ]
    assert rows(workspace.table("speech_model_scores_refused").read()) == [
        (3, "no_words"),
        (4, "no_samples"),
    ]
