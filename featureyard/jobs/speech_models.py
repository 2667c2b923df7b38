"""Jobs that apply, compare and fine-tune pretrained speech models."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.functions.text import words
from featureyard.jobs.speech import PARTITIONED_WIDE_ROW_FORMAT, filter_valid_clips
from featureyard.models import speech_tuning
from featureyard.models.speech import FrameNetwork
from featureyard.models.speech_tuning import TrainingSchedule
from featureyard.plans import audio, transcripts
from featureyard.session import create_local_df
from featureyard.sources.files import Folder
from featureyard.sources.registry import UnknownModel
from featureyard.sources.tables import read_audio_table, read_table
from featureyard.workspace import Workspace

# Models are shipped to the executors, so limit how many are applied in one pass over the clips.
MODELS_PER_PASS = 16
TUNED_MODEL = "speech"
CHECKPOINTS = "speech_checkpoints"
# The default learning rate suits large pretrained models. These small models have large weights and need a higher one.
SMALL_MODEL_SCHEDULE = TrainingSchedule(learning_rate=0.003)

_SCORES_SCHEMA = "model_id bigint, model_name string, clips bigint, reference_words bigint, edits bigint, wer double, best boolean"
_CHECKPOINT_SCORES_SCHEMA = "train_step int, clips bigint, reference_words bigint, edits bigint, wer double, best boolean"


def load_speech_model(
    spark: SparkSession, data_dir: str, model_id: int | None = None
) -> tuple[int, FrameNetwork]:
    """Return ``(model_id, model)`` from ``speech_models``, defaulting to the latest model."""
    models_df = read_table(spark, data_dir, "speech_models")
    candidates_df = (
        models_df
        if model_id is None
        else models_df.filter(F.col("model_id") == model_id)
    )
    model_row = candidates_df.orderBy(F.desc("model_id")).first()
    if model_row is None:
        raise UnknownModel(
            "speech_models has no model"
            + ("" if model_id is None else f" with the id {model_id}")
        )
    return model_row.model_id, FrameNetwork.of(model_row)


def _save_model_for_executors(workspace: Workspace, model: FrameNetwork) -> Folder:
    """Save a model to a folder named by its content hash, unless it is already saved there."""
    digest = hashlib.sha256(
        repr(model.symbols).encode() + model.parameters().tobytes()
    ).hexdigest()
    folder = Folder(workspace.spark, f"{workspace.root}/supplied_models/{digest}")
    if not any(name.endswith(".json") for name in folder.names()):
        model.save(folder)
    return folder


def transcribe_clips(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    corpus: str = "voice_clips",
    model: audio.Transcriber | None = None,
    model_id: int | None = None,
    tuned_version: int | None = None,
    segments: int = 2,
) -> DataFrame:
    """Store transcripts of every valid clip in full (segment -1) and of its first five-second ``segments``.

    ``model_id`` selects a model from ``speech_models`` (the latest by default); a missing model raises an error.
    Alternatively, pass ``tuned_version`` to use a model from ``finetune_speech_model``, or ``model`` to use any
    transcriber of 16 kHz audio. In both cases the output ``model_id`` is null.
    """
    workspace = Workspace(spark, work_dir)
    if model is not None:
        model_id, model_folder = None, None
    elif tuned_version is not None:
        model_id = None
        model_folder = workspace.models.saved(FrameNetwork, TUNED_MODEL, tuned_version)
    else:
        model_id, base_model = load_speech_model(spark, data_dir, model_id)
        model_folder = _save_model_for_executors(workspace, base_model)

    clips_df = read_audio_table(spark, data_dir, corpus).select("clip_id", "audio")
    valid_df = filter_valid_clips(
        workspace, "transcripts", clips_df, audio.audio_rejection_reason()
    )
    full_clips_df = valid_df.withColumns(
        {"segment_no": F.lit(-1), "start_sample": F.lit(0)}
    )
    segments_df = (
        audio.segments(valid_df, first=segments).unionByName(full_clips_df)
        if segments
        else full_clips_df
    )
    segments_df = segments_df.drop("start_sample").withColumns(
        {
            "model_id": F.lit(model_id).cast("bigint"),
            "n_samples": audio.resampled_length(),
        }
    )
    if model_folder:
        transcribed_df = audio.transcribe_in_batches(
            audio.with_frames(segments_df), model_folder
        )
    else:
        transcribed_df = audio.transcribed(segments_df, model)
    return workspace.table("transcripts").publish(transcribed_df)


def evaluate_speech_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute every pretrained model's word error rate on the full test clips, and flag the best for serving.

    Clips with no audio or no words in their reference sentence are rejected. Ties go to the oldest model.
    """
    workspace = Workspace(spark, work_dir)
    test_df = read_audio_table(spark, data_dir, "voice_clips").filter(
        F.col("split_name") == "test"
    )
    valid_df = filter_valid_clips(
        workspace, "speech_model_scores", test_df, _rejection_reason()
    )

    models_df = read_table(spark, data_dir, "speech_models")
    scores = []
    pending_df = models_df
    while batch := pending_df.orderBy("model_id").take(MODELS_PER_PASS):
        transcribed_df = audio.transcribe_with_models(
            valid_df.select("audio", "sentence"), list(map(FrameNetwork.of, batch))
        )
        wer_df = transcripts.compute_word_error_rates(
            transcripts.count_word_edits(transcribed_df), ["model_no"]
        )
        scores += [
            (batch[index].model_id, batch[index].model_name, *metrics)
            for index, *metrics in wer_df.collect()
        ]
        pending_df = models_df.filter(F.col("model_id") > batch[-1].model_id)

    ranked = sorted(scores, key=lambda score: (score[-1], score[0]))
    scores_df = create_local_df(
        spark,
        [(*score, rank == 0) for rank, score in enumerate(ranked)],
        _SCORES_SCHEMA,
    )
    return workspace.table("speech_model_scores").publish(scores_df.coalesce(1))


def finetune_speech_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_id: int | None = None,
    schedule: TrainingSchedule = SMALL_MODEL_SCHEDULE,
) -> DataFrame:
    """Fine-tune both layers of a pretrained model on the train and validation clips, and register the best checkpoint.

    Features and labels are stored first, partitioned by split. Every checkpoint is saved, reloaded and evaluated by
    word error rate on the test clips, which never influence the weights. Step 0 is the base model, and ties go to
    the earliest step. Without test clips, the result is empty and the last checkpoint is registered. The mean loss
    over each ``log_steps`` interval is written to ``speech_training_loss``.
    """
    workspace = Workspace(spark, work_dir)
    model_id, base_model = load_speech_model(spark, data_dir, model_id)
    clips_df = audio.corpus_splits(read_audio_table(spark, data_dir, "voice_clips"))
    labelled_df = speech_tuning.with_labels(
        audio.with_frames(
            filter_valid_clips(
                workspace, "voice_features", clips_df, _rejection_reason()
            )
        ),
        base_model.symbols,
    )
    features_df = workspace.table(
        "voice_features", layout=PARTITIONED_WIDE_ROW_FORMAT
    ).publish(labelled_df)
    train_df, test_df = (
        features_df.filter(F.col("split_name") == name) for name in ("train", "test")
    )

    scores, losses, checkpoints = {}, {}, {}
    for step, model, latest_losses in speech_tuning.fine_tune(
        base_model, train_df, schedule
    ):
        losses |= latest_losses
        _publish_losses(workspace, losses, schedule)
        settings = {"model_id": model_id, "train_step": step, **schedule._asdict()}
        version = workspace.models.register(CHECKPOINTS, model, {}, settings)
        transcribed_df = audio.transcribe_in_batches(
            test_df, workspace.models.saved(FrameNetwork, CHECKPOINTS, version)
        )
        metrics = transcripts.compute_word_error_rates(
            transcripts.count_word_edits(transcribed_df), []
        ).first()
        checkpoints[step] = model, {"wer": metrics.wer}, settings
        workspace.report(
            "speech_checkpoint", version=version, train_step=step, wer=metrics.wer
        )
        if metrics.clips:
            scores[step] = metrics

    best_step = min(scores, key=lambda step: scores[step].wer, default=max(checkpoints))
    version = workspace.models.register(TUNED_MODEL, *checkpoints[best_step])
    workspace.report(
        "finetune_speech_model",
        version=version,
        train_step=best_step,
        **checkpoints[best_step][1],
    )
    scores_df = create_local_df(
        spark,
        [(step, *metrics, step == best_step) for step, metrics in scores.items()],
        _CHECKPOINT_SCORES_SCHEMA,
    )
    return workspace.table("speech_tuning_scores").publish(scores_df.coalesce(1))


def _publish_losses(
    workspace: Workspace, losses: dict[int, float], schedule: TrainingSchedule
) -> None:
    log_step = F.least(
        F.ceil(F.col("step") / schedule.log_steps) * schedule.log_steps,
        F.lit(schedule.steps),
    )
    losses_df = create_local_df(
        workspace.spark, losses.items(), "step int, loss double"
    ).coalesce(1)
    mean_losses_df = losses_df.groupBy(log_step.cast("int").alias("train_step")).agg(
        F.avg("loss").alias("loss")
    )
    workspace.table("speech_training_loss").publish(mean_losses_df)


def _rejection_reason() -> Column:
    no_words = F.when(
        F.coalesce(F.size(words(F.col("sentence"))), F.lit(0)) <= 0, "no_words"
    )
    return F.coalesce(audio.audio_rejection_reason(), no_words)


JOBS = (transcribe_clips, evaluate_speech_models, finetune_speech_model)
