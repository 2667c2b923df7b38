"""Fine-tune all layers of a speech model with Viterbi training.

Spark shuffles the corpus into one mini-batch per step and reads only the clips in those batches. At each checkpoint
the model force-aligns the clips with their transcripts in parallel, producing a label for every frame. Optimiser steps
are sequential, so they run in chunks, one task per chunk. Each task receives only the clips for its own steps, so its
input is bounded regardless of corpus size, and passes the weights and optimiser state to the next task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.kernels.alignment import align, encode_sentence
from featureyard.kernels.descent import adam_step, loss_and_gradient
from featureyard.models.speech import FrameNetwork, stored_frames
from featureyard.operators.batches import convert_columns
from featureyard.operators.ordering import number_rows
from featureyard.operators.splits import SEED
from featureyard.session import checkpoint

# Approximate bytes of frames per task, which sets the number of steps per task. Does not affect the trained model.
BYTES_PER_TASK = 128 << 20


class TrainingSchedule(NamedTuple):
    """Training settings, with linear learning rate warm-up followed by linear decay to 0."""

    steps: int = 4000
    warmup_steps: int = 500
    batch_clips: int = 16
    learning_rate: float = 0.00001
    checkpoint_steps: int = 1000
    log_steps: int = 25
    seed: int = SEED

    def rate_at(self, step: int) -> float:
        if step <= self.warmup_steps:
            return self.learning_rate * step / self.warmup_steps
        return (
            self.learning_rate
            * (self.steps + 1 - step)
            / (self.steps - self.warmup_steps)
        )


class Checkpoint(NamedTuple):
    """The model after ``step`` updates, and the training loss of each step since the previous checkpoint."""

    step: int
    model: FrameNetwork
    losses: dict[int, float]


def with_labels(clips: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Add a ``labels`` column with each ``sentence`` encoded as symbol ids."""

    def encode_batch(sentences: pa.Array) -> list[list[int]]:
        return [
            encode_sentence(sentence, symbols) for sentence in sentences.to_pylist()
        ]

    return convert_columns(
        clips.withColumn("labels", F.col("sentence")),
        ["labels"],
        "labels array<int>",
        encode_batch,
    )


def shuffled_batches(clips: DataFrame, schedule: TrainingSchedule) -> DataFrame:
    """Assign clips to mini-batches as (``step``, ``clip_id``) rows.

    Clips are reshuffled every epoch, and the last batch of an epoch may be partial.
    """
    num_clips = max(clips.count(), 1)
    steps_per_epoch = math.ceil(num_clips / schedule.batch_clips)
    epochs = F.explode(
        F.sequence(F.lit(0), F.lit(max(schedule.steps - 1, 0) // steps_per_epoch))
    )
    clip_epochs = clips.select("clip_id", epochs.alias("pass"))
    hashed = clip_epochs.withColumn(
        "draw", F.xxhash64(F.lit(schedule.seed), "pass", "clip_id")
    )
    batch_index = F.floor((F.col("visit") - 1) % num_clips / schedule.batch_clips)
    step = (F.col("pass") * steps_per_epoch + batch_index + 1).alias("step")
    numbered = number_rows(hashed, ["pass", "draw", "clip_id"], "visit")
    return numbered.select(step, "clip_id").filter(F.col("step") <= schedule.steps)


def fine_tune(
    model: FrameNetwork, clips: DataFrame, schedule: TrainingSchedule
) -> Iterator[Checkpoint]:
    """Train on clips with ``frames`` and ``labels``, yielding the initial model as step 0 and then each checkpoint.

    A clip that is too short for its transcript cannot be aligned and is dropped from its batch. A step with an empty
    batch is a no-op.
    """
    yield Checkpoint(0, model, {})
    # Small enough to broadcast: at most ``steps * batch_clips`` ids.
    clip_steps = (
        shuffled_batches(clips, schedule)
        .groupBy("clip_id")
        .agg(F.collect_list("step").alias("steps"))
    )
    train_clips = checkpoint(
        clips.select("clip_id", "frames", "labels").join(
            F.broadcast(clip_steps), "clip_id"
        )
    )
    clip_bytes = F.length("frames").cast("bigint")
    unique_bytes, total_bytes = train_clips.agg(
        F.sum(clip_bytes), F.sum(clip_bytes * F.size("steps"))
    ).first()
    chunk_size = (
        schedule.steps
        if (unique_bytes or 0) <= BYTES_PER_TASK
        else max(schedule.steps * BYTES_PER_TASK // total_bytes, 1)
    )

    state = np.outer([1, 0, 0], model.parameters())
    for completed in range(0, schedule.steps, schedule.checkpoint_steps):
        steps, losses = (
            range(
                completed + 1,
                min(completed + schedule.checkpoint_steps, schedule.steps) + 1,
            ),
            {},
        )
        for chunk in (
            steps[offset : offset + chunk_size]
            for offset in range(0, len(steps), chunk_size)
        ):
            state, chunk_losses = _run_optimiser_steps(
                _align_clips(train_clips, model, chunk), model, state, schedule
            )
            losses |= chunk_losses
        model = model.with_parameters(state[0].copy())
        yield Checkpoint(steps[-1], model, losses)


def _align_clips(clips: DataFrame, model: FrameNetwork, step_range: range) -> DataFrame:
    """Return the clips used in ``step_range``, with per-frame labels and ``steps`` filtered to that range."""

    def align_batch(frames: pa.Array, symbol_ids: pa.Array) -> list[np.ndarray]:
        scores = (model.scores(stored_frames(clip.as_buffer())) for clip in frames)
        return list(map(align, scores, symbol_ids.to_pylist()))

    filtered = clips.withColumn(
        "steps",
        F.filter("steps", lambda step: step.between(step_range[0], step_range[-1])),
    )
    inputs = filtered.filter(F.size("steps") > 0).withColumn("heard", F.col("frames"))
    return convert_columns(
        inputs, ["heard", "labels"], "labels array<bigint>", align_batch
    ).filter(F.size("labels") > 0)


def _run_optimiser_steps(
    aligned: DataFrame,
    model: FrameNetwork,
    start: np.ndarray,
    schedule: TrainingSchedule,
) -> tuple[np.ndarray, dict[int, float]]:
    """Run the steps listed in ``aligned`` in a single task. Return the final optimiser state and per-step losses."""

    def train_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        minibatches = defaultdict(dict)
        state = start.copy()
        losses = []
        for rows in record_batches:
            for clip_id, frames, labels, steps in zip(
                rows["clip_id"], rows["frames"], rows["labels"], rows["steps"]
            ):
                clip = stored_frames(frames.as_buffer()), labels.values.to_numpy()
                for step in steps.as_py():
                    minibatches[step][clip_id.as_py()] = clip
        for step, batch in sorted(minibatches.items()):
            frames, labels = map(
                np.concatenate, zip(*[batch[clip_id] for clip_id in sorted(batch)])
            )
            loss, gradient = loss_and_gradient(
                model.with_parameters(state[0]).layers, frames, labels
            )
            adam_step(state, gradient, step, schedule.rate_at(step))
            losses.append(loss)
        steps = np.array(sorted(minibatches), np.int64)
        yield pa.record_batch(
            {"state": [state.tobytes()], "steps": [steps], "losses": [np.array(losses)]}
        )

    schema = "state binary, steps array<bigint>, losses array<double>"
    (result,) = aligned.repartition(1).mapInArrow(train_partition, schema).collect()
    return np.frombuffer(result.state).reshape(start.shape), dict(
        zip(result.steps, result.losses)
    )
