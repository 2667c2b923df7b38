"""Training step for a two-layer frame classifier: cross-entropy, backpropagation and Adam (Kingma and Ba, 2015)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Default Adam hyperparameters and the gradient clipping threshold.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
_MAX_GRAD_NORM = 1.0


def loss_and_gradient(
    params: Sequence[np.ndarray], frames: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss and its gradient, flattened and concatenated in the order of ``params``."""
    hidden_weights, hidden_bias, output_weights, output_bias = (
        param.astype(frames.dtype) for param in params
    )
    hidden = hidden_weights @ frames.T
    hidden += hidden_bias[:, None]
    np.maximum(hidden, 0, out=hidden)
    logits = output_weights @ hidden + output_bias[:, None]
    logits -= logits.max(axis=0)
    # Clamp the logits: smaller probabilities are negligible, and subnormal floats slow down later multiplications.
    grad_logits = np.exp(np.maximum(logits, -40))
    sum_exp = grad_logits.sum(axis=0)
    target_idx = (labels, np.arange(len(labels)))
    loss = np.mean(np.log(sum_exp) - logits[target_idx])

    grad_logits /= sum_exp
    grad_logits[target_idx] -= 1
    grad_hidden = output_weights.T @ grad_logits
    grad_hidden *= hidden > 0
    grads = (
        grad_hidden @ frames,
        grad_hidden.sum(axis=1),
        grad_logits @ hidden.T,
        grad_logits.sum(axis=1),
    )
    return float(loss), np.concatenate(
        [grad.ravel() for grad in grads], dtype=float
    ) / len(labels)


def adam_step(state: np.ndarray, gradient: np.ndarray, step: int, lr: float) -> None:
    """Apply one Adam update in place. ``step`` is 1-based.

    The rows of ``state`` are the parameters and the first and second moment estimates.
    """
    params, exp_avg, exp_avg_sq = state
    gradient = gradient / max(np.linalg.norm(gradient) / _MAX_GRAD_NORM, 1)
    exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
    exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
    params -= (
        lr
        * exp_avg
        / (1 - _MEAN_DECAY**step)
        / (np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY**step)) + _EPSILON)
    )
