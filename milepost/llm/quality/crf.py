"""A binary linear-chain conditional random field (CRF) that labels lines as good or bad.

The log-potential of a label sequence is the sum of the good lines' scores, plus a coupling term for
each adjacent pair with the same label. A line's score is linear in its own features and those of
the previous and next lines.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 50.0


@dataclass(frozen=True)
class LineModel:
    """Fitted CRF parameters: feature standardisation, feature weights and pairwise coupling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return each line's probability of being good.

        Consecutive lines with the same value in ``sequence_ids`` form one sequence.
        """
        has_prev = _has_previous_line(sequence_ids)
        columns = _iter_feature_columns((features - self.centre) / self.scale, has_prev)
        scores = sum(weight * column for weight, column in zip(self.weights, columns))
        return forward_backward(scores, self.coupling * has_prev)[0]


def fit(
    features: np.ndarray, sequence_ids: np.ndarray, labels: np.ndarray, penalty: float
) -> LineModel:
    """Fit the model by maximum likelihood with L2 regularisation of strength ``penalty``."""
    if not len(labels):
        ones = np.ones(features.shape[1])
        return LineModel(ones, ones, np.zeros(1), 0.0)
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    has_prev = _has_previous_line(sequence_ids)
    design = np.column_stack(
        list(_iter_feature_columns((features - centre) / scale, has_prev))
    )
    observed = np.append(
        labels @ design, has_prev @ (1.0 * (labels == np.roll(labels, 1)))
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = design @ params[:-1]
        coupling = params[-1]
        marginals, same_label_probs, log_partition = forward_backward(
            scores, coupling * has_prev
        )
        expected = np.append(marginals @ design, has_prev @ same_label_probs)
        loss = log_partition - observed @ params + penalty * params @ params / 2
        return loss, expected - observed + penalty * params

    best_params = _minimise_lbfgs(loss_and_gradient, np.zeros(len(observed)))
    return LineModel(centre, scale, best_params[:-1], float(best_params[-1]))


def forward_backward(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the forward-backward algorithm.

    Return each line's probability of being good, its probability of having the same label as the
    previous line, and the log partition function. ``couplings`` holds the pairwise weight between
    each line and the previous one, and is 0 at the start of a sequence.
    """
    clipped = np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    odds = np.exp(clipped)
    pairwise = np.exp(np.clip(couplings, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    next_pairwise = np.roll(pairwise, -1)
    forward = _forward_pass(odds, pairwise)
    backward = _forward_pass(odds[::-1], next_pairwise[::-1])[::-1]

    posterior = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    same_label = pairwise * (prev_forward * backward + 1)
    log_partition = (
        np.log(forward + next_pairwise).sum() + np.maximum(scores - clipped, 0).sum()
    )
    return (
        posterior / (1 + posterior),
        same_label / (same_label + prev_forward + backward),
        log_partition,
    )


def _forward_pass(odds: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Return each line's odds of being good, given that line and all preceding lines."""
    message, messages = 1.0, []
    for line_odds, potential in zip(odds.tolist(), pairwise.tolist()):
        message = line_odds * (potential * message + 1) / (message + potential)
        messages.append(message)
    return np.array(messages)


def _has_previous_line(sequence_ids: np.ndarray) -> np.ndarray:
    return np.diff(sequence_ids, prepend=-1) == 0


def _iter_feature_columns(
    features: np.ndarray, has_prev: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield design matrix columns: bias, features, length interactions and adjacent-line features.

    Columns are generated lazily to avoid materialising the full matrix for texts with many lines.
    """
    yield np.ones(len(features))
    length_weight = np.tanh(features[:, 0])
    for feature in features.T:
        yield feature
        yield feature * length_weight
        yield np.roll(feature, 1) * has_prev
        yield np.roll(feature * has_prev, -1)


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search.

    ``loss_fn`` must return both the loss and its gradient.
    """
    loss, gradient = loss_fn(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            step = step / (1 + np.linalg.norm(gradient))
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )
        if -gradient @ step < 1e-4 * (1 + loss):
            break

        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x
