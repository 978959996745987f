"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

``chain`` holds each item's sequence ID. ``evidence`` is the unary score: the log-odds of label 1 from the
item's features alone. ``coupling`` is the transition score: the log-odds bonus for matching an adjacent label.
"""

from collections.abc import Callable

import numpy as np

from peerscope.llm.texts import run_offsets

# Above this value, tanh(coupling / 2) is too close to 1 for double precision.
_MAX_COUPLING = 25.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _positions(chain: np.ndarray) -> np.ndarray:
    offsets = run_offsets(chain)
    return np.arange(len(chain)) - np.repeat(offsets[:-1], np.diff(offsets))


def _forward(evidence: np.ndarray, coupling: float, chain: np.ndarray) -> np.ndarray:
    """Return each item's forward message: the log-odds contributed by the preceding items.

    In terms of x = tanh(log-odds / 2), each step of the recursion is a map (a x + b) / (c x + 1). These maps
    are closed under composition, so a parallel prefix scan handles n items in O(log n) array operations.
    """
    position = _positions(chain)
    c = np.tanh(np.roll(evidence, 1) / 2) * (position > 0)
    a = np.tanh(np.clip(coupling, -_MAX_COUPLING, _MAX_COUPLING) / 2) * (position > 0)
    b, step = a * c, 1
    while len(idx := np.flatnonzero(position >= step)):
        a1 = a[idx]
        b1 = b[idx]
        c1 = c[idx]
        a0 = a[idx - step]
        b0 = b[idx - step]
        c0 = c[idx - step]
        scale = c1 * b0 + 1
        a[idx], b[idx], c[idx] = (
            (a1 * a0 + b1 * c0) / scale,
            (a1 * b0 + b1) / scale,
            (c1 * a0 + c0) / scale,
        )
        step *= 2
    return 2 * np.arctanh(b)


def _backward(evidence: np.ndarray, coupling: float, chain: np.ndarray) -> np.ndarray:
    return _forward(evidence[::-1], coupling, chain[::-1])[::-1]


def marginals(evidence: np.ndarray, coupling: float, chain: np.ndarray) -> np.ndarray:
    """Return each item's marginal probability of label 1, using the forward-backward algorithm."""
    return _sigmoid(
        _forward(evidence, coupling, chain)
        + evidence
        + _backward(evidence, coupling, chain)
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    steps: int,
) -> np.ndarray:
    """Minimize a smooth convex function with BFGS, starting from the origin."""
    params = np.zeros(n_params)
    inverse_hessian = np.eye(n_params)
    loss, gradient = objective(params)
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-5:
            break
        step = -inverse_hessian @ gradient
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := gradient_delta @ step) > 0:
            projection = np.eye(n_params) - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    chain: np.ndarray,
    penalty: float = 10.0,
    steps: int = 150,
) -> tuple[np.ndarray, float]:
    """Return the MAP feature weights and coupling under a Gaussian prior (L2 regularization)."""
    sign = 2.0 * labels - 1
    has_prev = _positions(chain) > 0
    n_items = max(len(labels), 1)
    prev_sign = np.roll(sign, 1) * has_prev

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        evidence = features @ params[:-1]
        coupling = params[-1]
        forward, backward = (
            evidence + message_fn(evidence, coupling, chain)
            for message_fn in (_forward, _backward)
        )
        # Negative log-likelihood by the chain rule: condition each label on the previous one and the remaining evidence.
        loss = np.logaddexp(0, -sign * (backward + coupling * prev_sign)).sum()
        prev_forward = np.roll(forward, 1)
        same_label_prob = _sigmoid(
            coupling
            + np.logaddexp(0, prev_forward + backward)
            - np.logaddexp(prev_forward, backward)
        )
        gradient = np.append(
            (_sigmoid(forward + backward - evidence) - labels) @ features,
            (same_label_prob - (sign == prev_sign))[has_prev].sum(),
        )
        return (loss + penalty * params @ params / 2) / n_items, (
            gradient + penalty * params
        ) / n_items

    best_params = _minimize(objective, features.shape[1] + 1, steps)
    return best_params[:-1], float(best_params[-1])
