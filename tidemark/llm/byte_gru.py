"""A bidirectional gated recurrent network over bytes, in numpy.

One network reads a window of bytes forwards, one backwards; from both states
at a byte comes the probability of each label at that byte. Windows are laid
side by side, so each step in time is a few matrix operations over all of
them. Training goes back through time by hand-written gradients.

With x the row of a byte in a table, h the state before it:
    z, r = sigmoid(x_z + h U_z), sigmoid(x_r + h U_r)
    c = tanh(x_c + (r * h) U_c)
    new h = h + z * (c - h)
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]
PAD = 256  # stands for "no byte" after the end of a text


def new_weights(hidden: int, labels: int, rng: np.random.Generator) -> Weights:
    def scaled(rows: int, columns: int) -> np.ndarray:
        return (rng.standard_normal((rows, columns)) / np.sqrt(hidden)).astype(np.float32)

    weights = {"out": scaled(2 * hidden, labels), "bias": np.zeros(labels, np.float32)}
    for side in "fb":
        weights |= {f"x{side}": 0.5 * scaled(257, 3 * hidden), f"g{side}": scaled(hidden, 2 * hidden), f"c{side}": scaled(hidden, hidden)}
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(weights: Weights, side: str, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step, for bytes (time, windows)."""
    table, gates, new = weights[f"x{side}"], weights[f"g{side}"], weights[f"c{side}"]
    n = new.shape[0]
    h = np.zeros((steps.shape[1], n), np.float32)
    states = np.empty((*steps.shape, n), np.float32)
    for t in range(len(steps)) if side == "f" else reversed(range(len(steps))):
        x = table[steps[t]]
        zr = _sigmoid(x[:, : 2 * n] + h @ gates)
        z, r = zr[:, :n], zr[:, n:]
        c = np.tanh(x[:, 2 * n :] + (r * h) @ new)
        if keep is not None:
            keep.append((t, h, z, r, c))
        h = h + z * (c - h)
        states[t] = h
    return states


def label_sums(weights: Weights, steps: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Probabilities of each label, added up over the counted bytes of a window: (labels, windows).

    Works with windows along the last axis, where numpy is fastest.
    """
    scores = np.repeat(weights["bias"][:, None], steps.size, 1).reshape(-1, *steps.shape)
    n = weights["cf"].shape[0]
    for side, out in (("f", weights["out"][:n].T), ("b", weights["out"][n:].T)):
        table, gates, new = (np.ascontiguousarray(weights[k + side].T) for k in "xgc")
        table[: 2 * n] *= 0.5  # sigmoid(x) is (tanh(x / 2) + 1) / 2
        gates *= 0.5
        h = np.zeros((n, steps.shape[1]), np.float32)
        for t in range(len(steps)) if side == "f" else reversed(range(len(steps))):
            x = np.take(table, steps[t], axis=1)
            zr = gates @ h
            zr += x[: 2 * n]
            np.tanh(zr, out=zr)
            zr += 1
            zr *= 0.5
            c = new @ (zr[n:] * h)
            c += x[2 * n :]
            np.tanh(c, out=c)
            c -= h
            c *= zr[:n]
            h += c
            scores[:, t] += out @ h
    raised = np.exp(scores, out=scores)  # states lie within -1 and 1, so this cannot overflow
    raised *= counted / raised.sum(0)
    return raised.sum(1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def gradients(weights: Weights, steps: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over all bytes of the windows, and its gradient by each weight."""
    kept: dict[str, list] = {"f": [], "b": []}
    n = weights["cf"].shape[0]
    both = np.concatenate([_run(weights, side, steps, kept[side]) for side in "fb"], axis=2)
    found = _softmax(both @ weights["out"] + weights["bias"])
    real = (steps != PAD).astype(np.float32)[..., None] / max(1, int((steps != PAD).sum()))
    windows = np.arange(steps.shape[1])
    loss = -float((np.log(found[:, windows, labels] + 1e-9) * real[..., 0]).sum())
    found[:, windows, labels] -= 1
    d_scores = found * real
    grads = {name: np.zeros_like(w) for name, w in weights.items()}
    grads["out"] = np.tensordot(both, d_scores, ([0, 1], [0, 1]))
    grads["bias"] = d_scores.sum((0, 1))
    d_both = d_scores @ weights["out"].T
    for side, part in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
        gates, new = weights[f"g{side}"], weights[f"c{side}"]
        dh = np.zeros((steps.shape[1], n), np.float32)
        for t, h, z, r, c in reversed(kept[side]):
            dh = dh + d_both[t, :, part]
            dc = dh * z * (1 - c * c)
            d_reset = dc @ new.T
            d_gates = np.concatenate([dh * (c - h) * z * (1 - z), d_reset * h * r * (1 - r)], axis=1)
            grads[f"c{side}"] += (r * h).T @ dc
            grads[f"g{side}"] += h.T @ d_gates
            np.add.at(grads[f"x{side}"], steps[t], np.concatenate([d_gates, dc], axis=1))
            dh = dh * (1 - z) + d_reset * r + d_gates @ gates.T
    return loss, grads


def train(steps: np.ndarray, labels: np.ndarray, n_labels: int, hidden: int, rounds: int, batch: int, seed: int = 0) -> Weights:
    """Fit by Adam on random batches of the windows (time, windows)."""
    rng = np.random.default_rng(seed)
    weights = new_weights(hidden, n_labels, rng)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    for i in range(1, rounds + 1):
        some = rng.integers(0, steps.shape[1], batch)
        _, grads = gradients(weights, steps[:, some], labels[some])
        rate = 0.02 * (1 - i / (rounds + 1))
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-6)
    return {k: w.astype(np.float32) for k, w in weights.items()}
