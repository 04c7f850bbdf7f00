"""A small bidirectional LSTM that labels the items of sequences, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    out = {}
    for side in "fb":
        out[f"W{side}"] = rng.normal(0, 0.3 / np.sqrt(n_inputs + n_hidden), (n_inputs + n_hidden, 4 * n_hidden))
        out[f"c{side}"] = np.repeat([0.0, 1.0, 0.0, 0.0], n_hidden)
    out["V"] = rng.normal(0, 0.1, (2 * n_hidden + n_inputs, 1))
    out["v"] = np.zeros(1)
    return {k: x.astype(np.float32) for k, x in out.items()}


def _run(x: np.ndarray, mask: np.ndarray, weight: np.ndarray, bias: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States (time, batch, hidden) of one direction; masked steps keep the state before them."""
    size = len(bias) // 4
    n_inputs = x.shape[2]
    fed = x @ weight[:n_inputs] + bias
    h = c = np.zeros((x.shape[1], size), np.float32)
    out = np.empty((len(x), x.shape[1], size), np.float32)
    for t in range(len(x)):
        z = fed[t] + h @ weight[n_inputs:]
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        m = mask[t][:, None]
        c_next = f * c + i * new
        tanh_c = np.tanh(c_next)
        if tape is not None:
            tape.append((h, c, i, f, o, new, tanh_c, m))
        h, c = m * o * tanh_c + (1 - m) * h, m * c_next + (1 - m) * c
        out[t] = h
    return out


def _back(x: np.ndarray, grad: np.ndarray, weight: np.ndarray, tape: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's weights and bias, given those of its states."""
    n_inputs = x.shape[2]
    dw, db = np.zeros_like(weight), np.zeros(weight.shape[1], np.float32)
    dh = dc = np.zeros_like(grad[0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, new, tanh_c, m = tape[t]
        dh = dh + grad[t]
        d_state = m * (dc + dh * o * (1 - tanh_c**2))
        dz = np.concatenate(
            [d_state * new * i * (1 - i), d_state * c * f * (1 - f), m * dh * tanh_c * o * (1 - o), d_state * i * (1 - new**2)],
            axis=1,
        )
        dw[:n_inputs] += x[t].T @ dz
        dw[n_inputs:] += h.T @ dz
        db += dz.sum(0)
        dh, dc = dz @ weight[n_inputs:].T + (1 - m) * dh, d_state * f + (1 - m) * dc
    return dw, db


def predict(x: np.ndarray, mask: np.ndarray, w: Weights) -> np.ndarray:
    """The score (time, batch) of each item; above 0 means yes.  Sequences end where their mask does."""
    states = [_run(x, mask, w["Wf"], w["cf"]), _run(x[::-1], mask[::-1], w["Wb"], w["cb"])[::-1], x]
    return (np.concatenate(states, axis=2) @ w["V"] + w["v"])[:, :, 0]


def train(batches, w: Weights, rate: float = 0.01) -> Weights:
    """Adam on the logistic loss of batches (x, mask, label)."""
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step, (x, mask, label) in enumerate(batches, 1):
        tapes: tuple[list, list] = ([], [])
        forward = _run(x, mask, w["Wf"], w["cf"], tapes[0])
        backward = _run(x[::-1], mask[::-1], w["Wb"], w["cb"], tapes[1])[::-1]
        states = np.concatenate([forward, backward, x], axis=2)
        score = (states @ w["V"] + w["v"])[:, :, 0]
        error = ((_sigmoid(score) - label) * mask / mask.sum()).astype(np.float32)
        size = forward.shape[2]
        d = error[:, :, None] * w["V"][:, 0]
        grads = {"V": np.einsum("tbk,tb->k", states, error)[:, None], "v": error.sum(keepdims=True)[0]}
        grads["Wf"], grads["cf"] = _back(x, d[:, :, :size], w["Wf"], tapes[0])
        grads["Wb"], grads["cb"] = _back(x[::-1], d[::-1, :, size : 2 * size], w["Wb"], tapes[1])
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return w
