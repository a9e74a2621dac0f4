"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Input: windows of ``T`` steps with ``d`` numbers each, as an array ``(T, d, windows)``.
Both directions run side by side; a weighted mean of their states, the weights chosen by
an attention layer, gives one logit per window.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def new_weights(inputs: int, hidden: int = 8, attention: int = 8, seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shape = {"W": (2, 3 * hidden, inputs), "U": (2, 3 * hidden, hidden), "b": (2, 3 * hidden, 1), "A": (attention, 2 * hidden), "a": (attention, 1), "v": (attention, 1), "o": (2 * hidden, 1), "c": (1, 1)}
    return {k: (rng.normal(size=s) / np.sqrt(s[-1] if s[-1] > 1 else 4) * (k not in "bac")).astype(np.float32) for k, s in shape.items()}


def forward(w: dict[str, np.ndarray], x: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
    """One logit per window. ``there`` ``(T, windows)``: steps that hold a word. ``keep`` collects what training needs."""
    steps, _, n = x.shape
    k = w["U"].shape[2]
    h, states = np.zeros((2, k, n), x.dtype), np.empty((2, steps, k, n), x.dtype)
    for t in range(steps):
        both = np.stack([x[t], x[steps - 1 - t]])
        i, s = w["W"] @ both + w["b"], w["U"] @ h
        g = sigmoid(i[:, : 2 * k] + s[:, : 2 * k])
        z, r = g[:, :k], g[:, k:]
        c = np.tanh(i[:, 2 * k :] + r * s[:, 2 * k :])
        if keep is not None:
            keep.append((both, h, z, r, c, s[:, 2 * k :]))
        h = c + z * (h - c)
        states[0, t], states[1, steps - 1 - t] = h
    both = np.concatenate(states, axis=1)  # (T, 2k, n)
    u = np.tanh(w["A"] @ both + w["a"])
    e = np.where(there, (w["v"] * u).sum(1), np.float32(-1e9))
    p = np.exp(e - e.max(0))
    p /= p.sum(0)
    pooled = (p[:, None] * both).sum(0)
    if keep is not None:
        keep.append((both, u, p, pooled))
    return (w["o"] * pooled).sum(0) + w["c"][0, 0]


def gradients(w: dict[str, np.ndarray], keep: list, d_logit: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weights by back-propagation through time, from those of the logits."""
    both, u, p, pooled = keep.pop()
    steps, k = len(keep), w["U"].shape[2]
    g = {name: np.zeros_like(v) for name, v in w.items()}
    g["o"], g["c"][0, 0] = pooled @ d_logit[:, None], d_logit.sum()
    d_pooled = w["o"] * d_logit
    d_p = (both * d_pooled).sum(1)
    d_e = p * (d_p - (p * d_p).sum(0))
    g["v"] = (u * d_e[:, None]).sum((0, 2))[:, None]
    d_u = w["v"] * d_e[:, None] * (1 - u * u)
    g["A"], g["a"] = np.einsum("tan,tkn->ak", d_u, both), d_u.sum((0, 2))[:, None]
    d_both = p[:, None] * d_pooled + w["A"].T @ d_u
    d_h = np.zeros_like(keep[0][1])
    for t in reversed(range(steps)):
        x, h, z, r, c, s = keep[t]
        d_h = d_h + np.stack([d_both[t, :k], d_both[steps - 1 - t, k:]])
        d_c = d_h * (1 - z) * (1 - c * c)
        d_z = d_h * (h - c) * z * (1 - z)
        d_r = d_c * s * r * (1 - r)
        d_i, d_s = np.concatenate([d_z, d_r, d_c], 1), np.concatenate([d_z, d_r, d_c * r], 1)
        g["W"] += d_i @ x.transpose(0, 2, 1)
        g["U"] += d_s @ h.transpose(0, 2, 1)
        g["b"] += d_i.sum(2, keepdims=True)
        d_h = d_h * z + w["U"].transpose(0, 2, 1) @ d_s
    return g


def train(x: np.ndarray, there: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.01, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights learned by Adam from windows ``x`` with labels ``y``; batches hold both labels in equal parts."""
    w, rng = new_weights(x.shape[1], seed=seed), np.random.default_rng(seed)
    sides = [np.flatnonzero(y == v) for v in (0, 1)]
    m, v = ({k: np.zeros_like(a) for k, a in w.items()} for _ in range(2))
    for i in range(1, steps + 1):
        pick = np.concatenate([rng.choice(s, batch // 2) for s in sides if len(s)])
        keep: list = []
        logit = forward(w, x[:, :, pick], there[:, pick], keep)
        g = gradients(w, keep, ((sigmoid(logit) - y[pick]) / len(pick)).astype(np.float32))
        for k in w:
            m[k] += 0.1 * (g[k] - m[k])
            v[k] += 0.01 * (g[k] ** 2 - v[k])
            w[k] -= np.float32(rate * min(1, 3 * (1 - i / (steps + 1)))) * (m[k] / (1 - 0.9**i)) / (np.sqrt(v[k] / (1 - 0.99**i)) + np.float32(1e-8))
    return w
