"""A fully connected regression network in NumPy, used inside Spark tasks.

Layers are linear maps with ReLU after every hidden layer and optional
inverted dropout while training; the output is one linear unit.  Weights
start uniform in +-1/sqrt(fan_in) (the usual default for linear layers) and
are updated with AdamW.  Parameters travel between the driver and tasks as
one flat float32 vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BETA1, BETA2, EPS = 0.9, 0.999, 1e-8


@dataclass
class Architecture:
    input_dim: int
    hidden_dims: tuple[int, ...] = (256, 256, 128, 64)

    @property
    def shapes(self) -> list[tuple[int, int]]:
        dims = [self.input_dim, *self.hidden_dims, 1]
        return [(dims[i], dims[i + 1]) for i in range(len(dims) - 1)]

    @property
    def size(self) -> int:
        return sum(i * o + o for i, o in self.shapes)


def unpack(arch: Architecture, theta: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views ``(W [in, out], b [out])`` per layer into the flat vector."""
    layers, pos = [], 0
    for i, o in arch.shapes:
        w = theta[pos:pos + i * o].reshape(i, o)
        pos += i * o
        b = theta[pos:pos + o]
        pos += o
        layers.append((w, b))
    return layers


def initial_parameters(arch: Architecture, seed: int) -> np.ndarray:
    rng = np.random.default_rng([seed, 0x5EED])
    parts = []
    for i, o in arch.shapes:
        bound = 1.0 / np.sqrt(i)
        parts.append(rng.uniform(-bound, bound, size=i * o))
        parts.append(rng.uniform(-bound, bound, size=o))
    return np.concatenate(parts).astype(np.float32)


def forward(arch: Architecture, theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Predictions (dropout off) in float64 for rows ``x``."""
    a = x.astype(np.float64, copy=False)
    layers = unpack(arch, theta)
    for k, (w, b) in enumerate(layers):
        a = a @ w.astype(np.float64) + b.astype(np.float64)
        if k < len(layers) - 1:
            a = np.maximum(a, 0.0)
    return a.reshape(-1)


def loss_and_grad_output(kind: str, pred: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean loss over the batch and its gradient with respect to ``pred``."""
    d = pred - y
    n = max(len(d), 1)
    if kind == "mse":
        return float(np.mean(d * d)), 2.0 * d / n
    if kind == "smooth_l1":
        small = np.abs(d) < 1.0
        loss = np.where(small, 0.5 * d * d, np.abs(d) - 0.5)
        return float(np.mean(loss)), np.where(small, d, np.sign(d)) / n
    if kind == "mae":
        return float(np.mean(np.abs(d))), np.sign(d) / n
    raise ValueError(f"unknown loss {kind!r}")


def train_step_gradient(
    arch: Architecture, theta: np.ndarray, x: np.ndarray, y: np.ndarray, kind: str,
    dropout: float, rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Loss of one mini-batch (dropout on) and the gradient of the flat parameters."""
    layers = unpack(arch, theta)
    acts, masks = [x.astype(np.float32, copy=False)], []
    a = acts[0]
    for k, (w, b) in enumerate(layers):
        z = a @ w + b
        if k < len(layers) - 1:
            a = np.maximum(z, 0.0)
            if dropout > 0:
                keep = (rng.random(a.shape) >= dropout).astype(np.float32) / np.float32(1.0 - dropout)
                a = a * keep
                masks.append(keep)
            else:
                masks.append(None)
            acts.append(a)
        else:
            out = z.reshape(-1)
    loss, g_out = loss_and_grad_output(kind, out.astype(np.float64), y.astype(np.float64))
    grads: list[np.ndarray] = []
    delta = g_out.astype(np.float32).reshape(-1, 1)
    for k in range(len(layers) - 1, -1, -1):
        w, _ = layers[k]
        a_in = acts[k]
        grads.append(delta.sum(axis=0))          # bias
        grads.append((a_in.T @ delta).reshape(-1))  # weight
        if k > 0:
            delta = delta @ w.T
            if masks[k - 1] is not None:
                delta = delta * masks[k - 1]
            delta = delta * (acts[k] > 0)
    grads.reverse()
    return loss, np.concatenate(grads).astype(np.float32)


def adamw_update(theta, m, v, g, step, lr, weight_decay):
    """One AdamW step in place; ``step`` counts from 1."""
    if weight_decay:
        theta *= np.float32(1.0 - lr * weight_decay)
    m *= BETA1
    m += (1.0 - BETA1) * g
    v *= BETA2
    v += (1.0 - BETA2) * g * g
    m_hat = m / (1.0 - BETA1 ** step)
    v_hat = v / (1.0 - BETA2 ** step)
    theta -= (lr * m_hat / (np.sqrt(v_hat) + EPS)).astype(np.float32)


def numerical_gradient(arch, theta, x, y, kind, eps=1e-3):
    """Central-difference gradient in float64 (for tests)."""
    t = theta.astype(np.float64)
    g = np.zeros_like(t)
    for i in range(len(t)):
        up, down = t.copy(), t.copy()
        up[i] += eps
        down[i] -= eps
        lu, _ = loss_and_grad_output(kind, forward(arch, up, x), y)
        ld, _ = loss_and_grad_output(kind, forward(arch, down, x), y)
        g[i] = (lu - ld) / (2 * eps)
    return g


def features_matrix(values: Sequence, dim: int) -> np.ndarray:
    return np.asarray(values, dtype=np.float64).reshape(-1, dim)
