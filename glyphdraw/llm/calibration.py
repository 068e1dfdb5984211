"""Isotonic calibration of raw scores to probabilities."""

from __future__ import annotations

import numpy as np

from glyphdraw.functions.shipping import ship_by_value

ship_by_value(__name__)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing function from raw score to label rate with the least squared error.

    Neighbouring blocks whose rates fall are pooled until none does; equal raw
    scores always share a block.
    """
    x, at = np.unique(raw, return_inverse=True)
    weight = np.bincount(at).astype(float)
    rate = np.bincount(at, label) / weight
    blocks: list[list[float]] = []  # rate, weight, first x, last x
    for r, w, v in zip(rate, weight, x):
        blocks.append([r, w, v, v])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            r2, w2, _, last = blocks.pop()
            r1, w1, first, _ = blocks.pop()
            blocks.append([(r1 * w1 + r2 * w2) / (w1 + w2), w1 + w2, first, last])
    knots = [(v, b[0]) for b in blocks for v in dict.fromkeys((b[2], b[3]))]
    return np.array([k[0] for k in knots]), np.array([k[1] for k in knots])


def calibrated(raw: np.ndarray, knots: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Probability of each raw score, interpolated between knots.

    A hundredth of the result follows the raw score itself, so documents
    within one pooled block keep their order.
    """
    x, y = knots
    if not len(x):
        return np.full(len(raw), 0.5)
    spread = max(float(x[-1] - x[0]), 1e-9)
    order = 1 / (1 + np.exp(-np.clip((raw - (x[0] + x[-1]) / 2) / spread * 4, -30, 30)))
    return np.clip(0.99 * np.interp(raw, x, y) + 0.01 * order, 0.0, 1.0)
