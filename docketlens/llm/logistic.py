"""Logistic curves fitted by Newton's method."""

from __future__ import annotations

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_line(values: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of the log-odds as a line in `values`; both classes weigh the same."""
    scale = values.std() or 1.0
    inputs = np.stack([values / scale, np.ones(len(values))], axis=1)
    weights = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    line = np.zeros(2)
    for _ in range(30):
        odds = sigmoid(inputs @ line)
        slope = inputs.T @ (weights * (odds - labels)) + ridge * line
        bend = (inputs * (weights * odds * (1 - odds))[:, None]).T @ inputs + ridge * np.eye(2)
        line = line - np.linalg.solve(bend, slope)
    return float(line[0] / scale), float(line[1])
