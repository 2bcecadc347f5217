"""Dense Newton fits that small models are compared with."""

from __future__ import annotations

import numpy as np


def newton_around(rows, centre: np.ndarray) -> np.ndarray:
    """Minimiser of the log loss of packed examples plus half the squared distance from ``centre``."""
    x, y = np.zeros((len(rows), len(centre))), np.array([r.y for r in rows], float)
    for i, r in enumerate(rows):
        x[i, r.indices] = r.values
    w = centre.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(y * (x @ w)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), w - centre - x.T @ (y * p))
        w -= step
    assert abs(step).max() < 1e-12
    return w
