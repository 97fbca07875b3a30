"""Small numpy tools for linear models over sparse rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimise from zero with Adam, given the gradient; deterministic."""
    at, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        at -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at


def drawn(doc_id: str, share: float) -> Column:
    """A fixed pseudo-random share of the rows, by the hash of their id."""
    return F.pmod(F.xxhash64(F.col(doc_id), F.lit(17)), F.lit(1_000_000)) < F.lit(int(min(1.0, share) * 1_000_000))
