"""Vector columns: which rows can take part, and stacking them into matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and every component is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def stack(vectors, width: int) -> np.ndarray:
    """A matrix of doubles with one vector a row; shorter ones are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(list(vectors), np.float64).reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows
