"""Vectors of a table as exact whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components beyond this size would give sums that no long holds.
LARGEST = 1 << 16


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of which ``embedding`` is whole: no null, infinite or NaN component, none beyond ``LARGEST``.

    Vectors of another length than most have no distance to the others and are left out too.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    whole = vectors.filter((F.size("embedding") > 0) & ~broken)
    usual = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.filter(F.size("embedding") == (usual["size"] if usual else 0))


def whole_numbers(column: pa.Array, scale: int = 1) -> np.ndarray:
    """A list column of equal lengths as a matrix of ``floor(scale * x)``."""
    flat = np.asarray(column.flatten(), np.float64)
    return np.floor(flat * scale).reshape(len(column), -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 1 << 53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.T.astype(np.int64)
