"""Usable embedding vectors, packed for numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) for vectors with a direction.

    Null and empty vectors, those of zeros only and those that hold a null or
    a component that isn't finite are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long"), "embedding")
            .where(finite & F.exists("embedding", lambda x: x != 0)))


def spaces(vectors: DataFrame) -> list[DataFrame]:
    """The vectors of each length, such as those of one model; no cosine joins two lengths."""
    lengths = vectors.select(F.size("embedding").alias("n")).distinct().collect()
    return [vectors.where(F.size("embedding") == n) for n in sorted(row.n for row in lengths)]


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def matrix(column) -> np.ndarray:
    """An Arrow list column of equal lengths as a matrix of doubles."""
    if not len(column):
        return np.zeros((0, 0))
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
