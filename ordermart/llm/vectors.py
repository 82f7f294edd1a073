"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from ordermart.llm.arrays import from_lists


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null or non-finite components."""
    all_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to `dim` columns."""
    offsets, values = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]
