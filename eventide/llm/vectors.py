"""Embedding columns as checked rows of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is neither null nor empty nor has a null or non-finite component."""
    vector = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) "
                      "AND abs(x) < double('infinity'))")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; the components that a shorter vector lacks are 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
