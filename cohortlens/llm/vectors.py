"""Vectors of a table as matrices of one width."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str, multiple: int = 1) -> tuple[DataFrame, int]:
    """Rows whose vector holds finite numbers only, with ``column`` as equally long ``array<double>``, and that length.

    Rows with a null vector, or a null or non-finite component, are left out.
    The length is that of the longest vector, rounded up to ``multiple``;
    shorter vectors are extended with zeros. Without rows it is ``multiple``.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = rows.withColumn(column, F.col(column).cast("array<double>")).where(finite)
    longest = kept.agg(F.max(F.size(column))).first()[0] or 1
    length = -(-longest // multiple) * multiple
    missing = F.greatest(F.lit(length) - F.size(column), F.lit(0))
    padded = F.when(missing == 0, F.col(column)).otherwise(F.concat(column, F.array_repeat(F.lit(0.0), missing)))
    return kept.withColumn(column, padded), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column without nulls, all lists of one length, as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
