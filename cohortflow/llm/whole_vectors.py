"""Vectors of whole numbers, on which scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: A component x becomes floor(SCALE * x).
SCALE = 256
#: Squared length from which doubles no longer hold every score exactly.
LONGEST = 2.0**50


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Columns vec_id, label and vector, the ``embedding`` in whole numbers (array of int).

    Rows take no part if their embedding is null, holds null, NaN or infinite components, differs
    in length from the most common one, or if its whole numbers are too large for exact scores
    (a squared length of 2**50 or more). ``label`` is as it stands, null included.
    """
    sound = vectors.where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * float(scale)))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, v: total + F.pow(v.cast("double") * scale, F.lit(2.0)))
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where((F.size("embedding") == (common["n"] if common else 0)) & (squares < LONGEST)).select(
        "vec_id", "label", whole.cast("array<int>").alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """The vectors of an Arrow list column as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)
