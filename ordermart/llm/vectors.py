"""Embedding vectors as integers, so that distances and products are exact and the same everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sums of products of up to 2048 smaller components fit 64 bits.
LIMIT = 1 << 26


def integer_vectors(rows: DataFrame, scale: int, *others: str) -> DataFrame:
    """`vec_id`, the columns `others` and `vector`: floor(scale * x) of each component of `embedding`.

    Rows are left out if their id or vector is NULL, or if a component is NULL, infinite or not a number.
    Components that reach `LIMIT` once scaled stop the job, as sums over them need not fit 64 bits.
    """

    def whole(x):
        scaled = x.cast("double") * scale
        # Spark may look at a vector before the filter leaves it out
        stop = F.when(F.abs(x) < float("inf"), F.raise_error(F.lit("vector component too large")).cast("int"))
        return F.when(F.abs(scaled) < LIMIT, F.floor(scaled).cast("int")).otherwise(stop)

    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return rows.where(F.col("vec_id").isNotNull() & finite).select("vec_id", *others, F.transform("embedding", whole).alias("vector"))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix with a column at least; those shorter than the longest, or than `width`, end in zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy().astype(np.int64)
    width = int(lengths.max(initial=1)) if width is None else width
    if (lengths == width).all():
        return values.reshape(-1, width)
    filled = np.zeros((lengths.size, width), np.int64)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled
