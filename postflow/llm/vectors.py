"""Vectors of integers from the components of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import materialize


def integer_vectors(embeddings: DataFrame, scale: int, *keep: str | Column) -> tuple[DataFrame, int]:
    """(vec_id, vector, *keep) with each component x as floor(scale * x), stored
    as a table, and the length of all vectors.

    Rows without a vec_id or an embedding are left out, and so are embeddings with
    a component that is missing or not finite.  Vectors can only be compared at
    one length, that of the smallest vec_id's; others are left out too."""
    x = F.col("embedding")
    whole = embeddings.filter(F.col("vec_id").isNotNull()
                              & F.forall(x, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))))
    length = whole.agg(F.min(F.struct("vec_id", F.size(x).alias("length")))["length"]).first()[0] or 0
    vector = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return materialize(whole.filter(F.size(x) == length).select("vec_id", vector.alias("vector"), *keep),
                       "vectors"), length


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """The lists of a column, all of one length, as rows of numbers."""
    return np.asarray(column.flatten()).reshape(-1, length)
