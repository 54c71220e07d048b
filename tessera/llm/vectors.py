"""Usable vectors of an embeddings table, and their form inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vector(column: Column) -> Column:
    """The vector as array<double>, or null when it is null, empty or holds a null or non-finite component."""
    values = column.cast("array<double>")
    limit = F.lit(float("inf"))
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.when(fine & (F.size(values) > 0), values)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` doubles, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
