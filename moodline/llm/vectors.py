"""Reads tables of vectors as whole numbers, so that sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components count as this: scaled, multiplied and summed they still are whole numbers of a double.
LARGEST = 4096


def whole(vector: str) -> Column:
    """False if the vector is null or has a component that is null or not finite."""
    odd = F.exists(F.col(vector).cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def scaled(vector: str, scale: int) -> Column:
    """Each component ``x`` as ``floor(scale * x)``."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(
        F.greatest(F.least(x, F.lit(float(LARGEST))), F.lit(float(-LARGEST))) * scale).cast("int"))


def width(df: DataFrame, vector: str) -> int:
    """Components of the longest vector; shorter ones count as if zeros followed."""
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(lists: pa.Array | pa.ChunkedArray, columns: int) -> np.ndarray:
    """An Arrow array of lists of numbers as rows of doubles."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    if (sizes == columns).all():
        return flat.astype(float).reshape(len(sizes), columns)
    found = np.zeros((len(sizes), columns))
    found[np.arange(columns) < sizes[:, None]] = flat
    return found


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """An Arrow list for each row of a matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
