"""Helpers for validating embedding columns and converting them to and from NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import Batches


def embedding_of(df: DataFrame) -> Column:
    """Cast ``embedding`` to ``array<double>`` unless it is ``array<float>``, which is half the size to shuffle."""
    is_float = df.select("embedding").dtypes[0][1] == "array<float>"
    return F.col("embedding").cast("array<float>" if is_float else "array<double>")


def is_bounded(limit: float = math.inf) -> Column:
    """Check that every component's absolute value is below ``limit``. NaNs and null vectors or components never pass."""
    return F.forall("embedding", lambda component: F.abs(component) < limit)


def length_counts(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the number of ``vectors`` and any ``extra_aggs`` for each positive embedding ``length``.

    The row count is bounded by the longest vector's length, so the result fits in memory wherever that vector does.
    """
    by_length = df.groupBy(F.size("embedding").alias("length"))
    return by_length.agg(F.count("*").alias("vectors"), *extra_aggs).filter(
        "length > 0"
    )


def rebatch_by_length(batches: Batches, max_components: int) -> Batches:
    """Regroup rows into batches of equal-length vectors, each with up to roughly ``max_components`` values in total."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths).tolist():
            yield from pa.table(batch.filter(lengths == length)).to_batches(
                math.ceil(max_components / length)
            )


def matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def matrix_to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def normalize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows are left unchanged."""
    norms = np.linalg.norm(rows, axis=1)
    return rows / np.where(norms > 0, norms, 1)[:, None], norms
