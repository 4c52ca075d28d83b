"""Vectors in tables: from arrays of any length to padded rows of doubles, and back to numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _padded(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of ``dims`` doubles; short vectors end in zeros, missing vectors and components are NaN."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), dims))
    rows[np.arange(dims) < sizes[:, None]] = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows[column.is_null().to_numpy(zero_copy_only=False)] = np.nan
    return rows


def packed_vectors(df: DataFrame, column: str, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Replace the arrays of ``column`` by binary rows of doubles of one length, after ``change``.

    ``change`` takes and returns one row per vector. A vector that is null or
    holds a null or non-finite number, before or after it, becomes null.
    """
    dims = df.agg(F.max(F.size(column))).first()[0] or 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _padded(batch.column(column), max(dims, 1))
            with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
                rows = change(rows)
            usable = np.isfinite(rows).all(axis=1)
            cells = pa.array([row.tobytes() if good else None for row, good in zip(rows, usable, strict=True)], pa.binary())
            yield batch.set_column(batch.schema.get_field_index(column), column, cells)

    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != column]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != column], column).mapInArrow(
        packed, ", ".join([*others, f"`{column}` binary"]))


def unpacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The matrix of packed vectors, one row for each."""
    cells = column.to_pylist()
    return np.frombuffer(b"".join(cells), dtype=np.float64).reshape(len(cells), -1) if cells else np.zeros((0, 0))
