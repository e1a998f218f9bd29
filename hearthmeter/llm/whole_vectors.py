"""Vectors of whole numbers: exact distances and products with numpy, whatever the order of the sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(vectors: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = vectors.shape[1] * vectors.itemsize
    ends = np.arange(len(vectors) + 1, dtype=np.int64) * width
    buffers = [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(np.ascontiguousarray(vectors).tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(vectors), buffers).cast(pa.binary())


def unpack(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """The matrix whose rows ``pack`` wrote."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def whole_numbers(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(which vectors are complete, floor(scale * x) of their components)."""
    complete = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False)
    values = column.filter(complete).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.float64)
    finite = np.isfinite(values).all(axis=1)
    kept = np.flatnonzero(complete.to_numpy(zero_copy_only=False))[finite]
    values = np.floor(scale * values[finite])
    if 4 * dims * np.abs(values).max(initial=0) ** 2 >= 2**63:
        raise ValueError("components are too large: squared distances would not fit 64 bits")
    return kept, values.astype(np.int64)


def quantized(frame: DataFrame, vector: str, others: dict[str, str], dims: int, scale: int) -> DataFrame:
    """Complete vectors as binary rows of 32-bit numbers in ``vector``, with the columns ``others`` (name: type).

    A vector that is null, has another length than ``dims`` or holds a null or
    non-finite component is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole_numbers(batch.column("vector"), dims, scale)
            rows = batch.take(pa.array(kept))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pack(values.astype("<i4"))], [*others, "vector"])

    columns = [F.col(c).cast(kind).alias(c) for c, kind in others.items()]
    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in others.items()), "vector binary"])
    return frame.select(*columns, F.col(vector).cast("array<double>").alias("vector")).mapInArrow(run, schema)


def exact_products(a: np.ndarray, b: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A conversion under which products of rows of ``a`` and ``b`` are exact: to floats, which are fast, if they can hold them."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.float64 if largest < 2**53 else np.int64
