"""Conversions between Spark columns, Arrow arrays and flat NumPy arrays in bounded chunks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 * 2**20


def apply_in_chunks(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    *inputs: Column | str,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `inputs` as an Arrow UDF, in chunks of about `piece_bytes` bytes."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        num_rows = len(columns[0])
        total_bytes = sum(column.nbytes for column in columns)
        chunk_rows = math.ceil(num_rows * piece_bytes / max(total_bytes, 1))
        chunks = (
            [column.slice(start, chunk_rows) for column in columns]
            for start in range(0, num_rows, chunk_rows)
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return arrow_udf(process_batch, return_type)(*inputs)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling at most `target_size` plus one item."""
    starts = np.flatnonzero(
        np.diff(offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Group flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list array."""
    return list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
