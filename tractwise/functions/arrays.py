"""Conversions between Arrow batches and NumPy arrays, for use inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, allow_infinite: bool = False
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    if np.isnan(values).any() or not (allow_infinite or np.isfinite(values).all()):
        raise ValueError("Features must be finite; found a null, NaN or infinite value")
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_lists(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def pack_rows(rows: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize rows to one Arrow IPC blob, avoiding per-row conversion in storage and shuffles."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(blobs: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more ``pack_rows`` blobs with the same schema into one table."""
    return pa.concat_tables(
        pa.ipc.open_stream(blob.as_buffer()).read_all() for blob in blobs
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer in ``values`` to its indices, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


def iter_row_slices(
    num_rows: int, num_columns: int, max_values: int = 1 << 18
) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` matrix elements, but at least one row each."""
    step = max(1, max_values // max(1, num_columns))
    return (slice(start, start + step) for start in range(0, num_rows, step))
