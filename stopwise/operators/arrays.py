"""Moving list columns between Arrow and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column without nulls as an array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Some columns side by side, as doubles."""
    return (
        np.array([numbers(rows[name]) for name in columns], dtype=float)
        .reshape(len(columns), rows.num_rows)
        .T
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column end to end, and the length of each list."""
    return numbers(pc.list_flatten(lists)), numbers(pc.list_value_length(lists))


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """The inverse of ``unpack``. Without lengths, each row of a two-dimensional array becomes a list."""
    lengths = np.full(len(values), values.shape[1]) if lengths is None else lengths
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)),
        pa.array(values.ravel()),
    )


def starts(lengths: np.ndarray) -> np.ndarray:
    """Where each list begins among the unpacked values."""
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each unpacked value, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def element_positions(lengths: np.ndarray) -> np.ndarray:
    """For each unpacked value, its place within its list."""
    return np.arange(lengths.sum()) - np.repeat(starts(lengths), lengths)
