"""Ragged data inside a task: flat NumPy values, and ``bounds`` such that row i is ``bounds[i]:bounds[i + 1]``."""

from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which every column keeps its value."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def count_by_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def sum_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's integers."""
    return np.diff(lengths_to_offsets(values)[bounds])


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Numbers the distinct values from 0, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def find_first_indices(codes: np.ndarray) -> np.ndarray:
    """For each of :func:`dense_codes`, where it first appears."""
    return find_run_offsets(np.maximum.accumulate(codes))[codes]


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in a sorted table, and if so, where."""
    places = np.searchsorted(table, values)
    return (
        table.take(places, mode="clip") == values
        if len(table)
        else np.zeros(len(values), bool)
    ), places


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The rows as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a list column. A null list is empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The rows' bytes as an Arrow binary column."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def from_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def records(rows: pa.RecordBatch | pa.StructArray) -> Iterator[SimpleNamespace]:
    """The rows one by one, with their lists as NumPy arrays."""
    batch = (
        pa.RecordBatch.from_struct_array(rows)
        if isinstance(rows, pa.StructArray)
        else rows
    )

    def cells(column: pa.Array) -> list:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        values, bounds = from_list_array(column)
        return [values[start:end] for start, end in pairwise(bounds.tolist())]

    names = batch.schema.names
    for row in zip(*map(cells, batch.columns)):
        yield SimpleNamespace(**dict(zip(names, row)))
