"""NumPy views of Arrow batches.

Variable-length rows are stored as flat ``values`` with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``starts[i]:stops[i]``, returning each value's range index ``i`` and the values."""
    offsets = lengths_to_offsets(np.maximum(stops - starts, 0))
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(offsets[-1]) + (starts - offsets[:-1])[row_indices]


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def unpack_column(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def parts(column: pa.Array, max_size: int, rows: int | None = None) -> Iterator[slice]:
    """Yield slices that split a column into chunks of at most ``max_size`` bytes or list items.

    An oversized row gets its own chunk. If given, ``rows`` limits the number of rows per chunk.
    """
    length_fn = pc.list_value_length if column.type.num_fields else pc.binary_length
    offsets = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(start + 1, min(stop, start + (rows or len(column))))
        yield slice(start, stop)
        start = stop
