"""NumPy helpers for ragged arrays, stored as a flat ``values`` array and row ``offsets``.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, matching Arrow's string and list layout.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any of ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's unsigned values as varints: 7 data bits and a continuation bit per byte."""
    remaining = values.astype(np.uint64)
    width = max(1, (int(remaining.max(initial=0)).bit_length() + 6) // 7)
    encoded = np.empty((len(remaining), width), np.uint8)
    mask = np.ones((len(remaining), width), bool)
    for byte_index in range(width):
        encoded[:, byte_index] = remaining.astype(np.uint8) | (
            remaining > 127
        ) * np.uint8(128)
        remaining >>= 7
    mask[:, 1:] = encoded[:, :-1] > 127
    data = encoded[mask]
    return binary_array(data, np.append(0, np.flatnonzero(data < 128) + 1)[offsets])


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into the original values and offsets."""
    data, offsets = get_bytes_and_offsets(encoded)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1).astype(np.uint8)
    for byte_index in range(1, widths.max(initial=0)):
        has_more = widths > byte_index
        values[has_more] = (
            values[has_more] << 7 | data[ends[has_more] - byte_index] & 127
        )
    return values, np.searchsorted(ends, offsets)


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(data, offsets).view(pa.string())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_list_array(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``num_rows`` lists of structs from ``fields`` already sorted by ``row_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(structs, np.searchsorted(row_indices, np.arange(num_rows + 1)))
