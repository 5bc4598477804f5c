"""Conversions between Arrow columns and flat NumPy arrays, and vectorized operations on offset-delimited ranges."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20

# PREFIX_MASKS[n] keeps the first n bytes of a big-endian 64-bit word.
PREFIX_MASKS = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)

Column = pa.Array | pa.ChunkedArray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive ranges to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element, given the sizes of consecutive ranges."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that differ from the previous one. The first element is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values in ``mask``, split at ``offsets``."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[offsets] = True
    prev_set = np.concatenate(([False], mask))
    next_set = np.concatenate((mask, [False]))
    return np.flatnonzero(next_set & (is_boundary | ~prev_set)), np.flatnonzero(
        prev_set & (is_boundary | ~next_set)
    )


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each range, or 0 for an empty range. Unsigned 64-bit sums wrap around on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[offsets]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(text: bytes) -> np.ndarray:
    """Return the big-endian uint64 at each byte offset from 0 to ``len(text)`` inclusive, zero-padded past the end."""
    return np.ndarray(len(text) + 1, ">u8", text + bytes(8), strides=1)


def hash_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range of ``text``. All ranges must be non-empty."""
    word_counts = (ends - starts + 7) // 8
    word_offsets = starts.repeat(word_counts) + 8 * concat_ranges(0, word_counts)
    remaining_bytes = ends.repeat(word_counts) - word_offsets
    words = sliding_uint64(text)[word_offsets] & PREFIX_MASKS.take(
        remaining_bytes, mode="clip"
    )
    return np.add.reduceat(
        mix64(mix64(words) + remaining_bytes.view(np.uint64)),
        sizes_to_offsets(word_counts)[:-1],
    )


def flatten_bytes(column: Column) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and their offsets. Nulls are treated as empty."""
    values = _whole(column).cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def flatten_lists(column: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a numeric list column and the list offsets."""
    lists = _whole(column)
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def binary_column(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_substrings(text: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges of ``text`` into an Arrow binary array. The ranges may overlap."""
    return pa.array(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices_from_mask(start_mask: np.ndarray) -> list[slice]:
    """Return consecutive slices, starting a new one at each true element of ``start_mask``."""
    starts = np.flatnonzero(start_mask).tolist()
    return list(map(slice, starts, [*starts[1:], len(start_mask)]))


def slices_by_bytes(texts: Column, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into row slices of about ``target_bytes``, so task memory does not grow with batch size."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return slices_from_mask(change_mask(end_offsets // target_bytes))


def _whole(column: Column) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
