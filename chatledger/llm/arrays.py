"""NumPy helpers for ragged arrays, stored as a flat array of values plus row ``offsets``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the total element count."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    offsets[1:] = np.cumsum(counts, dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and each position where any column changes."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hashes_to_buckets(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``[0, num_buckets)``, preserving their order."""
    return (((hashes >> 32) * np.asarray(num_buckets).astype(np.uint64)) >> 32).view(
        np.int64
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """Build an Arrow binary array from offsets and a byte buffer."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, bytes]:
    """Return the offsets and concatenated bytes of a binary column, which must have no nulls."""
    values = column.combine_chunks().cast(pa.binary())
    data = pc.binary_join(to_list_array(counts_to_offsets([len(values)]), values), b"")[
        0
    ].as_py()
    return counts_to_offsets(pc.binary_length(values).to_numpy()), data
