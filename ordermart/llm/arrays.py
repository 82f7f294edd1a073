"""NumPy helpers for ragged arrays: lists stored as a flat values array and an offsets array."""

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list column, treating nulls as empty lists."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def to_blobs(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Serialize each list of numbers or matrix rows to a blob, which Spark can copy in bulk."""
    offsets_buffer = pa.array(offsets * values[:1].nbytes, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blob(blob: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(blob.as_py(), dtype)


def from_blobs(
    blobs: pa.ChunkedArray, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by `to_blobs` into offsets and values."""
    buffers = blobs.to_pylist()
    lengths = np.fromiter(map(len, buffers), np.int64) // np.dtype(dtype).itemsize
    return lengths_to_offsets(lengths), np.frombuffer(b"".join(buffers), dtype)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, byte-shuffling first so small values compress well."""
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_ints(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_buffer()
    byte_planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )
