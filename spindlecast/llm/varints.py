"""Varint encoding (seven bits per byte) for lists of non-negative integers, to cut the shuffle size of small values."""

import numpy as np
import pyarrow as pa

from spindlecast.llm.words import lengths_to_offsets

_MIN_VALUE_BY_WIDTH = np.array([0, *(1 << bits for bits in range(7, 63, 7))])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Varint-encode each list `values[offsets[i]:offsets[i + 1]]` as one binary value."""
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_MIN_VALUE_BY_WIDTH, values, side="right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_continuation = values > 127
        data[positions] = values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        values = values[has_continuation] >> 7
        positions = positions[has_continuation] + 1
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into values and offsets."""
    byte_strings = packed.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(byte_strings), np.uint8)
    byte_offsets = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    values = (data[byte_offsets[:-1]] & 127).astype(np.int64)
    widths = np.diff(byte_offsets)
    pending = np.flatnonzero(widths > 1)
    for byte_index in range(1, widths.max(initial=1)):
        values[pending] |= (data[byte_offsets[pending] + byte_index] & 127).astype(
            np.int64
        ) << 7 * byte_index
        pending = pending[widths[pending] > byte_index + 1]
    return values, np.searchsorted(
        byte_offsets, lengths_to_offsets(list(map(len, byte_strings)))
    )


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `pack`, but with delta encoding. Every list must be sorted and non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_ascending(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = unpack(packed)
    deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1])[:-1]
    return np.cumsum(deltas), offsets
