"""Compact binary encoding of integer arrays, for tasks that shuffle them in bulk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reeltally.session import register_module_by_value

register_module_by_value(__name__)

# The first byte holds the integer width in bytes, or this marker for the sorted-key encoding.
_SORTED = 0

# Below this many keys, the run headers cost more space than the encoding saves.
_FEW_KEYS = 128


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    max_value = int(values.max())
    values = values.ravel().astype(np.min_scalar_type(max_value), copy=False)
    planes = np.empty((max(max_value.bit_length() + 7, 8) // 8, len(values)), np.uint8)
    for byte_idx, plane in enumerate(planes):
        plane[:] = values >> 8 * byte_idx
    header = bytes([len(planes)]) + planes.size.to_bytes(7)
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def pack_sorted(rows: np.ndarray, low_bits: int) -> bytes:
    """Compress like :func:`pack`, but delta-encode the keys for smaller output.

    The first or only row must hold ascending 64-bit keys. Keys that differ only in their low bits
    form a run, whose high bits are stored once.
    """
    keys, *value_rows = np.atleast_2d(rows)
    if len(keys) < _FEW_KEYS:
        return pack(rows)
    prefixes = keys >> low_bits
    run_starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[run_starts] = keys[run_starts] & (2**low_bits - 1)
    prefix_deltas = np.diff(prefixes[run_starts], prepend=prefixes[0])
    run_lengths = np.diff(run_starts, append=len(keys))
    parts = map(pack, (prefixes[:1], prefix_deltas, run_lengths, deltas, *value_rows))
    return bytes([_SORTED, low_bits]) + b"".join(
        len(part).to_bytes(4) + part for part in parts
    )


def unpack(data: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` or :func:`pack_sorted` into a flat array."""
    if data[0] == _SORTED:
        return _unpack_sorted(data)
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[1:8]), "zstd"), np.uint8
    )
    high_plane, *lower_planes = planes.reshape(data[0], -1)[::-1]
    values = high_plane.astype(np.min_scalar_type(256 ** data[0] - 1))
    for plane in lower_planes:
        values <<= 8
        values |= plane
    return values


def _unpack_sorted(data: bytes) -> np.ndarray:
    parts, end = [], 2
    while end < len(data):
        start = end + 4
        end = start + int.from_bytes(data[end:start])
        parts.append(unpack(data[start:end]))
    first_prefix, prefix_deltas, run_lengths, deltas, *value_rows = parts
    values = np.concatenate([deltas, *value_rows], dtype=np.uint64)
    keys = values[: len(deltas)]
    run_ends = run_lengths.astype(np.intp).cumsum()[:-1] - 1
    # The first delta of a run must also subtract the low bits of the previous run's last key.
    run_deltas = prefix_deltas[1:].astype(np.uint64) << data[1]
    cumulative_low = keys.cumsum()[run_ends]
    run_deltas -= cumulative_low
    run_deltas[1:] += cumulative_low[:-1]
    keys[0] += int(first_prefix[0]) << data[1]
    np.add.at(keys[1:], run_ends, run_deltas)
    np.cumsum(keys, out=keys)
    return values
