"""Serialize float32 tensors in packed (raw little-endian) or compact (compressed) format.

A tensor derived from an image has at most 256 distinct values. The compact format stores them losslessly as
8-bit levels, delta-encoded between neighbouring pixels and compressed.

In a smooth image, nearly all deltas are -1, 0 or 1, so each is stored as a 2-bit code. The fourth code is an
escape: the full delta is stored after all the codes. Noisy images compress better with one byte per delta.
"""

from __future__ import annotations

import math
import struct

import numpy as np
import pyarrow as pa

from impasto.kernels.pixels import normalize

# As float32, these magic bytes are NaNs that arithmetic never produces, so no packed tensor starts with them.
_GRAINY, _SMOOTH = b"LV\xff\xff", b"L2\xff\xff"
_HEADER = struct.Struct("<4s3I")
_LENGTH = struct.Struct("<Q")

# The escape code, and the maximum fraction of escaped deltas for an image to count as smooth.
_ESCAPE, _ESCAPED_SHARE = 3, 0.1

# Multiplying a uint32 that holds one 2-bit code per byte by this packs all four codes into its top byte.
_BIT_PACK_MULTIPLIER = np.uint32(0x01041040)
_BYTE_TO_CODES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8)

# Number of values quantized per chunk, small enough to fit in the CPU cache.
_CHUNK_VALUES = 1 << 15


def pack(tensor: np.ndarray) -> bytes:
    return tensor.astype("<f4", copy=False).tobytes()


def _to_levels(tensor: np.ndarray) -> np.ndarray | None:
    values = tensor.ravel()
    levels = np.empty(tensor.size, np.uint8)
    with np.errstate(invalid="ignore", over="ignore"):
        for start in range(0, len(values), _CHUNK_VALUES):
            chunk = slice(start, start + _CHUNK_VALUES)
            levels[chunk] = values[chunk] * 127.5 + 128
            if not np.array_equal(normalize(levels[chunk]), values[chunk]):
                return None
    return levels.reshape(tensor.shape)


def _encode(deltas: np.ndarray) -> bytes | None:
    """Return the bit-packed codes followed by the escaped deltas, or None if too many need escaping."""
    shifted = np.zeros(4 * math.ceil(deltas.size / 4), np.uint8)
    np.add(deltas.ravel(), 1, out=shifted[: deltas.size])
    escape_mask = shifted >= _ESCAPE
    if np.count_nonzero(escape_mask) > _ESCAPED_SHARE * deltas.size:
        return None
    words = np.minimum(shifted, np.full_like(shifted, _ESCAPE)).view("<u4")
    words *= _BIT_PACK_MULTIPLIER
    words >>= 24
    return words.astype(np.uint8).tobytes() + shifted.compress(escape_mask).tobytes()


def _decode(encoded: np.ndarray, count: int) -> np.ndarray:
    codes, escaped = np.split(encoded, [math.ceil(count / 4)])
    shifted = _BYTE_TO_CODES.take(codes, 0).ravel()[:count]
    shifted[np.flatnonzero(shifted == _ESCAPE)] = escaped
    return shifted - 1


def pack_compact(tensor: np.ndarray) -> bytes:
    """Serialize a (row, column, channel) tensor in compact format, or in packed format if quantization is lossy."""
    if (levels := _to_levels(tensor)) is None:
        return pack(tensor)
    levels[1:] -= levels[:-1]
    levels[:, 1:] -= levels[:, :-1]
    if (encoded := _encode(levels)) is None:
        return _HEADER.pack(_GRAINY, *levels.shape) + pa.compress(
            levels.tobytes(), "zstd", asbytes=True
        )
    return (
        _HEADER.pack(_SMOOTH, *levels.shape)
        + _LENGTH.pack(len(encoded))
        + pa.compress(encoded, "zstd", asbytes=True)
    )


def _compact_shape(blob: bytes | pa.Buffer) -> tuple[int, ...] | None:
    return (
        _HEADER.unpack_from(blob)[1:] if bytes(blob[:4]) in (_GRAINY, _SMOOTH) else None
    )


def value_count(blob: bytes | pa.Buffer) -> int:
    """Return the number of values in a packed or compact tensor."""
    shape = _compact_shape(blob)
    return math.prod(shape) if shape else len(blob) // 4


def unpack(blob: bytes | pa.Buffer) -> np.ndarray:
    """Deserialize a packed or compact tensor into a flat array."""
    if not (shape := _compact_shape(blob)):
        return np.frombuffer(blob, "<f4")
    body = blob[_HEADER.size :]
    count = math.prod(shape)
    if bytes(blob[:4]) == _GRAINY:
        deltas = np.frombuffer(pa.decompress(body, count, "zstd"), np.uint8)
    else:
        encoded = pa.decompress(
            body[_LENGTH.size :], *_LENGTH.unpack_from(body), "zstd"
        )
        deltas = _decode(np.frombuffer(encoded, np.uint8), count)
    return normalize(
        deltas.reshape(shape).cumsum(1, np.uint8).cumsum(0, np.uint8)
    ).ravel()
