"""Pixel operations on a single image, stored as a (row, column, channel) array."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable
from functools import lru_cache
from itertools import product

import numpy as np

# Output lines resampled per matrix product. Each product reads only the input lines within the filter's support.
_BAND_SIZE = 32

# Fractions with this denominator are exact in float64, as are the sums of their products with 8-bit levels.
_EXACT_DENOMINATOR = 1 << 16

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def to_rgb(data: bytes, height: int, width: int) -> np.ndarray:
    """View grayscale, BGR or BGRA bytes as RGB. Alpha is dropped without blending."""
    source = np.frombuffer(data, np.uint8).reshape(height, width, -1)
    if source.shape[2] == 1:
        return np.broadcast_to(source, (height, width, 3))
    return source[:, :, 2::-1]


def normalize(levels: np.ndarray) -> np.ndarray:
    """Scale 8-bit levels in [0, 255] to float32 values in [-1, 1]."""
    values = levels.astype(np.float32, order="C")
    values -= 127.5
    values /= 127.5
    return values


def quantize(values: np.ndarray, nearest: bool = False) -> np.ndarray:
    """Clamp values to [-1, 1] and quantize them to [0, 255]. Truncates unless `nearest` is set."""
    scaled = np.clip((values.astype(np.float64) + 1) / 2, 0, 1) * 255
    return (np.rint(scaled) if nearest else scaled).astype(np.uint8)


@lru_cache(maxsize=256)
def _triangle_filter(source: int, target: int) -> tuple[list, np.ndarray]:
    """Return antialiasing weights as `(output_slice, input_slice, weights)` bands, plus normalization divisors.

    The weights are integer-valued unless they can be normalized exactly up front, in which case the divisors are 1.
    """
    centres_in = (2 * np.arange(source) + 1) * target
    centres_out = (2 * np.arange(target) + 1) * source
    weights = np.maximum(
        0, 2 * max(source, target) - np.abs(centres_in - centres_out[:, None])
    )
    totals = weights.sum(axis=1, keepdims=True)
    divisible = source <= target and not (weights * _EXACT_DENOMINATOR % totals).any()
    weights, totals = (
        (weights / totals, totals / totals)
        if divisible
        else (weights * 1.0, totals * 1.0)
    )
    bands = []
    for start in range(0, target, _BAND_SIZE):
        output_slice = slice(start, start + _BAND_SIZE)
        support = np.flatnonzero(weights[output_slice].any(axis=0))
        input_slice = slice(support[0], support[-1] + 1)
        bands.append(
            (output_slice, input_slice, weights[output_slice, input_slice].copy())
        )
    return bands, totals


def resize(image: np.ndarray, size: int) -> np.ndarray:
    """Resize an 8-bit RGB image to `size` by `size` with an antialiased bilinear filter.

    Every weighted sum is exact in float64, and there is at most one division, at the end. This makes
    round-half-to-even reliable and the output byte-identical across machines.
    """
    height, width, _ = image.shape
    if height == width == size:
        return np.ascontiguousarray(image)
    row_bands, row_divisors = _triangle_filter(height, size)
    column_bands, column_divisors = _triangle_filter(width, size)

    # Process one channel at a time so that each copy iterates over whole rows.
    horizontal_sums = np.empty((height, size, 3))
    for channel, (output_slice, input_slice, weights) in product(
        range(3), column_bands
    ):
        horizontal_sums[:, output_slice, channel] = (
            image[:, input_slice, channel].astype(np.float64) @ weights.T
        )
    horizontal_sums = horizontal_sums.reshape(height, -1)

    resized = np.empty((size, 3 * size), np.uint8)
    column_divisors = column_divisors.repeat(3)
    needs_division = max(row_divisors.max(), column_divisors.max()) > 1
    for output_slice, input_slice, weights in row_bands:
        sums = weights @ horizontal_sums[input_slice]
        if needs_division:
            sums /= row_divisors[output_slice] * column_divisors
        resized[output_slice] = np.rint(sums, out=sums)
    return resized.reshape(size, size, 3)


def _entropy(values: np.ndarray) -> float:
    """Return the zero-order Shannon entropy of `values` in bits per byte."""
    counts = np.bincount(values.ravel())
    probabilities = counts[counts > 0] / values.size
    return -probabilities @ np.log2(probabilities)


def encode_png(rgb: bytes, width: int) -> bytes:
    """Encode row-major pixels as an 8-bit RGB PNG file."""
    rows = np.frombuffer(rgb, np.uint8).reshape(-1, 3 * width)
    # Filter type 2 (Up) stores each row as its difference from the row above.
    filtered = np.full((len(rows), 3 * width + 1), 2, np.uint8)
    filtered[:, 1:] = rows
    filtered[1:, 1:] -= rows[:-1]
    if _entropy(rows) < _entropy(filtered[:, 1:]):
        # Differencing increases the entropy of noisy images, so store their rows unfiltered (type 0).
        filtered[:, 0], filtered[:, 1:] = 0, rows
    header = struct.pack(">IIBBBBB", width, len(rows), 8, 2, 0, 0, 0)
    # Run-length encoding is several times faster than a full match search, and about as compact on filtered rows.
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return build_png(
        [b"IHDR" + header, b"IDAT" + compressor.compress(filtered) + compressor.flush()]
    )


def build_png(chunks: Iterable[bytes]) -> bytes:
    """Assemble a PNG file from chunks, each given as its type followed by its data."""
    framed = (
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in (*chunks, b"IEND")
    )
    return PNG_SIGNATURE + b"".join(framed)
