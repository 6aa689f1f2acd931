"""Linear layers used by the denoiser.

Activations have shape (channels, height, width, batch). With the batch axis innermost, each layer is one
matrix multiplication and shifted copies use long contiguous memory ranges, regardless of image size.

Each layer returns its output, without bias, and a backward function that maps the loss gradient with
respect to that output to the gradients with respect to the input and the weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np

Backward = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_ROWS, _COLUMNS = 1, 2

# Up to this many channels, a convolution is memory-bound rather than compute-bound.
_NARROW_THRESHOLD = 128

# Up to these element counts (total and per example), a single indexed gather is faster than several slices.
_FEW_VALUES, _FEW_PLACES = 1 << 15, 1 << 10


def _unfold_slices(x: np.ndarray, axis: int, stride: int) -> np.ndarray:
    """Stack the previous, current and next value along `axis` as channels, at every `stride`-th position."""
    shape = list(x.shape)
    shape[axis] //= stride
    taps = np.empty((len(x), 3, *shape[1:]), x.dtype)
    source, (prev_tap, curr_tap, next_tap) = x.swapaxes(0, axis), taps.swapaxes(
        0, 1
    ).swapaxes(1, axis + 1)
    prev_tap[0], next_tap[-1] = 0, 0
    prev_tap[1:], curr_tap[:] = source[stride - 1 : -1 : stride], source[::stride]
    next_tap[: len(source) - 1] = source[1::stride]
    return taps.reshape(-1, *shape[1:])


def _fold_slices(taps: np.ndarray, axis: int, stride: int) -> np.ndarray:
    """Apply the transpose of `_unfold_slices`, accumulating each tap into its source position."""
    shape = [len(taps) // 3, *taps.shape[1:]]
    prev_tap, curr_tap, next_tap = (
        taps.reshape(-1, 3, *shape[1:]).swapaxes(0, 1).swapaxes(1, axis + 1)
    )
    shape[axis] *= stride
    x = (np.empty if stride == 1 else np.zeros)(shape, taps.dtype)
    target = x.swapaxes(0, axis)
    target[::stride] = curr_tap
    target[stride - 1 : -1 : stride] += prev_tap[1:]
    target[1::stride] += next_tap[: len(target) - 1]
    return x


def _flat_indices(shape: tuple[int, ...]) -> np.ndarray:
    """Return 1-based flat indices for one example. Index 0 is reserved for padding."""
    return np.arange(1, math.prod(shape) + 1).reshape(shape)


@lru_cache
def _unfold_indices(shape: tuple[int, ...], axis: int, stride: int) -> np.ndarray:
    return _unfold_slices(_flat_indices(shape), axis, stride)


@lru_cache
def _fold_indices(shape: tuple[int, ...], axis: int, stride: int) -> np.ndarray:
    """Return the indices of the previous, current and next taps that sum to each output value."""
    taps = np.arange(shape[0])[:, None, None] % 3
    return np.stack(
        [
            _fold_slices(_flat_indices(shape) * (taps == tap), axis, stride)
            for tap in range(3)
        ]
    )


def _is_small(x: np.ndarray) -> bool:
    return x.size <= _FEW_VALUES and x.size <= _FEW_PLACES * x.shape[-1]


def _gather(x: np.ndarray, indices: np.ndarray) -> np.ndarray:
    batch_size = x.shape[-1]
    return np.concatenate(
        [np.zeros((1, batch_size), x.dtype), x.reshape(-1, batch_size)]
    ).take(indices, 0)


def _unfold(x: np.ndarray, axis: int, stride: int = 1) -> np.ndarray:
    if not _is_small(x):
        return _unfold_slices(x, axis, stride)
    return _gather(x, _unfold_indices(x.shape[:-1], axis, stride))


def _fold(taps: np.ndarray, axis: int, stride: int = 1) -> np.ndarray:
    if not _is_small(taps):
        return _fold_slices(taps, axis, stride)
    terms = _gather(taps, _fold_indices(taps.shape[:-1], axis, stride))
    x = terms[0] + terms[1]
    x += terms[2]
    return x


def dense(x: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Apply a linear map along the first axis: a dense layer for vectors, a 1x1 convolution for images."""
    matrix = weight.reshape(len(weight), -1)
    columns = x.reshape(len(x), -1)

    def backward(grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_output = grad_output.reshape(len(matrix), -1)
        return (matrix.T @ grad_output).reshape(x.shape), grad_output @ columns.T

    return (matrix @ columns).reshape(-1, *x.shape[1:]), backward


def _convolve_im2col(
    x: np.ndarray, weight: np.ndarray, stride: int
) -> tuple[np.ndarray, Backward]:
    y, dense_backward = dense(
        _unfold(_unfold(x, _ROWS, stride), _COLUMNS, stride), weight
    )

    def backward(grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_patches, grad_weight = dense_backward(grad_output)
        return _fold(_fold(grad_patches, _COLUMNS, stride), _ROWS, stride), grad_weight

    return y, backward


def convolve(x: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Apply a 3x3 convolution with zero padding 1."""
    c_out, c_in = weight.shape[:2]
    if c_in > _NARROW_THRESHOLD:
        return _convolve_im2col(x, weight, 1)
    # Unfolding columns before the matmul and folding rows after it moves a third as much data as im2col.
    row_weights = weight[:, :, ::-1].swapaxes(1, 2).reshape(3 * c_out, 3 * c_in)
    partial_sums, dense_backward = dense(_unfold(x, _COLUMNS), row_weights)

    def backward(grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_taps, grad_weight = dense_backward(_unfold(grad_output, _ROWS))
        return (
            _fold(grad_taps, _COLUMNS),
            grad_weight.reshape(c_out, 3, c_in, 3).swapaxes(1, 2)[:, :, ::-1],
        )

    return _fold(partial_sums, _ROWS), backward


def downsample(x: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Apply a 3x3 convolution with zero padding 1 and stride 2, halving the height and width."""
    return _convolve_im2col(x, weight, 2)


def upsample(x: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Apply a 2x2 transposed convolution with stride 2, doubling the height and width."""
    c_in, height, width, batch_size = x.shape
    subpixels, dense_backward = dense(x, weight.reshape(c_in, -1).T)
    y = np.empty((len(subpixels) // 4, 2 * height, 2 * width, batch_size), x.dtype)
    for offset in range(4):
        y[:, offset // 2 :: 2, offset % 2 :: 2] = subpixels[offset::4]

    def backward(grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_subpixels = grad_output.reshape(
            -1, height, 2, width, 2, batch_size
        ).transpose(0, 2, 4, 1, 3, 5)
        grad_input, grad_weight = dense_backward(grad_subpixels)
        return grad_input, grad_weight.T

    return y, backward
