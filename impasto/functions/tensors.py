"""Validation and element-wise arithmetic for images and tensors, using only built-in expressions.

Tensors are flat arrays, indexed by `(y * width + x) * 3 + c` in channels-last order and by
`(c * height + y) * width + x` in channels-first order. Validation checks never return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_valid_image(
    height: str = "height",
    width: str = "width",
    channels: str = "nchannels",
    data: str = "data",
) -> Column:
    """Check that the decoded bytes form a complete grayscale, colour or colour-with-alpha image."""
    return expr(
        f"""coalesce({height} > 0 AND {width} > 0 AND {channels} IN (1, 3, 4)
                     AND length({data}) = double({height}) * {width} * {channels}, false)"""
    )


def _is_finite_sql(values: str, length: str) -> str:
    """Build a length and finiteness predicate. Nulls propagate; NaN fails because Spark sorts it above infinity."""
    return f"array_size({values}) = {length} AND forall({values}, v -> abs(v) < float('inf'))"


def is_finite_vector(values: str, length: int) -> Column:
    """Check that an array consists of exactly `length` finite numbers."""
    return expr(f"coalesce({_is_finite_sql(values, str(length))}, false)")


def is_square_tensor(*tensors: str, side: str = "side") -> Column:
    """Check that each array contains three `side` by `side` channels of finite numbers."""
    checks = " AND ".join(
        _is_finite_sql(values, f"3D * {side} * {side}") for values in tensors
    )
    return expr(f"coalesce({side} > 0 AND {checks}, false)")


def tensor_status(
    pixels: str = "pixels",
    height: str = "height",
    width: str = "width",
    channels: str = "channels",
) -> Column:
    """Return 'stored' for a three-channel tensor in [-1, 1], or the failure reason: 'missing', 'shape' or 'range'."""
    return expr(
        f"""CASE WHEN {height} IS NULL OR {width} IS NULL OR {channels} IS NULL OR {pixels} IS NULL
                 THEN 'missing'
                 WHEN {channels} != 3 OR {height} <= 0 OR {width} <= 0
                      OR array_size({pixels}) != 3D * {height} * {width}
                 THEN 'shape'
                 WHEN forall({pixels}, v -> abs(v) <= 1F)
                 THEN 'stored'
                 ELSE 'range' END"""
    )


def channels_first(pixels: str) -> Column:
    """Convert a channels-last RGB tensor of any shape to channels-first for model input."""
    planes = (
        f"transform(sequence({channel}, array_size({pixels}) - 1, 3), i -> {pixels}[i])"
        for channel in range(3)
    )
    return expr(f"concat({', '.join(planes)})")


def channels_last(planes: str) -> Column:
    """Convert a channels-first RGB tensor of any shape to channels-last for display."""
    num_pixels = f"int(array_size({planes}) div 3)"
    channels = ", ".join(
        f"slice({planes}, {channel} * {num_pixels} + 1, {num_pixels})"
        for channel in range(3)
    )
    return expr(
        f"flatten(transform(arrays_zip({channels}), rgb -> array(rgb.`0`, rgb.`1`, rgb.`2`)))"
    )


def denormalize(values: str) -> Column:
    """Map values from [-1, 1] to [0, 1], clamping out-of-range values."""
    return expr(
        f"transform({values}, v -> float(IF(v < -1F, 0D, IF(v > 1F, 1D, (v + 1D) * 0.5D))))"
    )


def count_clamped(values: str) -> Column:
    """Count the values strictly outside [-1, 1]."""
    return expr(f"bigint(array_size(filter({values}, v -> abs(v) > 1)))")


def sum_of_squares(values: str) -> Column:
    return expr(f"aggregate({values}, 0D, (total, v) -> total + double(v) * v)")


def squared_error(prediction: str, target: str) -> Column:
    """Return the sum of squared differences between two arrays, in double precision."""
    return sum_of_squares(f"zip_with({prediction}, {target}, (a, b) -> double(a) - b)")
