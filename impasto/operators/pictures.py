"""Preprocess decoded images into training tensors: convert to RGB, resize and normalize to [-1, 1].

An image is a row with `height`, `width`, `nchannels` and `data`. These operators replace `data`
with their output and preserve all other columns, including keys and labels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from impasto.functions.names import uri_file_name
from impasto.functions.tensors import is_valid_image
from impasto.kernels import packing, pixels
from impasto.runtime.tasks import DerivedBatches, split_by_size, derive

TENSOR_SIDE = 256

OnInvalid = Literal["error", "drop", "keep"]

# Images are converted and returned to Spark in chunks of roughly this many values.
_GROUP_VALUES = 1 << 20


@dataclass(frozen=True)
class Output:
    """Output columns to extract from each converted (height, width, RGB) array.

    They are computed in the task that produced the array, so a summary never transfers the array itself.
    """

    columns: str
    take: Callable[[np.ndarray], Sequence]


def _channel_sums(array: np.ndarray, dtype: type) -> np.ndarray:
    return (
        array.reshape(len(array), -1)
        .sum(axis=0, dtype=dtype)
        .reshape(-1, 3)
        .sum(axis=0)
    )


def _antidiagonal(tensor: np.ndarray) -> tuple:
    return (tensor[:, ::-1].diagonal().T.ravel(),)


def _corner_mean(tensor: np.ndarray) -> tuple:
    """Return the mean of the top quarter of the left half, used to detect rotated or flipped tensors."""
    height, width, _ = tensor.shape
    return (tensor[: max(1, height // 4), : max(1, width // 2)].mean(dtype=np.float64),)


LEVELS = Output(
    "rgb array<int>", lambda image: (image.astype(np.int32, order="C").ravel(),)
)
BYTES = Output("rgb binary", lambda image: (image.tobytes(),))
DIGEST = Output(
    "pixel_sha256 string", lambda image: (hashlib.sha256(image).hexdigest(),)
)
CHANNEL_SUMS = Output(
    "sum_r bigint, sum_g bigint, sum_b bigint",
    lambda image: _channel_sums(image, np.int64),
)

VALUES = Output("pixels array<float>", lambda tensor: (tensor.ravel(),))
PACKED = Output("pixels binary", lambda tensor: (packing.pack(tensor),))
COMPACT = Output("pixels binary", lambda tensor: (packing.pack_compact(tensor),))
ANTIDIAGONAL_OUTPUT = Output("antidiagonal array<float>", _antidiagonal)
CORNER_MEAN_OUTPUT = Output("mean_corner double", _corner_mean)
CHANNEL_MEANS_OUTPUT = Output(
    "mean_r double, mean_g double, mean_b double",
    lambda tensor: _channel_sums(tensor, np.float64) / (tensor.size // 3),
)


def flatten(images: DataFrame) -> DataFrame:
    """Flatten the `image` struct into columns and add `file_name`, extracted from its origin URI."""
    return (
        images.select("*", "image.*")
        .drop("image")
        .withColumn("file_name", uri_file_name())
    )


def _apply_invalid_policy(pictures: DataFrame, on_invalid: OnInvalid) -> DataFrame:
    """Apply the `on_invalid` policy. Invalid images that are kept have null `data`."""
    if on_invalid == "drop":
        return pictures.where(is_valid_image())
    valid_data = when(is_valid_image(), expr("data"))
    if on_invalid == "keep":
        return pictures.withColumn("data", valid_data)
    if on_invalid == "error":
        message_sql = "format_string('Invalid picture: %s x %s x %s in %s bytes', height, width, nchannels, length(data))"
        return pictures.withColumn(
            "data", valid_data.otherwise(expr(f"raise_error({message_sql})"))
        )
    raise ValueError(
        f"on_invalid must be 'error', 'drop' or 'keep', not {on_invalid!r}"
    )


def _convert_images(
    pictures: DataFrame,
    convert: Callable[[np.ndarray], np.ndarray],
    side: int | None,
    outputs: Sequence[Output],
    on_invalid: OnInvalid,
) -> DataFrame:
    """Apply `convert` to each image as an RGB array. `side` is the output side length, or None if it varies."""
    if side is not None and side < 1:
        raise ValueError("The side must be positive")
    output_ddl = ", ".join(output.columns for output in outputs)
    arrow_types = to_arrow_schema(StructType.fromDDL(output_ddl)).types

    def convert_row(data: bytes | None, height: int, width: int) -> list:
        if data is None:
            return [None] * len(arrow_types)
        array = convert(pixels.to_rgb(data, height, width))
        return [value for output in outputs for value in output.take(array)]

    def compute(batch: pa.RecordBatch) -> DerivedBatches:
        sizes = np.maximum(
            pc.binary_length(batch["data"]).fill_null(0).to_numpy(),
            np.int64(3 * (side or 1) ** 2),
        )
        for chunk in split_by_size(batch, sizes, _GROUP_VALUES):
            output_rows = map(
                convert_row,
                *(chunk[name].to_pylist() for name in ("data", "height", "width")),
            )
            yield chunk, [
                pa.array(column, arrow_type)
                for column, arrow_type in zip(zip(*output_rows), arrow_types)
            ]

    return derive(
        _apply_invalid_policy(pictures, on_invalid), compute, output_ddl, drops=["data"]
    )


def to_rgb(pictures: DataFrame, on_invalid: OnInvalid = "error") -> DataFrame:
    """Add `rgb`, the pixel values in RGB order. Grayscale is replicated across channels and alpha is dropped."""
    return _convert_images(pictures, np.asarray, None, [LEVELS], on_invalid)


def normalize(pictures: DataFrame, on_invalid: OnInvalid = "error") -> DataFrame:
    """Add `pixels`, the RGB values scaled to floats in [-1, 1], without resizing."""
    return _convert_images(pictures, pixels.normalize, None, [VALUES], on_invalid)


def resize(
    pictures: DataFrame,
    side: int = TENSOR_SIDE,
    outputs: Sequence[Output] = (BYTES,),
    on_invalid: OnInvalid = "error",
) -> DataFrame:
    """Resize to square 8-bit RGB with antialiasing, ignoring the aspect ratio."""
    return _convert_images(
        pictures, lambda image: pixels.resize(image, side), side, outputs, on_invalid
    )


def preprocess(
    pictures: DataFrame,
    side: int = TENSOR_SIDE,
    outputs: Sequence[Output] = (VALUES,),
    on_invalid: OnInvalid = "error",
    transform: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Convert each image to a resized, normalized `side` x `side` x 3 float32 RGB tensor in one pass.

    The optional `transform` is applied last and must preserve the tensor's shape and dtype.
    """

    def to_tensor(image: np.ndarray) -> np.ndarray:
        tensor = pixels.normalize(pixels.resize(image, side))
        if transform is not None:
            tensor = np.ascontiguousarray(transform(tensor))
        if tensor.shape != (side, side, 3) or tensor.dtype != np.float32:
            raise ValueError(
                f"A tensor must be {side}x{side}x3 float32, not {tensor.shape} {tensor.dtype}"
            )
        return tensor

    return _convert_images(pictures, to_tensor, side, outputs, on_invalid)


def profile_images(pictures: DataFrame, side: int = TENSOR_SIDE) -> DataFrame:
    """Profile valid labeled images by channel count, in one pass with fixed-size sketches.

    Counts are exact; `labels` and the height and width percentiles are approximate.
    """
    return (
        pictures.where(is_valid_image())
        .groupBy("nchannels")
        .agg(
            expr("count(*) AS images"),
            expr(f"count_if(greatest(height, width) > {side}) AS shrunk"),
            expr("hll_sketch_estimate(hll_sketch_agg(label, 14)) AS labels"),
            expr("percentile_approx(height, array(0.5, 0.99)) AS heights"),
            expr("percentile_approx(width, array(0.5, 0.99)) AS widths"),
        )
        .selectExpr(
            "* EXCEPT (heights, widths)",
            "heights[0] AS height_p50",
            "heights[1] AS height_p99",
            "widths[0] AS width_p50",
            "widths[1] AS width_p99",
        )
    )


def audit(decoded: DataFrame) -> DataFrame:
    """Report each decoded file's `format` and `status`: 'sound', 'damaged', or 'foreign' (neither JPEG nor PNG).

    Valid ('sound') files also include their dimensions, encoding and channel means in [0, 255].
    """
    channel_sums = _convert_images(decoded, np.asarray, None, [CHANNEL_SUMS], "keep")
    metadata_cols = "height", "width", "colour", "bits", "progressive", "subsampled"
    return channel_sums.selectExpr(
        "file_name",
        "format",
        "CASE WHEN format = 'other' THEN 'foreign' WHEN sum_r IS NULL THEN 'damaged' ELSE 'sound' END AS status",
        *(f"IF(sum_r IS NULL, NULL, {name}) AS {name}" for name in metadata_cols),
        *(f"sum_{channel} / height / width AS mean_{channel}" for channel in "rgb"),
    )
