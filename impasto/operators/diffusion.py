"""Forward and reverse diffusion on DataFrames of tensors.

Random values are keyed by `seed` and the columns in `key_cols`, so they are reproducible regardless
of partitioning. Include the epoch in those columns to resample in every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from impasto.functions.draws import random_below, random_key
from impasto.kernels.diffusion import add_noise, denoised_mean, perturb
from impasto.kernels.noise import standard_normal
from impasto.operators.schedules import COSINE, NoiseSchedule
from impasto.runtime.tasks import (
    VALUES_PER_CHUNK,
    DerivedBatches,
    derive,
    from_matrix,
    to_matrix,
    split_into_uniform_chunks,
    get_element_lengths,
)


def draw_timesteps(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = 0,
    schedule: NoiseSchedule = COSINE,
) -> DataFrame:
    """Add a column `t` sampled uniformly from the schedule's timesteps."""
    return df.withColumn(
        "t", random_below(schedule.timesteps, seed, "timestep", *key_cols)
    )


def with_noise_key(
    df: DataFrame, key_cols: Sequence[str], seed: int, purpose: str = "noise"
) -> DataFrame:
    """Add `noise_key`, a 64-bit key from which a task can generate the row's full noise tensor."""
    return df.withColumn("noise_key", random_key(seed, purpose, *key_cols))


def _noise_chunks(
    batch: pa.RecordBatch, tensor_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield `(chunk, tensors, noise)` tuples. Both matrices hold one example per column."""
    for size, chunk in split_into_uniform_chunks(
        batch, get_element_lengths(batch[tensor_col])
    ):
        yield chunk, to_matrix(chunk[tensor_col]).T, standard_normal(
            chunk["noise_key"].to_numpy(), size
        )


def draw_noise(
    df: DataFrame, key_cols: Sequence[str], size: str, seed: int = 0
) -> DataFrame:
    """Replace the column named by `size` with `noise`, an array of that many standard normal values."""

    def compute(batch: pa.RecordBatch) -> DerivedBatches:
        for length, chunk in split_into_uniform_chunks(batch, batch[size].to_numpy()):
            yield chunk, [
                from_matrix(standard_normal(chunk["noise_key"].to_numpy(), length).T)
            ]

    return derive(
        with_noise_key(df, key_cols, seed),
        compute,
        "noise array<float>",
        [size, "noise_key"],
    )


def diffuse(
    tensors: DataFrame,
    key_cols: Sequence[str],
    seed: int = 0,
    schedule: NoiseSchedule = COSINE,
) -> DataFrame:
    """Replace `pixels` with a training example: a random `t`, plus `noise` and `x_t` in the same element order."""
    coefficients = schedule.arrays(tensors.sparkSession)

    def compute(batch: pa.RecordBatch) -> DerivedBatches:
        for chunk, x_0, noise in _noise_chunks(batch, "pixels"):
            x_t = add_noise(
                x_0.astype(np.float32, copy=False),
                noise,
                chunk["t"].to_numpy(),
                coefficients,
            )
            yield chunk, [from_matrix(noise.T), from_matrix(x_t.T)]

    keyed = with_noise_key(
        draw_timesteps(tensors, key_cols, seed, schedule), key_cols, seed
    )
    return derive(
        keyed, compute, "noise array<float>, x_t array<float>", ["pixels", "noise_key"]
    )


def sweep(
    tensors: DataFrame,
    key_cols: Sequence[str],
    stride: int = 10,
    seed: int = 0,
    schedule: NoiseSchedule = COSINE,
) -> DataFrame:
    """Expand each row into one per `stride`-th timestep `t`, with the noised `frame` scaled to [0, 1] for display.

    All frames of a tensor share one noise tensor, so the sequence transitions smoothly from image to noise.
    """
    coefficients = schedule.arrays(tensors.sparkSession)
    timesteps = np.arange(0, schedule.timesteps, stride)

    def compute(batch: pa.RecordBatch) -> DerivedBatches:
        for chunk, x_0, noise in _noise_chunks(batch, "pixels"):
            chunk = chunk.drop_columns("pixels")
            x_0 = x_0.T.astype(np.float32, copy=False)
            noise = np.ascontiguousarray(noise.T)
            steps_per_batch = max(1, 4 * VALUES_PER_CHUNK // x_0.size)
            for start in range(0, len(timesteps), steps_per_batch):
                t = timesteps[start : start + steps_per_batch]
                frames = add_noise(x_0, noise, t[:, None, None], coefficients).reshape(
                    -1, x_0.shape[1]
                )
                repeated = chunk.take(np.tile(np.arange(chunk.num_rows), len(t)))
                yield repeated, [
                    pa.array(t.repeat(chunk.num_rows)),
                    from_matrix(np.clip((frames + 1) / 2, 0, 1)),
                ]

    keyed = with_noise_key(tensors, key_cols, seed)
    return derive(
        keyed, compute, "t bigint, frame array<float>", ["pixels", "noise_key"]
    )


def sweep_pictures(
    tensors: DataFrame,
    key_cols: Sequence[str],
    stride: int = 10,
    seed: int = 0,
    schedule: NoiseSchedule = COSINE,
) -> DataFrame:
    """Generate `sweep` frames for square tensors, rounding each down to 8-bit `pixels` within the task.

    `antidiagonal` holds the pixel bytes from the top-right corner to the bottom-left corner.
    """
    coefficients = schedule.arrays(tensors.sparkSession)

    def compute(batch: pa.RecordBatch) -> DerivedBatches:
        for chunk, x_0, noise in _noise_chunks(batch, "pixels"):
            side = math.isqrt(len(x_0) // 3)
            for t in range(0, schedule.timesteps, stride):
                # The extra 0.001 prevents float32 rounding from lowering noise-free pixel values by one.
                frames = np.clip(
                    add_noise(x_0.T, noise.T, t, coefficients) * 127.5 + 127.501, 0, 255
                )
                images = frames.astype(np.uint8).reshape(-1, side, side, 3)
                antidiagonals = images[:, np.arange(side), np.arange(side)[::-1]]
                packed = (
                    pa.array(map(np.ndarray.tobytes, arrays), pa.binary())
                    for arrays in (images, antidiagonals)
                )
                yield chunk, [pa.repeat(t, chunk.num_rows), *packed]

    keyed = with_noise_key(tensors, key_cols, seed)
    return derive(
        keyed,
        compute,
        "t bigint, pixels binary, antidiagonal binary",
        ["pixels", "noise_key"],
    )


def denoise_step(
    examples: DataFrame,
    key_cols: Sequence[str],
    seed: int = 0,
    schedule: NoiseSchedule = COSINE,
) -> DataFrame:
    """Run one denoising step, replacing `x_t` and `noise_pred` with the mean `mu` and the sampled `x_next`."""
    coefficients = schedule.arrays(examples.sparkSession)

    def compute(batch: pa.RecordBatch) -> DerivedBatches:
        for chunk, x_t, noise in _noise_chunks(batch, "x_t"):
            t = chunk["t"].to_numpy()
            mean = denoised_mean(
                x_t.astype(np.float64),
                to_matrix(chunk["noise_pred"]).T,
                t,
                coefficients,
            )
            yield chunk, [
                from_matrix(mean.T),
                from_matrix(perturb(mean, noise, t, coefficients).T),
            ]

    keyed = with_noise_key(examples, key_cols, seed, "reverse step")
    return derive(
        keyed,
        compute,
        "mu array<double>, x_next array<double>",
        ["x_t", "noise_pred", "noise_key"],
    )
