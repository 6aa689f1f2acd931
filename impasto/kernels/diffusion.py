"""Forward and reverse diffusion steps for arrays whose last axis is the batch dimension.

`schedule` holds the noise schedule's coefficients as arrays indexed by timestep.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

NoiseLevels = Mapping[str, np.ndarray]


def add_noise(
    x_0: np.ndarray, noise: np.ndarray, t: np.ndarray | int, schedule: NoiseLevels
) -> np.ndarray:
    """Apply forward diffusion to the clean image `x_0`, returning the noisy image at timestep `t`."""
    signal_scale = schedule["sqrt_alpha_bar"][t].astype(x_0.dtype)
    noise_scale = schedule["sqrt_one_minus_alpha_bar"][t].astype(x_0.dtype)
    return signal_scale * x_0 + noise_scale * noise


def denoised_mean(
    x_t: np.ndarray, noise_pred: np.ndarray, t: np.ndarray | int, schedule: NoiseLevels
) -> np.ndarray:
    """Return the mean of the sample at the previous timestep, given the predicted noise in `x_t`.

    The prediction is ignored at timesteps where the schedule has not yet added any noise.
    """
    beta = schedule["beta"][t]
    noise_std = schedule["sqrt_one_minus_alpha_bar"][t]
    noise_scale = (beta / np.where(noise_std > 0, noise_std, np.inf)).astype(x_t.dtype)
    return (x_t - noise_scale * noise_pred) / np.sqrt(1 - beta).astype(x_t.dtype)


def perturb(
    mean: np.ndarray, noise: np.ndarray, t: np.ndarray | int, schedule: NoiseLevels
) -> np.ndarray:
    """Draw the previous timestep's sample around `mean`. The final step, at `t = 0`, adds no noise."""
    return mean + (np.sqrt(schedule["beta"][t]) * (t > 0)).astype(mean.dtype) * noise
