"""Denoising U-Net: noise prediction, bottleneck activations and loss gradients for a batch of examples."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np

from impasto.kernels.architecture import Architecture
from impasto.kernels.layers import Backward, convolve, dense, downsample, upsample

# The longest wavelength of the sinusoidal encoding, divided by 2 pi.
ENCODING_BASE = 10000

# Maps predicted and true noise to the element-wise loss and its gradient with respect to the prediction.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def encoding_frequencies(dim: int) -> np.ndarray:
    """Return the angular frequencies of a `dim`-dimensional sinusoidal encoding, decreasing from 1."""
    # Avoid np.power: its last bit varies across processors, and large timesteps amplify the difference.
    return np.array(
        [math.pow(ENCODING_BASE, -index / dim) for index in range(0, dim, 2)]
    )


def squared_error(
    prediction: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    error = prediction - noise
    return np.square(error), 2 * error


def absolute_error(
    prediction: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    error = prediction - noise
    return np.abs(error), np.sign(error)


def to_planes(rows: np.ndarray) -> np.ndarray:
    """Reshape rows of flattened channels-first square images to `(channels, height, width, batch)`."""
    side = math.isqrt(rows.shape[1] // 3)
    return np.ascontiguousarray(rows.T).reshape(3, side, side, len(rows))


def to_rows(planes: np.ndarray) -> np.ndarray:
    """Flatten activations to one row per example, in channels-first order."""
    return planes.reshape(-1, planes.shape[-1]).T


class Denoiser:
    """A U-Net and its weights. Computation uses the dtype of the weight vector."""

    def __init__(self, architecture: Architecture, vector: np.ndarray):
        self.architecture = architecture
        self.vector = vector
        self.weights = architecture.split(vector)

    def __reduce__(self) -> tuple:
        return Denoiser, (self.architecture, self.vector)

    def astype(self, dtype: type) -> Denoiser:
        return Denoiser(self.architecture, self.vector.astype(dtype, copy=False))

    def _linear(
        self, name: str, op: Callable, x: np.ndarray
    ) -> tuple[np.ndarray, Backward | None]:
        return op(x, self.weights[f"{name}.weight"])

    def _layer(
        self,
        name: str,
        op: Callable,
        x: np.ndarray,
        tape: dict | None,
        relu: bool = False,
    ) -> np.ndarray:
        """Apply a layer, recording its backward function and activation derivative on `tape` if provided."""
        y, backward = self._linear(name, op, x)
        channels = y.reshape(len(y), -1)
        channels += self.weights[f"{name}.bias"][:, None]
        if relu:
            # NumPy vectorizes the maximum with an array, but not with a scalar.
            np.maximum(channels, np.zeros(channels.shape[1], y.dtype), out=channels)
        if tape is not None:
            tape[name] = backward, (y > 0 if relu else None)
        return y

    def time_vectors(self, t: np.ndarray, tape: dict | None = None) -> np.ndarray:
        """Return the timestep embeddings, with shape `(embedding_dim, timesteps)`."""
        encoding_dim = self.architecture.time_widths[0]
        angles = np.outer(encoding_frequencies(encoding_dim), t)
        encoding = np.concatenate([np.sin(angles), np.cos(angles)])[
            :encoding_dim
        ].astype(self.vector.dtype)
        hidden = self._layer("time_embed.mlp.0", dense, encoding, tape)
        sigmoid = (1 + np.tanh(hidden / 2)) / 2
        if tape is not None:
            tape["time_embed.mlp.0"] = tape["time_embed.mlp.0"][0], sigmoid * (
                1 + hidden * (1 - sigmoid)
            )
        return self._layer("time_embed.mlp.2", dense, hidden * sigmoid, tape)

    def time_shifts(
        self, t: np.ndarray, tape: dict | None = None
    ) -> dict[str, np.ndarray]:
        """Project timestep embeddings to an additive shift per block, with shape `(channels, 1, 1, timesteps)`."""
        embeddings = self.time_vectors(t, tape)
        return {
            block: self._layer(f"{block}.time_proj", dense, embeddings, tape)[
                :, None, None
            ]
            for block in self.architecture.blocks
        }

    def encode(
        self, x: np.ndarray, shifts: Mapping, tape: dict | None = None
    ) -> list[np.ndarray]:
        """Return the encoder outputs, followed by the bottleneck output."""
        outputs = []
        x = x.astype(self.vector.dtype, copy=False)
        for block in (*self.architecture.encoders, "bottleneck"):
            first_op = convolve if block == "bottleneck" else downsample
            x = self._layer(f"{block}.cnn.0", first_op, x, tape, relu=True)
            x = self._layer(f"{block}.cnn.2", convolve, x, tape, relu=True)
            x += shifts[block]
            outputs.append(x)
        return outputs

    def predict(
        self, x: np.ndarray, shifts: Mapping, tape: dict | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted noise in `x` and the bottleneck activations."""
        *skips, bottleneck = self.encode(x, shifts, tape)
        y = bottleneck
        for block, skip in zip(self.architecture.decoders, reversed(skips)):
            y = self._layer(f"{block}.up_cnn.0", upsample, y + skip, tape, relu=True)
            y = self._layer(f"{block}.up_cnn.2", convolve, y, tape, relu=True)
            y += shifts[block]
        prediction = self._layer("output", dense, y, tape)
        prediction += x
        return prediction, bottleneck

    def add_gradient(
        self,
        grad_buffer: np.ndarray,
        x: np.ndarray,
        t: np.ndarray,
        noise: np.ndarray,
        scale: np.ndarray,
        loss_fn: Loss = squared_error,
    ) -> np.ndarray:
        """Accumulate the gradient of sum(scale * loss) into `grad_buffer` and return each example's summed loss."""
        tape = {}
        param_grads = self.architecture.split(grad_buffer)
        losses, grad_prediction = loss_fn(
            self.predict(x, self.time_shifts(t, tape), tape)[0], noise
        )

        def backprop_layers(grad: np.ndarray, *layers: str) -> np.ndarray:
            for name in layers:
                backward, activation_derivative = tape.pop(name)
                if activation_derivative is not None:
                    grad = grad * activation_derivative
                param_grads[f"{name}.bias"] += grad.reshape(len(grad), -1).sum(axis=1)
                grad, grad_weight = backward(grad)
                param_grads[f"{name}.weight"] += grad_weight.reshape(
                    param_grads[f"{name}.weight"].shape
                )
            return grad

        time_grads, skip_grads = [], []

        def backprop_block(grad: np.ndarray, block: str, submodule: str) -> np.ndarray:
            time_grads.append(
                backprop_layers(grad.sum(axis=(1, 2)), f"{block}.time_proj")
            )
            return backprop_layers(
                grad, f"{block}.{submodule}.2", f"{block}.{submodule}.0"
            )

        grad = backprop_layers(
            grad_prediction * scale.astype(grad_prediction.dtype), "output"
        )
        for block in reversed(self.architecture.decoders):
            grad = backprop_block(grad, block, "up_cnn")
            skip_grads.append(grad)
        grad = backprop_block(grad, "bottleneck", "cnn")
        for block in reversed(self.architecture.encoders):
            grad = backprop_block(grad + skip_grads.pop(), block, "cnn")
        backprop_layers(sum(time_grads), "time_embed.mlp.2", "time_embed.mlp.0")
        return losses.sum(axis=(0, 1, 2), dtype=np.float64)


class CachedDenoiser(Denoiser):
    """An inference-only denoiser optimized for repeated forward passes during sampling.

    On small feature maps a layer is fastest as a single dense matrix, which is computed and cached on first use.
    """

    SMALL_MAP_VALUES = 300

    def __init__(self, model: Denoiser):
        super().__init__(model.architecture, model.vector)
        self._responses = {}

    def _linear(
        self, name: str, op: Callable, x: np.ndarray
    ) -> tuple[np.ndarray, None]:
        input_dim = x.size // x.shape[-1]
        if op is dense or input_dim > self.SMALL_MAP_VALUES:
            return super()._linear(name, op, x)[0], None
        if (name, input_dim) not in self._responses:
            impulses = np.eye(input_dim, dtype=x.dtype).reshape(
                *x.shape[:-1], input_dim
            )
            self._responses[name, input_dim] = super()._linear(name, op, impulses)[0]
        responses = self._responses[name, input_dim]
        return (responses.reshape(-1, input_dim) @ x.reshape(input_dim, -1)).reshape(
            *responses.shape[:-1], -1
        ), None
