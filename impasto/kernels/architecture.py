"""Denoising U-Net architecture: parameter shapes and their layout in a single flat vector."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

Shape = tuple[int, ...]

# Limit the model size because every task holds a copy of the weights.
MAX_WEIGHTS = 1 << 27


@dataclass(frozen=True)
class Architecture:
    """U-Net dimensions. `widths` holds the channel counts of the input image and of each encoder.

    Each encoder halves the height and width. `time_widths` holds the dimensions of the timestep
    encoding, the MLP hidden layer and the time embedding.
    """

    widths: tuple[int, ...]
    time_widths: tuple[int, int, int]

    def __post_init__(self) -> None:
        if len(self.widths) < 2 or self.widths[0] != 3:
            raise ValueError(
                "A denoiser takes three channels and has at least one encoder"
            )
        if self.size > MAX_WEIGHTS:
            raise ValueError(
                f"{self.size} weights are too many to broadcast; at most {MAX_WEIGHTS}"
            )

    @classmethod
    def scaled(cls, depth: int = 5, width: int = 64) -> Architecture:
        """Build a U-Net with `depth` encoders whose channels double from `width`. Defaults suit 256x256 images."""
        return cls(
            (3, *(width << level for level in range(depth))),
            (4 * width, 8 * width, 4 * width),
        )

    @classmethod
    def of(cls, shapes: Mapping[str, Shape]) -> Architecture:
        """Infer depth and widths from saved parameter shapes. Raise ValueError if incomplete or inconsistent."""
        try:
            hidden_dim, encoding_dim = shapes["time_embed.mlp.0.weight"]
            embedding_dim, _ = shapes["time_embed.mlp.2.weight"]
            widths = [3, *shapes["encoders.0.cnn.0.weight"][:1]]
        except KeyError as exc:
            raise ValueError(f"The weights are incomplete: {exc} is missing") from None
        while kernel_shape := shapes.get(f"encoders.{len(widths) - 1}.cnn.0.weight"):
            widths.append(kernel_shape[0])
        architecture = cls(tuple(widths), (encoding_dim, hidden_dim, embedding_dim))
        architecture.require(shapes)
        return architecture

    def require(self, shapes: Mapping[str, Shape]) -> None:
        """Raise ValueError unless `shapes` exactly matches this architecture's parameter names and shapes."""
        mismatched = sorted({name for name, _ in self.shapes.items() ^ shapes.items()})
        if mismatched:
            raise ValueError(
                f"The weights are incomplete or have the wrong shape: {', '.join(mismatched)}"
            )

    @property
    def depth(self) -> int:
        return len(self.widths) - 1

    @property
    def side_multiple(self) -> int:
        """The total downsampling factor. An image's side length must be a multiple of it."""
        return 2**self.depth

    def require_side(self, side: int) -> None:
        if side <= 0 or side % self.side_multiple:
            raise ValueError(
                f"The network takes sides that are multiples of {self.side_multiple}, not {side}"
            )

    def feature_width(self, side: int) -> int:
        """Return the flattened size of the bottleneck output for the given image side length."""
        return self.widths[-1] * (side // self.side_multiple) ** 2

    @cached_property
    def encoders(self) -> list[str]:
        return [f"encoders.{level}" for level in range(self.depth)]

    @cached_property
    def decoders(self) -> list[str]:
        return [f"decoders.{level}" for level in range(self.depth)]

    @cached_property
    def blocks(self) -> list[str]:
        return [*self.encoders, "bottleneck", *self.decoders]

    @cached_property
    def shapes(self) -> dict[str, Shape]:
        """Parameter shapes by name, in the order of the flat vector."""
        encoding_dim, hidden_dim, embedding_dim = self.time_widths
        layers = [
            ("time_embed.mlp.0", (hidden_dim, encoding_dim), hidden_dim),
            ("time_embed.mlp.2", (embedding_dim, hidden_dim), embedding_dim),
        ]
        channels = [*self.widths, *reversed(self.widths)]
        for block, in_channels, out_channels in zip(
            self.blocks, channels, channels[1:]
        ):
            layers.append(
                (f"{block}.time_proj", (out_channels, embedding_dim), out_channels)
            )
            if block in self.decoders:
                layers.append(
                    (
                        f"{block}.up_cnn.0",
                        (in_channels, out_channels, 2, 2),
                        out_channels,
                    )
                )
                layers.append(
                    (
                        f"{block}.up_cnn.2",
                        (out_channels, out_channels, 3, 3),
                        out_channels,
                    )
                )
            else:
                layers.append(
                    (f"{block}.cnn.0", (out_channels, in_channels, 3, 3), out_channels)
                )
                layers.append(
                    (f"{block}.cnn.2", (out_channels, out_channels, 3, 3), out_channels)
                )
        layers.append(("output", (3, 3, 1, 1), 3))
        shapes = {}
        for layer, weight_shape, bias_size in layers:
            shapes[f"{layer}.weight"], shapes[f"{layer}.bias"] = weight_shape, (
                bias_size,
            )
        return shapes

    @cached_property
    def size(self) -> int:
        """The total parameter count, including biases."""
        return sum(map(math.prod, self.shapes.values()))

    @cached_property
    def _stretches(self) -> list[tuple[str, slice, Shape]]:
        bounds = pairwise(accumulate(map(math.prod, self.shapes.values()), initial=0))
        return [
            (name, slice(*offsets), shape)
            for (name, shape), offsets in zip(self.shapes.items(), bounds)
        ]

    def split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into reshaped views, keyed by parameter name."""
        return {
            name: vector[param_slice].reshape(shape)
            for name, param_slice, shape in self._stretches
        }

    def fresh_weights(self, seed: int) -> np.ndarray:
        """Initialize a flat float32 weight vector, sampling each layer uniformly within +/- 1/sqrt(fan-in)."""
        vector = np.random.default_rng(seed).random(self.size, np.float32) * 2 - 1
        for name, param in self.split(vector).items():
            layer = name.rpartition(".")[0]
            param /= math.sqrt(math.prod(self.shapes[f"{layer}.weight"][1:]))
        return vector
