"""Naive reference implementations used as test oracles. They share no code with the library."""

from __future__ import annotations

import math
import re
import struct
import zlib
from collections import Counter
from urllib.parse import unquote

import numpy as np

_COSINE_CURVE = np.cos((np.arange(1001) / 1000 + 0.008) / 1.008 * np.pi / 2) ** 2
ALPHA_BAR = _COSINE_CURVE[:-1] / _COSINE_CURVE[0]
BETA = np.clip(1 - _COSINE_CURVE[1:] / _COSINE_CURVE[:-1], 0, 0.9999)


def label(file_name: str | None) -> str | None:
    split_positions = [
        match.start() for match in re.finditer("_[0-9]", file_name or "")
    ]
    return (file_name[: split_positions[-1]] or None) if split_positions else None


def uri_file_name(uri: str | None) -> str | None:
    if uri is None:
        return None
    name = uri.split("/")[-1]
    try:
        return (
            name
            if re.search("%(?![0-9A-Fa-f]{2})", name)
            else unquote(name, errors="strict")
        )
    except UnicodeDecodeError:
        return name


def is_listed(file: dict) -> bool:
    return len(file["content"]) > 0 and file["file_name"][0] not in "_."


def is_finite_vector(values: list | None, length: int) -> bool:
    return (
        values is not None
        and len(values) == length
        and all(v is not None and math.isfinite(v) for v in values)
    )


def is_square(row: dict, *columns: str) -> bool:
    return (row["side"] or 0) > 0 and all(
        is_finite_vector(row[name], 3 * row["side"] ** 2) for name in columns
    )


def is_valid_tensor(tensor: dict) -> bool:
    height = tensor["height"] or 0
    width = tensor["width"] or 0
    is_well_formed = (
        min(height, width) > 0
        and tensor["channels"] == 3
        and is_finite_vector(tensor["pixels"], 3 * height * width)
    )
    return is_well_formed and max(map(abs, tensor["pixels"])) <= 1


def is_trainable(tensor: dict) -> bool:
    return is_valid_tensor(tensor) and tensor["height"] == tensor["width"] == 8


def is_scorable(example: dict, *columns: str) -> bool:
    return (
        example["t"] in range(1000)
        and is_square(example, "x_t", *columns)
        and example["side"] % 4 == 0
    )


def to_rgb(image: dict | None) -> np.ndarray | None:
    """Convert a decoded image to an RGB array of shape (height, width, 3), or return None if it is invalid."""
    height, width, channels, data = (
        (image or {}).get(name) for name in ("height", "width", "nchannels", "data")
    )
    if (
        None in (height, width, data)
        or min(height, width) <= 0
        or channels not in (1, 3, 4)
    ):
        return None
    if len(data) != height * width * channels:
        return None
    return np.frombuffer(data, np.uint8).reshape(height, width, channels)[
        :, :, [0, 0, 0] if channels == 1 else [2, 1, 0]
    ]


def latest_scans(scans: list[dict]) -> dict[str, dict]:
    """Return the latest valid scan for each origin."""
    valid_scans = [
        scan
        for scan in scans
        if scan["origin"] is not None and to_rgb(scan) is not None
    ]
    valid_scans.sort(
        key=lambda scan: (
            scan["scanned_at"] is not None,
            scan["scanned_at"],
            scan["image_id"],
        )
    )
    return {scan["origin"]: scan for scan in valid_scans}


def resize(image: np.ndarray, side: int = 256) -> np.ndarray:
    """Resize an image with antialiasing, using only integer arithmetic."""
    sums = image.astype(np.int64)
    total_weights = np.ones((1, 1, 1), np.int64)
    for _ in range(2):
        length = len(sums)
        row_sums = np.zeros((side, *sums.shape[1:]), np.int64)
        row_weights = np.zeros((side, 1, 1), np.int64)
        for j in range(length):
            weights = 2 * max(length, side) - np.abs(
                (2 * j + 1) * side - (2 * np.arange(side) + 1) * length
            )
            row_sums[weights > 0] += weights[weights > 0, None, None] * sums[j]
            row_weights[weights > 0] += weights[weights > 0, None, None]
        sums = row_sums.transpose(1, 0, 2)
        total_weights = (total_weights * row_weights).transpose(1, 0, 2)
    quotient, remainder = np.divmod(sums, total_weights)
    return (
        quotient
        + (
            (2 * remainder > total_weights)
            | ((2 * remainder == total_weights) & (quotient % 2 == 1))
        )
    ).astype(np.uint8)


def to_tensor(image: np.ndarray, side: int = 256) -> np.ndarray:
    return resize(image, side) / 255 * 2 - 1


def quantize(frame: list[float]) -> np.ndarray:
    side = math.isqrt(len(frame) // 3)
    levels = [math.floor(255 * min(max((value + 1) / 2, 0), 1)) for value in frame]
    return np.array(levels, np.uint8).reshape(3, side, side).transpose(1, 2, 0)


def latest_frames(frames: list[dict]) -> dict[int, dict]:
    valid_frames = sorted(
        (frame for frame in frames if is_square(frame, "frame")),
        key=lambda frame: frame["step"],
    )
    return {frame["sample_id"]: frame for frame in valid_frames}


def encode_png(image: np.ndarray) -> bytes:
    """Encode an image as a grayscale, RGB or RGBA PNG, depending on its channel count."""
    height, width, channels = image.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in image))
    png_bytes = b"\x89PNG\r\n\x1a\n"
    for chunk_type, payload in ((b"IHDR", header), (b"IDAT", data), (b"IEND", b"")):
        png_bytes += (
            len(payload).to_bytes(4)
            + chunk_type
            + payload
            + zlib.crc32(chunk_type + payload).to_bytes(4)
        )
    return png_bytes


def decode_png(file: bytes) -> np.ndarray | None:
    """Decode an 8-bit grayscale, RGB or RGBA PNG to an HWC array, or return None if it is not a complete PNG."""
    if not file.startswith(b"\x89PNG\r\n\x1a\n") or file[-8:-4] != b"IEND":
        return None
    offset, data = 8, b""
    while offset < len(file):
        end = offset + 8 + int.from_bytes(file[offset : offset + 4])
        assert zlib.crc32(file[offset + 4 : end]).to_bytes(4) == file[end : end + 4]
        data += (
            file[offset + 8 : end] if file[offset + 4 : offset + 8] == b"IDAT" else b""
        )
        offset = end + 4
    width, height, bit_depth, color_type = struct.unpack(">IIBB", file[16:26])
    assert bit_depth == 8
    channels = {0: 1, 2: 3, 6: 4}[color_type]
    scanlines = [[0] * (width + 1) * channels]
    for filter_type, *values in (
        np.frombuffer(zlib.decompress(data), np.uint8).reshape(height, -1).tolist()
    ):
        scanline = [0] * channels
        for i, value in enumerate(values):
            left, up, upper_left = (
                scanline[i],
                scanlines[-1][i + channels],
                scanlines[-1][i],
            )
            if filter_type == 4:
                predictor = min(
                    (left, up, upper_left),
                    key=lambda neighbor: abs(left + up - upper_left - neighbor),
                )
            else:
                predictor = (0, left, up, (left + up) // 2)[filter_type]
            scanline.append((value + predictor) % 256)
        scanlines.append(scanline)
    return np.array(scanlines, np.uint8).reshape(height + 1, width + 1, channels)[
        1:, 1:
    ]


def encode_solid_jpeg(levels: list[int], height: int, width: int) -> bytes:
    """Encode a solid-color baseline JPEG of up to 8x8 pixels from a gray level or Y, Cb and Cr values."""

    def encode_segment(marker: int, payload: list[int]) -> bytes:
        return bytes([0xFF, marker, *(len(payload) + 2).to_bytes(2), *payload])

    # Per component: the DC coefficient's size in four bits, its value, and a one-bit end-of-block code.
    bits = ""
    for dc in (level - 128 for level in levels):
        num_bits = dc.bit_length()
        bits += f"{num_bits:04b}" + f"{(dc - (dc < 0)) % 256:08b}"[8 - num_bits :] + "0"
    bits += "1" * (-len(bits) % 8)
    components = range(1, len(levels) + 1)
    parts = [
        b"\xff\xd8",
        encode_segment(0xE0, [*b"JFIF", 0, 1, 1, 0, 0, 1, 0, 1, 0, 0]),
        encode_segment(0xDB, [0, *[8] * 64]),
        encode_segment(
            0xC0,
            [
                8,
                0,
                height,
                0,
                width,
                len(levels),
                *(byte for c in components for byte in (c, 0x11, 0)),
            ],
        ),
        encode_segment(0xC4, [0x00, 0, 0, 0, 12, *[0] * 12, *range(12)]),
        encode_segment(0xC4, [0x10, 1, *[0] * 15, 0]),
        encode_segment(
            0xDA,
            [len(levels), *(byte for c in components for byte in (c, 0)), 0, 63, 0],
        ),
        int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
        b"\xff\xd9",
    ]
    return b"".join(parts)


def image_shape(file: bytes) -> tuple[int, int, int] | None:
    """Return (height, width, channels) from the header of a complete PNG or baseline JPEG, otherwise None."""
    if file.startswith(b"\x89PNG") and file[-8:-4] == b"IEND":
        width, height, _, color_type = struct.unpack(">IIBB", file[16:26])
        return height, width, {0: 1, 2: 3, 6: 4}[color_type]
    if file.startswith(b"\xff\xd8") and file.endswith(b"\xff\xd9"):
        offset = 2
        while file[offset + 1] != 0xC0:
            offset += 2 + int.from_bytes(file[offset + 2 : offset + 4])
        return struct.unpack(">HHB", file[offset + 5 : offset + 10])
    return None


class ReferenceDenoiser:
    """Reference denoiser that operates on NCHW arrays, with weights keyed by parameter name."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {
            entry: np.array(values, np.float64) for entry, values in weights.items()
        }
        self.depth = sum(
            entry.startswith("encoders") and entry.endswith("cnn.0.bias")
            for entry in weights
        )

    @classmethod
    def saved(cls, model_state: list[dict]) -> ReferenceDenoiser:
        return cls(entries(model_state, "model"))

    def dense(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[f"{name}.weight"].T + self.weights[f"{name}.bias"]

    def convolution(self, name: str, x: np.ndarray) -> np.ndarray:
        kernel = self.weights[f"{name}.weight"]
        side = x.shape[-1]
        padding = kernel.shape[-1] // 2
        padded = np.pad(x, [(0, 0), (0, 0), (padding, padding), (padding, padding)])
        y = self.weights[f"{name}.bias"]
        for i, j in np.ndindex(kernel.shape[2:]):
            y = y + np.tensordot(
                padded[:, :, i : i + side, j : j + side], kernel[:, :, i, j], (1, 1)
            )
        return y.transpose(0, 3, 1, 2)

    def doubling(self, name: str, x: np.ndarray) -> np.ndarray:
        kernel = self.weights[f"{name}.weight"]
        side = x.shape[-1]
        y = np.zeros((len(x), kernel.shape[1], 2 * side, 2 * side))
        for i, j in np.ndindex(2, 2):
            y[:, :, i::2, j::2] = np.einsum("ncyx,co->noyx", x, kernel[:, :, i, j])
        return y + self.weights[f"{name}.bias"][:, None, None]

    def time(self, t: list[int]) -> np.ndarray:
        embedding_dim = self.weights["time_embed.mlp.0.weight"].shape[1]
        angles = np.outer(
            t,
            [
                10000 ** (-2 * k / embedding_dim)
                for k in range(math.ceil(embedding_dim / 2))
            ],
        )
        hidden = self.dense(
            "time_embed.mlp.0",
            np.hstack([np.sin(angles), np.cos(angles)])[:, :embedding_dim],
        )
        return self.dense("time_embed.mlp.2", hidden / (1 + np.exp(-hidden)))

    def run(
        self, flat_inputs: list[list[float]], t: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened predictions and bottleneck activations for flattened inputs of equal size."""
        side = math.isqrt(len(flat_inputs[0]) // 3)
        x = y = np.reshape(flat_inputs, (-1, 3, side, side))
        time_embedding, skips = self.time(t), []

        def apply_block_tail(
            block: str, submodule: str, first_output: np.ndarray
        ) -> np.ndarray:
            second_output = self.convolution(
                f"{block}.{submodule}.2", first_output.clip(0)
            ).clip(0)
            return (
                second_output
                + self.dense(f"{block}.time_proj", time_embedding)[:, :, None, None]
            )

        for block in (f"encoders.{level}" for level in range(self.depth)):
            y = apply_block_tail(
                block, "cnn", self.convolution(f"{block}.cnn.0", y)[:, :, ::2, ::2]
            )
            skips.append(y)
        y = bottleneck = apply_block_tail(
            "bottleneck", "cnn", self.convolution("bottleneck.cnn.0", y)
        )
        for block in (f"decoders.{level}" for level in range(self.depth)):
            y = apply_block_tail(
                block, "up_cnn", self.doubling(f"{block}.up_cnn.0", y + skips.pop())
            )
        return (self.convolution("output", y) + x).reshape(
            len(x), -1
        ), bottleneck.reshape(len(x), -1)

    def loss(self, examples: list[dict]) -> float:
        """Return the mean squared error over all elements of the scorable examples."""
        examples = [example for example in examples if is_scorable(example, "noise")]
        errors = []
        for side in {example["side"] for example in examples}:
            x, t, noise = zip(
                *(
                    (row["x_t"], row["t"], row["noise"])
                    for row in examples
                    if row["side"] == side
                )
            )
            errors.append((self.run(x, t)[0] - noise).ravel())
        return float(np.mean(np.concatenate(errors) ** 2))

    def denoise(
        self, states: np.ndarray, timesteps: range, rng: np.random.Generator
    ) -> np.ndarray:
        for t in timesteps:
            states = reverse_mean(states, self.run(states, [t])[0], t)
            states = states + (t > 0) * math.sqrt(BETA[t]) * rng.standard_normal(
                states.shape
            )
        return states


def entries(model_state: list[dict], kind: str) -> dict[str, np.ndarray]:
    return {
        row["entry"]: np.reshape(row["vals"], row["shape"])
        for row in model_state
        if row["kind"] == kind
    }


def add_noise(x_0, noise, t: int) -> np.ndarray:
    return math.sqrt(ALPHA_BAR[t]) * np.array(x_0) + math.sqrt(
        1 - ALPHA_BAR[t]
    ) * np.array(noise)


def reverse_mean(x_t, noise_pred, t: int) -> np.ndarray:
    noise_coeff = BETA[t] / math.sqrt(1 - ALPHA_BAR[t]) if t else 0
    return (np.array(x_t) - noise_coeff * np.array(noise_pred)) / math.sqrt(1 - BETA[t])


def plateau_rates(
    losses: list[float],
    lr: float = 1e-3,
    best_loss: float | None = None,
    bad_epochs: int = 0,
) -> list[tuple]:
    """Return the reduce-on-plateau learning rate and bad epoch count after each loss."""
    states = []
    for loss in losses:
        bad_epochs += 1
        if best_loss is None or loss < best_loss * (1 - 1e-4):
            best_loss, bad_epochs = loss, 0
        if bad_epochs > 3:
            lr, bad_epochs = max(lr * 0.1, 1e-8), 0
        states.append((lr, bad_epochs))
    return states


def vectors(activations: list[dict]) -> tuple[list[int], np.ndarray]:
    """Return the sample IDs and feature vectors of valid activations, in ascending ID order."""
    valid_rows = sorted(
        (row["sample_id"], row["features"])
        for row in activations
        if is_finite_vector(row["features"], 64)
    )
    return [row[0] for row in valid_rows], np.array([row[1] for row in valid_rows])


def neighbors_by_distance(
    points: np.ndarray, index: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.sqrt(np.square(points - points[index]).sum(axis=1))
    order = np.argsort(distances, kind="stable")
    return order[order != index], distances


def neighbor_graph(
    ids: list[int], points: np.ndarray, num_neighbors: int = 14
) -> list[dict]:
    edges = []
    for index, sample_id in enumerate(ids):
        order, distances = neighbors_by_distance(points, index)
        for rank, neighbor in enumerate(order[:num_neighbors], 1):
            edges.append(
                {
                    "sample_id": sample_id,
                    "neighbor_rank": rank,
                    "neighbor_id": ids[neighbor],
                    "distance": distances[neighbor],
                }
            )
    return edges


def fuzzy_graph(ids: list[int], points: np.ndarray) -> list[dict]:
    no_edge_probs = {}
    for index, sample_id in enumerate(ids):
        order, distances = neighbors_by_distance(points, index)
        distances = distances[order[:14]]
        weights = np.ones(len(distances))
        if distances.any() and len(distances) > math.log2(15):
            shifted_distances = (distances - distances[distances > 0].min()).clip(0)
            sigma = 0.001 * distances.sum() / 15
            for factor in (2, 1.05, 1.002, 1.0001, 1.000005):
                while np.exp(-shifted_distances / (sigma * factor)).sum() < math.log2(
                    15
                ):
                    sigma *= factor
            weights = np.exp(-shifted_distances / sigma)
        for neighbor, weight in zip(order, weights):
            pair = min(sample_id, ids[neighbor]), max(sample_id, ids[neighbor])
            no_edge_probs[pair] = no_edge_probs.get(pair, 1) * (1 - weight)
    return [
        {"sample_a": a, "sample_b": b, "weight": 1 - prob}
        for (a, b), prob in no_edge_probs.items()
    ]


def trustworthiness(points: np.ndarray, embedding: np.ndarray) -> float:
    """Return embedding trustworthiness: 1 if each point keeps its 14 nearest neighbors, about 0.5 if random."""
    num_points, rank_penalty = len(points), 0
    for index in range(num_points):
        ranks = np.zeros(num_points)
        ranks[neighbors_by_distance(points, index)[0]] = np.arange(1, num_points)
        rank_penalty += (
            (ranks[neighbors_by_distance(embedding, index)[0][:14]] - 14).clip(0).sum()
        )
    return 1 - 2 * rank_penalty / (14 * num_points * (2 * num_points - 43))


def compute_placement(points: list[dict]) -> list[dict]:
    """Compute the pixel offsets and canvas size for the points of a single atlas."""
    xs, ys = ([round(point[axis] * 400) for point in points] for axis in "xy")
    left, top = min(xs), min(ys)
    canvas = {
        "canvas_width": max(xs) - left + 256,
        "canvas_height": max(ys) - top + 256,
    }
    return [
        {"offset_x": x - left, "offset_y": y - top, **canvas} for x, y in zip(xs, ys)
    ]


def render_atlas(
    layout: list[dict], images: dict[int, np.ndarray]
) -> tuple[dict[tuple, dict], Counter]:
    """Render one atlas pixel by pixel and return its tiles keyed by (x, y) and visible pixel counts per sample."""
    tiles = {}
    for point in sorted(layout, key=lambda point: point["sample_id"]):
        image = images.get(point["sample_id"], np.zeros((0, 0, 3)))
        for row, column in np.ndindex(image.shape[:2]):
            x = point["offset_x"] + column
            y = point["offset_y"] + row
            if x < point["canvas_width"] and y < point["canvas_height"]:
                if (x // 256, y // 256) not in tiles:
                    tiles[x // 256, y // 256] = {
                        "pixels": np.zeros((256, 256, 3), np.uint8),
                        "owners": {},
                        "touching": set(),
                    }
                tile = tiles[x // 256, y // 256]
                tile["pixels"][y % 256, x % 256] = image[row, column]
                tile["owners"][x, y] = point["sample_id"]
                tile["touching"].add(point["sample_id"])
    return tiles, Counter(
        sample_id for tile in tiles.values() for sample_id in tile["owners"].values()
    )
