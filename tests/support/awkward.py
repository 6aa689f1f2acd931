"""Small edge-case test tables. All names, text and corrupt files are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from impasto.kernels.architecture import Architecture
from tests.support.plain import encode_png

SMALL_NETWORK = Architecture.scaled(depth=2, width=8)

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_BYTES = pa.binary()
_FLOATS = pa.list_(pa.float32())
_TIME = pa.timestamp("us", "UTC")
_IMAGE_STRUCT = pa.struct(
    {
        "origin": _TEXT,
        "height": _INT,
        "width": _INT,
        "nchannels": _INT,
        "mode": _INT,
        "data": _BYTES,
    }
)
_BATCH_FIELDS = {"run_id": _LONG, "epoch": _INT, "shard": _INT, "batch": _INT}

SCHEMAS = {
    "artist_csv_files": {"file_name": _TEXT, "content": _TEXT},
    "image_files": {"file_name": _TEXT, "modified_at": _TIME, "content": _BYTES},
    "decoded_images": {"image_id": _LONG, "scanned_at": _TIME, "image": _IMAGE_STRUCT},
    "train_tensors": {
        "tensor_id": _LONG,
        "height": _INT,
        "width": _INT,
        "channels": _INT,
        "pixels": _FLOATS,
    },
    "noised_examples": {
        **{"example_id": _LONG, **_BATCH_FIELDS, "t": _LONG, "side": _INT},
        **{"x_t": _FLOATS, "noise": _FLOATS, "noise_pred": _FLOATS},
    },
    "batch_losses": {
        **_BATCH_FIELDS,
        "batch_size": _INT,
        "loss": pa.float64(),
        "logged_at": _TIME,
    },
    "model_state": {
        "entry": _TEXT,
        "kind": _TEXT,
        "shape": pa.list_(_INT),
        "vals": _FLOATS,
    },
    "sample_requests": {"sample_id": _LONG, "side": _INT, "requested_at": _TIME},
    "sample_frames": {
        "sample_id": _LONG,
        "step": _INT,
        "side": _INT,
        "frame": _FLOATS,
        "saved_at": _TIME,
    },
    "activations": {"sample_id": _LONG, "features": _FLOATS},
    "atlas_points": {
        "sample_id": _LONG,
        "atlas_name": _TEXT,
        "x": pa.float32(),
        "y": pa.float32(),
    },
}

CSV_HEADER = "id,name,years,genre,nationality,bio,link,paintings,canvas_m2"


def timestamp_for_day(days: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> Path:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return data_dir


def _invalid_arrays(values: list[float]) -> list:
    """Return invalid variants of an array: null, empty, wrong length, or with a null or non-finite element."""
    return [
        None,
        [],
        values[:-1],
        [*values, 0.0],
        *([*values[:-1], invalid] for invalid in (None, nan, inf, -inf)),
    ]


def _csv_files() -> list[tuple]:
    unix_records = [
        '9007199254740993,Ana Bel,1900 – 1950,"Cubism,Fauvism",Nowish,"Said ""no"",\nthen left\\",x,2,1.5',
        "",
        '2,  Ana Bel ,,,,"one\r\ntwo\rthree",,3,2',
        "3,Short Record",
        "4,Long Record,a,b,c,d,e,1,.5,surplus,more",
        'five,Not Numbers,,,,,,3.0,"1,5"',
        ",,,,,,,,",
        ',"",,"",,"""",,,',
        "+7,   ,NULL,null,NaN,#no comment,back\\slash,-4,-1e3",
        "3,Short Record",
        "99999999999999999999,No Files,,,,,,0,NaN",
    ]
    windows_records = [
        '8,Osvarin Ax,,,,"kept\r\nas is\nhere",,2,"7."',
        "",
        "9,Ends Empty,,,,,,,",
        '10,"Ends Quoted"',
        '11,Ends Empty Quoted,""',
        "12,A 1",
        "13",
    ]
    mixed_newline_text = (
        f"14,Mixed One\n15,Mixed Two,,,,,,1,2\r\n\n16,No End,,,,{'long ' * 3000},,1,3"
    )
    return [
        ("unix.csv", "\n".join([CSV_HEADER, *unix_records, ""])),
        ("windows.csv", "\r\n".join([CSV_HEADER, *windows_records, "", ""])),
        ("mixed [1].csv", f"{CSV_HEADER}\r\n{mixed_newline_text}"),
        ("header only.csv", CSV_HEADER),
        ("_hidden.csv.gz", f"{CSV_HEADER}\n17,Oddly Filed\n"),
    ]


def _image_files(rng: np.random.Generator) -> list[tuple]:
    def make_png(height: int = 5, width: int = 7, channels: int = 3) -> bytes:
        return encode_png(
            rng.integers(256, size=(height, width, channels), dtype=np.uint8)
        )

    files = {
        "Ana_Bel_44.jpg": make_png(),
        "Ana_Bel_45.PNG": make_png(300, 3, 4),
        "A_1_22.png": make_png(1, 1, 1),
        "A_1_b.png": make_png(9, 270, 1),
        "Osvarin_Tühl_1.png": make_png(),
        "Osvarin_Tühl_1.png": make_png(),
        "Osvarin_Tühl_2.png": b"<html>",
        "Vosvarin_3_Osvarin.png": make_png(),
        "a+b %41 50% [x]{y}*?#'_7.tar.gz": make_png(),
        "line\nbreak_1.png": make_png(),
        "Study: Dusk_1.png": make_png(),
        "Ａ_1.png": make_png(),
        "\U0001f3a8_1.png": make_png(),
        "no extension_٣": make_png(),
        "dot_9.": make_png()[:40],
        "notes.txt": b"not a picture",
        "empty_1.jpg": b"",
        "_7.png": make_png(),
        "_a=b_1.png": make_png(),
        ".hidden_1.png": make_png(),
    }
    timestamps = [
        timestamp_for_day(-20089.25),
        timestamp_for_day(0.999999),
        timestamp_for_day(1),
        *(timestamp_for_day(i * 7.4) for i in range(len(files))),
    ]
    return [
        (name, modified_at, content)
        for (name, content), modified_at in zip(files.items(), timestamps)
    ]


def _decoded_images(rng: np.random.Generator) -> list[tuple]:
    def make_image(
        name: str | None, height=4, width=6, channels=3, num_bytes: int | None = None
    ) -> tuple:
        num_bytes = height * width * channels if num_bytes is None else num_bytes
        return (
            name and f"file:///on%20loan/{name}",
            height,
            width,
            channels,
            16,
            rng.bytes(num_bytes),
        )

    march_start = timestamp_for_day(59)
    scans = [
        (timestamp_for_day(1), make_image("Ana_Bel_1.png")),
        (timestamp_for_day(70), make_image("Ana_Bel_1.png", 7, 3, 1)),
        (timestamp_for_day(70), make_image("Ana_Bel_1.png", 2, 9, 4)),
        (timestamp_for_day(80), make_image("Ana_Bel_1.png", -1, -1, -1, 0)),
        (None, make_image("Ana_Bel_2.png", 256, 256)),
        (timestamp_for_day(2), make_image("Ana_Bel_3.png", 1, 1)),
        (None, make_image("Ana_Bel_3.png")),
        (march_start, make_image("Ana%5FBel_4.png", 600, 5)),
        (
            march_start - timedelta(microseconds=1),
            make_image("Osvarin_T%C3%BChl_1.png", 3, 513, 1),
        ),
        (timestamp_for_day(3), make_image("Osvarin_Tu%cc%88hl_1.png")),
        (timestamp_for_day(3), make_image("Osvarin_Tühl_2.png")),
        *(
            (timestamp_for_day(4), make_image(f"Ilvessa_{spelling}_1.png"))
            for spelling in "ABC"
        ),
        (timestamp_for_day(4), make_image("Maruvel_1.png", 256, 10)),
        *(
            (timestamp_for_day(5), make_image(name))
            for name in (
                "a+b%2Bc%2541_1",
                "50%_%41_1",
                "%zz%41_1",
                "%+1_1",
                "%-0_1",
                "end%4",
            )
        ),
        *(
            (timestamp_for_day(5), make_image(name))
            for name in (
                "%C3%41_1",
                "%C3x%A9_1",
                "%ED%A0%80_1",
                "%EF%BF%BD%41_1",
                "�%41_1",
            )
        ),
        *(
            (timestamp_for_day(6), make_image(name))
            for name in ("up%2Fdown_1", "folder/", None)
        ),
        (timestamp_for_day(7), None),
        (timestamp_for_day(7), make_image("Two_Channels_1.png", channels=2)),
        (timestamp_for_day(7), make_image("Short_1.png", num_bytes=71)),
        (timestamp_for_day(7), make_image("Negative_1.png", -2, -2, 3, 12)),
        (timestamp_for_day(7), make_image("Huge_1.png", INT_MAX, INT_MAX, 4, 4)),
        (timestamp_for_day(7), make_image("Unsized_1.png", None, 2, 3, 6)),
        (timestamp_for_day(7), ("file:///No_Data_1.png", 2, 2, 3, None, None)),
    ]
    return [(i - 3, *scan) for i, scan in enumerate(scans)]


def _train_tensors(rng: np.random.Generator) -> list[tuple]:
    def make_pixels(count: int = 192) -> list[float]:
        return rng.uniform(-1, 1, count).tolist()

    tensors = [
        *((8, 8, 3, make_pixels()) for _ in range(150)),
        *[(8, 8, 3, [-1.0, 1.0, -0.0] * 64)] * 2,
        (1, 1, 3, make_pixels(3)),
        (4, 16, 3, make_pixels()),
        (3, 5, 3, make_pixels(45)),
        *(
            (8, 8, 3, pixels)
            for pixels in (*_invalid_arrays(make_pixels()), [1.0000001] * 192)
        ),
        *(
            (*shape, make_pixels())
            for shape in (
                (None, 8, 3),
                (8, None, 3),
                (8, 8, None),
                (-8, -8, 3),
                (8, 6, 4),
            )
        ),
        (0, 8, 3, []),
        (INT_MAX, INT_MAX, 3, make_pixels(3)),
    ]
    # Simulate data skew: most IDs have the same remainder, so one shard gets nearly all rows.
    ids = [-LONG_MAX - 1, LONG_MAX, -3, *range(-400, 8 * len(tensors), 8)]
    return [(tensor_id, *tensor) for tensor_id, tensor in zip(ids, tensors)]


def _noised_examples(rng: np.random.Generator) -> list[tuple]:
    def make_example(t: int | None = 500, side: int | None = 4, **overrides) -> tuple:
        arrays = {
            name: rng.normal(size=3 * (side or 4) ** 2).tolist()
            for name in ("x_t", "noise", "noise_pred")
        }
        return t, side, *(arrays | overrides).values()

    examples = [
        *(
            make_example(t, side)
            for t in (0, 1, 99, 100, 999)
            for side in (4, 8, 12, 3)
        ),
        *(make_example(t) for t in (None, -1, 1000, LONG_MAX)),
        *(make_example(side=side) for side in (None, 0, -4)),
        *(
            make_example(**{name: invalid})
            for name in ("x_t", "noise", "noise_pred")
            for invalid in _invalid_arrays([0.5] * 48)
        ),
    ]
    return [
        (example_id, 1, 1, 0, example_id // 6, *row)
        for example_id, row in enumerate(examples)
    ]


def _batch_losses() -> list[tuple]:
    plateau_rows = [
        (1, epoch, 0, 0, 16, 1 - epoch * 1e-7, timestamp_for_day(epoch))
        for epoch in range(1, 40)
        if epoch != 7
    ]
    edge_case_rows = [
        (2, 1, 0, 0, None, nan, None),
        (2, 2, 0, 0, 16, 1.0, timestamp_for_day(1)),
        (2, 2, 1, 0, 4, 3.0, timestamp_for_day(1.5) + timedelta(microseconds=7)),
        *(
            (2, 2, 2, batch, batch_size, 9.0, None)
            for batch, batch_size in enumerate((None, 0, -5))
        ),
        *(
            (2, 3, 0, batch, INT_MAX, loss, None)
            for batch, loss in enumerate((None, inf, -inf))
        ),
        (2, 5, 0, 0, None, 0.0, timestamp_for_day(0.25)),
        (2, 6, 0, 0, 1, -1.0, timestamp_for_day(3)),
        (3, -1, 0, 0, 16, 0.5, None),
    ]
    return [*edge_case_rows, *reversed(plateau_rows), *edge_case_rows[:4]]


def model_state(architecture: Architecture = SMALL_NETWORK) -> list[tuple]:
    weights = architecture.fresh_weights(seed=5)
    vectors = {
        "model": weights,
        "exp_avg": weights[::-1] / 100,
        "exp_avg_sq": weights**2 / 50,
    }
    progress = {
        "epochs_done": 2,
        "updates_done": 7,
        "lr": 1e-4,
        "best_loss": 50,
        "bad_epochs": 1,
    }
    rows = [(name, "progress", [], [value]) for name, value in progress.items()]
    for kind, vector in vectors.items():
        rows += [
            (entry, kind, tensor.shape, tensor.ravel().tolist())
            for entry, tensor in architecture.split(vector).items()
        ]
    return rows[::-1]


def _sample_requests() -> list[tuple]:
    side_by_id = {-LONG_MAX: 8, 0: 8, 1: 8, 2: 4, 3: 12, 4: None, 5: 0, 6: -8, 7: 10}
    return [
        (sample_id, side, timestamp_for_day(-sample_id % 30))
        for sample_id, side in side_by_id.items()
    ] * 2


def _sample_frames(rng: np.random.Generator) -> list[tuple]:
    def make_frame(side: int = 4) -> tuple:
        return side, rng.normal(size=3 * side * side).tolist()

    boundary_values = [
        -1,
        0,
        1,
        -0.0,
        3e38,
        -3e38,
        1e-30,
        -1e-30,
        0.2,
        -0.6,
        1.0000001,
        0.99999994,
    ]
    frames = [
        *((1, step, *make_frame()) for step in (0, 10, 11, 998, 999)),
        *((2, step, 2, boundary_values) for step in (20, 30)),
        (3, 998, *make_frame(8)),
        *(
            (3, 999 + i, 4, invalid)
            for i, invalid in enumerate(_invalid_arrays([0.5] * 48))
        ),
        *(
            (4, step, side, [0.5] * 48)
            for step, side in enumerate((None, 0, -4, INT_MAX))
        ),
        (5, -10, *make_frame()),
        (6, 1000, *make_frame()),
        (7, 990, *make_frame()),
        (8, 970, *make_frame()),
        (-9, 999, *make_frame(260)),
    ]
    return [(*row, timestamp_for_day(-i)) for i, row in enumerate(frames)] * 2


def _activations(rng: np.random.Generator) -> list[tuple]:
    duplicate_vector = rng.normal(size=64).tolist()
    vectors = [
        *(rng.normal(size=(60, 64)) + rng.integers(3, size=(60, 1)) * 4).tolist(),
        *[duplicate_vector] * 40,
        *np.eye(64)[:20].tolist(),
        *([0.0] * 64, [-0.0] * 64, [1e4] * 64),
        *_invalid_arrays(duplicate_vector),
    ]
    return [
        (int(sample_id) - 20, vector)
        for sample_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


def _atlas_points() -> list[tuple]:
    points = [
        (-9, "main", 0.5, 0.25),
        (1, "main", 0.635, 0.635),
        (2, "main", 0.635, 0.635),
        (3, "main", 0.63, 0.64),
        (4, "main", 0, 0),
        *((1, name, 1, 1) for name in ("Main", "main ", "../up/one", "", "ü" * 200)),
        *((i, "halves", i / 32, -i / 32) for i in range(1, 8)),
        (1, "vast", -1e6, 1e6),
        (2, "vast", 1e6, -1e6),
        *(
            (10 + i, "vast", invalid, 0)
            for i, invalid in enumerate((None, nan, inf, 1.1e6))
        ),
        (1, "lost", 0, -inf),
    ]
    return points * 2


def tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(0)
    return {
        "artist_csv_files": _csv_files(),
        "image_files": _image_files(rng),
        "decoded_images": _decoded_images(rng),
        "train_tensors": _train_tensors(rng),
        "noised_examples": _noised_examples(rng),
        "batch_losses": _batch_losses(),
        "model_state": model_state(),
        "sample_requests": _sample_requests(),
        "sample_frames": _sample_frames(rng),
        "activations": _activations(rng),
        "atlas_points": _atlas_points(),
    }
