import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from impasto.kernels import pixels
from impasto.operators import pictures
from impasto.plans import pictures as jobs
from impasto.sources.files import decode_images, read_folder
from tests.support import plain
from tests.support.results import (
    assert_matches_sql,
    assert_rows_equal,
    index_by_key,
    rows,
    table,
)

IMAGE_SCHEMA = "name string, height int, width int, nchannels int, data binary"
SIDE_LENGTHS = st.integers(1, 70)


def decoded(data_dir) -> dict[int, np.ndarray | None]:
    return {
        row["image_id"]: plain.to_rgb(row["image"])
        for row in table(data_dir, "decoded_images")
    }


def test_image_scan(spark, data_dir):
    schema = (
        "file_name string, height int, width int, nchannels int, mode int, data binary"
    )
    scanned = index_by_key(rows(jobs.image_scan(spark, data_dir), schema), "file_name")
    files = {
        file["file_name"]: file["content"]
        for file in table(data_dir, "image_files")
        if plain.is_listed(file)
    }
    assert scanned.keys() == files.keys()
    for name, content in files.items():
        row = scanned[name]
        png = plain.decode_png(content)
        shape = plain.image_shape(content)
        assert (row["height"], row["width"], row["nchannels"]) == (
            shape or (-1, -1, -1)
        )
        assert row["mode"] == {1: 0, 3: 16, 4: 24, -1: -1}[row["nchannels"]]
        assert len(row["data"]) == np.prod(shape or 0)
        if png is not None:
            assert (
                row["data"]
                == png[
                    :, :, {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}[shape[2]]
                ].tobytes()
            )


def test_jpeg_decodes_color_as_bgr_and_preserves_grayscale(spark, tmp_path):
    (tmp_path / "orange.png").write_bytes(
        plain.encode_solid_jpeg([124, 86, 182], height=2, width=5)
    )
    (tmp_path / "gray.jpg").write_bytes(
        plain.encode_solid_jpeg([70], height=3, width=1)
    )
    scanned = index_by_key(
        rows(decode_images(read_folder(spark, tmp_path))), "file_name"
    )
    assert list(scanned["orange.png"]["data"]) == pytest.approx(
        [50, 100, 200] * 10, abs=1
    )
    assert list(scanned["gray.jpg"]["data"]) == [70] * 3


def test_image_flatten(spark, data_dir):
    schema = """image_id bigint, origin string, file_name string, height int, width int, nchannels int, mode int,
        data_bytes bigint, is_valid boolean"""
    result_df = jobs.image_flatten(spark, data_dir)
    assert all(
        row["file_name"] == plain.uri_file_name(row["origin"])
        for row in rows(result_df)
    )
    assert_matches_sql(
        result_df, schema, data_dir, jobs.IMAGE_FLATTEN_SQL, ["image_id"]
    )


def test_images_to_rgb(spark, data_dir):
    schema = "image_id bigint, height int, width int, rgb array<int>"
    assert_matches_sql(
        jobs.images_to_rgb(spark, data_dir),
        schema,
        data_dir,
        jobs.IMAGES_TO_RGB_SQL,
        ["image_id"],
    )


def test_normalize_images(spark, data_dir):
    schema = "image_id bigint, height int, width int, pixels array<float>"
    assert_matches_sql(
        jobs.normalize_images(spark, data_dir),
        schema,
        data_dir,
        jobs.NORMALIZE_IMAGES_SQL,
        ["image_id"],
    )


def test_resize_images(spark, data_dir):
    expected = []
    for image_id, image in decoded(data_dir).items():
        if image is not None:
            resized = plain.resize(image)
            channel_sums = dict(
                zip(["sum_r", "sum_g", "sum_b"], resized.sum(axis=(0, 1)))
            )
            expected.append(
                {
                    "image_id": image_id,
                    **channel_sums,
                    "pixel_sha256": hashlib.sha256(resized.tobytes()).hexdigest(),
                }
            )
    schema = (
        "image_id bigint, sum_r bigint, sum_g bigint, sum_b bigint, pixel_sha256 string"
    )
    assert_rows_equal(
        rows(jobs.resize_images(spark, data_dir), schema), expected, ["image_id"]
    )


def test_preprocess_images(spark, data_dir):
    expected = []
    for image_id, image in decoded(data_dir).items():
        summary = [None] * 4
        if image is not None:
            tensor = plain.to_tensor(image)
            summary = [
                *tensor.mean(axis=(0, 1)),
                np.concatenate([tensor[i, 255 - i] for i in range(256)]),
            ]
        columns = "mean_r", "mean_g", "mean_b", "antidiagonal"
        expected.append(
            {
                "image_id": image_id,
                "is_valid": image is not None,
                **dict(zip(columns, summary)),
            }
        )
    schema = """image_id bigint, is_valid boolean, mean_r double, mean_g double, mean_b double,
        antidiagonal array<float>"""
    assert_rows_equal(
        rows(jobs.preprocess_images(spark, data_dir), schema),
        expected,
        ["image_id"],
        absolute=1e-6,
    )


def test_image_profile_approx(spark, data_dir):
    schema = """nchannels int, images bigint, shrunk bigint, labels bigint,
        height_p50 int, height_p99 int, width_p50 int, width_p99 int"""
    profile = index_by_key(
        rows(jobs.image_profile_approx(spark, data_dir), schema), "nchannels"
    )
    valid_images = [
        row["image"]
        for row in table(data_dir, "decoded_images")
        if plain.to_rgb(row["image"]) is not None
    ]
    assert profile.keys() == {image["nchannels"] for image in valid_images}
    for channels, row in profile.items():
        images = [image for image in valid_images if image["nchannels"] == channels]
        num_labels = len(
            {plain.label(plain.uri_file_name(image["origin"])) for image in images}
            - {None}
        )
        assert row["images"] == len(images)
        assert row["shrunk"] == sum(
            max(image["height"], image["width"]) > 256 for image in images
        )
        assert row["labels"] == pytest.approx(num_labels, rel=0.05)
        for dimension in ("height", "width"):
            sizes = np.array([image[dimension] for image in images])
            for percentile in (50, 99):
                value = row[f"{dimension}_p{percentile}"]
                assert value in sizes
                assert (
                    np.mean(sizes < value) - 0.005
                    <= percentile / 100
                    <= np.mean(sizes <= value) + 0.005
                )


def test_transform_is_applied_to_preprocessed_tensor(spark):
    source_df = spark.createDataFrame(
        [("a", 1, 2, 3, bytes([0, 0, 255, 255, 0, 0]))], IMAGE_SCHEMA
    )
    (row,) = rows(pictures.preprocess(source_df, side=2, transform=np.fliplr))
    assert row == {
        "name": "a",
        "height": 1,
        "width": 2,
        "nchannels": 3,
        "pixels": [-1, -1, 1, 1, -1, -1] * 2,
    }


def test_preprocess_rejects_transform_that_changes_tensor_shape(spark):
    source_df = spark.createDataFrame([("a", 1, 1, 1, b"x")], IMAGE_SCHEMA)
    with pytest.raises(Exception, match="must be 2x2x3 float32"):
        pictures.preprocess(source_df, side=2, transform=np.ravel).collect()


def test_to_rgb_on_invalid_policies(spark):
    source_df = spark.createDataFrame(
        [("good", 1, 1, 1, b"\x07"), ("bad", -1, -1, -1, b"")], IMAGE_SCHEMA
    )
    assert dict(pictures.to_rgb(source_df, "drop").select("name", "rgb").collect()) == {
        "good": [7, 7, 7]
    }
    assert dict(pictures.to_rgb(source_df, "keep").select("name", "rgb").collect()) == {
        "good": [7, 7, 7],
        "bad": None,
    }
    with pytest.raises(Exception, match="Invalid picture"):
        pictures.to_rgb(source_df).collect()
    with pytest.raises(ValueError, match="on_invalid"):
        pictures.to_rgb(source_df, "ignore")


@pytest.mark.parametrize(
    ("line", "expected"), [([0, 70, 140, 210], [50, 160]), ([0, 100], [0, 25, 75, 100])]
)
def test_resize_matches_known_values(line, expected):
    image = pixels.to_rgb(bytes(line), 1, len(line))
    assert pixels.resize(image, len(expected))[0, :, 0].tolist() == expected


@settings(deadline=None, database=None, max_examples=200)
@given(
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    SIDE_LENGTHS | st.just(256),
    st.sampled_from([2, 256]),
    st.sampled_from([1, 3, 4]),
)
def test_resize_matches_reference_including_rounding_ties(
    height, width, side, levels, channels
):
    data = (
        np.random.default_rng(height)
        .integers(levels, size=height * width * channels, dtype=np.uint8)
        .tobytes()
    )
    image = pixels.to_rgb(data, height, width)
    assert np.array_equal(pixels.resize(image, side), plain.resize(image, side))


def test_quantize_nearest_inverts_normalize():
    levels = np.arange(256, dtype=np.uint8)
    normalized = pixels.normalize(levels)
    assert (normalized[0], normalized[-1]) == (-1, 1)
    assert np.array_equal(pixels.quantize(normalized, nearest=True), levels)


@settings(deadline=None, database=None, max_examples=20)
@given(SIDE_LENGTHS, SIDE_LENGTHS)
def test_png_round_trip(height, width):
    image = np.random.default_rng(width).integers(
        256, size=(height, width, 3), dtype=np.uint8
    )
    assert np.array_equal(
        plain.decode_png(pixels.encode_png(image.tobytes(), width)), image
    )


def test_encode_png_compresses_noisy_and_smooth_images():
    noise = (
        (np.random.default_rng(0).standard_normal((64, 64, 3)) * 127.5 + 127.5)
        .clip(0, 255)
        .astype(np.uint8)
    )
    smooth = np.indices((64, 64, 3)).sum(axis=0).astype(np.uint8)
    for image, max_size_ratio in ((noise, 0.85), (smooth, 0.1)):
        encoded = pixels.encode_png(image.tobytes(), 64)
        assert (
            np.array_equal(plain.decode_png(encoded), image)
            and len(encoded) < max_size_ratio * image.size
        )
