import hashlib
import math

import numpy as np
import pytest

from impasto.operators import atlas
from impasto.plans import atlas as jobs
from tests.support import plain
from tests.support.results import (
    assert_matches_sql,
    assert_rows_equal,
    index_by_key,
    query_duckdb,
    rows,
    table,
)

PLACEMENT_SCHEMA = "offset_x int, offset_y int, canvas_width int, canvas_height int"


def read_latest_images(data_dir) -> dict[int, np.ndarray]:
    latest_frames = plain.latest_frames(table(data_dir, "sample_frames"))
    return {
        sample_id: plain.quantize(row["frame"])
        for sample_id, row in latest_frames.items()
    }


def assert_placement_matches_reference(layout: list[dict]) -> None:
    assert [
        {name: row[name] for name in jobs.PLACEMENT_COLUMNS} for row in layout
    ] == plain.compute_placement(layout)


def assert_tiles_written(
    output_dir, atlas_name: str, tiles: dict, tolerance: int = 0
) -> None:
    assert {path.name for path in output_dir.glob("*.png")} == {
        f"atlas-{atlas_name}-{x}-{y}.png" for x, y in tiles
    }
    for (x, y), tile in list(tiles.items())[:25]:
        actual_pixels = plain.decode_png(
            (output_dir / f"atlas-{atlas_name}-{x}-{y}.png").read_bytes()
        )
        assert np.abs(actual_pixels.astype(int) - tile["pixels"]).max() <= tolerance


def trustworthiness(layout: list[dict], points) -> float:
    return plain.trustworthiness(
        np.array(points), np.array([[row["x"], row["y"]] for row in layout])
    )


def test_atlas_layout(spark, data_dir):
    expected_schema = f"atlas_name string, sample_id bigint, {PLACEMENT_SCHEMA}"
    assert_matches_sql(
        jobs.atlas_layout(spark, data_dir),
        expected_schema,
        data_dir,
        jobs.ATLAS_LAYOUT_SQL,
        ["atlas_name", "sample_id"],
    )


def test_atlas_composite(spark, data_dir, tmp_path):
    layout = query_duckdb(data_dir, jobs.ATLAS_LAYOUT_SQL)
    images = read_latest_images(data_dir)
    expected = []
    for atlas_name in {row["atlas_name"] for row in layout}:
        tiles, _ = plain.render_atlas(
            [row for row in layout if row["atlas_name"] == atlas_name], images
        )
        expected += [
            {
                **{"atlas_name": atlas_name, "tile_x": x, "tile_y": y},
                "pictures": len(tile["touching"]),
                "covered": len(tile["owners"]),
                "byte_sum": tile["pixels"].sum(),
                "pixel_sha256": hashlib.sha256(tile["pixels"].tobytes()).hexdigest(),
            }
            for (x, y), tile in tiles.items()
        ]
    expected_schema = """atlas_name string, tile_x int, tile_y int, pictures bigint, covered bigint,
        byte_sum bigint, pixel_sha256 string"""
    assert_rows_equal(
        rows(
            jobs.atlas_composite(spark, data_dir, tmp_path / "tiles"), expected_schema
        ),
        expected,
        atlas.TILE_KEY,
    )
    assert len(list((tmp_path / "tiles").glob("*.png"))) == len(expected)
    assert [path.name for path in tmp_path.iterdir()] == ["tiles"]


def test_composite_of_overlapping_images_is_independent_of_partition_count(spark):
    rng = np.random.default_rng(0)
    images = dict(enumerate(rng.integers(256, size=(900, 9, 9, 3), dtype=np.uint8)))
    layout = [
        {
            "sample_id": sample_id,
            "offset_x": x,
            "offset_y": y,
            "canvas_width": 600,
            "canvas_height": 600,
        }
        for sample_id, (x, y) in enumerate(
            rng.integers(235, 262, size=(900, 2)).tolist()
        )
    ]
    input_rows = [
        {
            **row,
            "atlas_name": "a",
            "side": 9,
            "pixels": images[row["sample_id"]].tobytes(),
        }
        for row in layout
    ]
    expected_tiles, visible_counts = plain.render_atlas(layout, images)
    for num_partitions in (1, 11):
        tiles_df = atlas.composite(
            spark.createDataFrame(input_rows).repartition(num_partitions)
        )
        actual_tiles = {
            (row["tile_x"], row["tile_y"]): (row["pictures"], row["pixels"])
            for row in rows(tiles_df)
        }
        assert actual_tiles == {
            key: (len(tile["touching"]), tile["pixels"].tobytes())
            for key, tile in expected_tiles.items()
        }
        assert (
            dict(atlas.visible_pixels(tiles_df).drop("atlas_name").collect())
            == visible_counts
        )


@pytest.mark.parametrize("max_side", [1024, 100])
def test_atlas_overview(spark, data_dir, tmp_path, max_side):
    expected_schema = "atlas_name string, shrink int, width int, height int, file_name string, pixel_sha256 string"
    overviews = index_by_key(
        rows(jobs.atlas_overview(spark, data_dir, tmp_path, max_side), expected_schema),
        "atlas_name",
    )
    layout = query_duckdb(data_dir, jobs.ATLAS_LAYOUT_SQL)
    images = read_latest_images(data_dir)
    assert overviews.keys() == {
        row["atlas_name"] for row in layout if row["sample_id"] in images
    }
    for atlas_name, row in overviews.items():
        points = [point for point in layout if point["atlas_name"] == atlas_name]
        canvas_shape = np.array([points[0]["canvas_height"], points[0]["canvas_width"]])
        downscale_factor = math.ceil(canvas_shape.max() / max_side)
        sums = np.zeros((*-(-canvas_shape // downscale_factor), 3), np.int64)
        for (x, y), tile in plain.render_atlas(points, images)[0].items():
            ys, xs = tile["pixels"].any(axis=2).nonzero()
            np.add.at(
                sums,
                (
                    (256 * y + ys) // downscale_factor,
                    (256 * x + xs) // downscale_factor,
                ),
                tile["pixels"][ys, xs],
            )
        expected = np.rint(sums / downscale_factor**2).astype(np.uint8)
        assert (row["shrink"], row["height"], row["width"]) == (
            downscale_factor,
            *expected.shape[:2],
        )
        assert row["pixel_sha256"] == hashlib.sha256(expected.tobytes()).hexdigest()
    assert np.array_equal(
        plain.decode_png((tmp_path / row["file_name"]).read_bytes()), expected
    )


def test_atlas_from_activations(spark, data_dir, tmp_path):
    expected_schema = f"sample_id bigint, x double, y double, {PLACEMENT_SCHEMA}, step int, side int, visible_pixels bigint"
    layout = rows(
        jobs.atlas_from_activations(spark, data_dir, tmp_path, "stored").orderBy(
            "sample_id"
        ),
        expected_schema,
    )
    ids, points = plain.vectors(table(data_dir, "activations"))
    assert [row["sample_id"] for row in layout] == ids
    assert_placement_matches_reference(layout)
    assert len(ids) < 200 or trustworthiness(layout, points) >= 0.92

    latest_frames = plain.latest_frames(table(data_dir, "sample_frames"))
    tiles, visible_counts = plain.render_atlas(layout, read_latest_images(data_dir))
    for row in layout:
        frame = latest_frames.get(row["sample_id"], {})
        assert (row["step"], row["side"], row["visible_pixels"]) == (
            frame.get("step"),
            frame.get("side"),
            visible_counts[row["sample_id"]],
        )
    assert_tiles_written(tmp_path, "stored", tiles)
