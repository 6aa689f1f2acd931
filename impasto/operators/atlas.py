"""Image atlases: composite images at their 2-D layout positions onto a canvas that is stored only as tiles.

Where images overlap, the higher `sample_id` is on top. This rule is independent of processing order, so each
task composites its own images first and shuffles only the visible pixels. However many images overlap a
tile, it receives at most one tile's worth of pixels from each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from impasto.runtime.folders import Location
from impasto.runtime.partitions import add_salt, repartition_by_keys
from impasto.runtime.tasks import Batches, map_partitions, iter_records
from impasto.sources.files import write_pngs

# Pixels per layout unit, and the padding reserved for an image beyond the maximum offset.
SCALE = 400
MARGIN = 256

TILE_SIDE = 256
TILE_KEY = ["atlas_name", "tile_x", "tile_y"]
_TILE_COLUMNS = [*TILE_KEY, "canvas_width", "canvas_height"]

# Limit coordinates so that the scaled offsets fit in 32-bit integers.
MAX_COORDINATE = 1_000_000

_TILES_PER_BATCH = 16


def lay_out(points: DataFrame) -> DataFrame:
    """Add integer pixel offsets `offset_x` and `offset_y`, and each atlas's `canvas_width` and `canvas_height`.

    Points with a null, NaN or out-of-range `x` or `y` are dropped. Atlas bounds are joined back to the points
    with a salted join, so a very large atlas does not cause skew.
    """
    valid_points = points.where(
        f"abs(x) <= {MAX_COORDINATE} AND abs(y) <= {MAX_COORDINATE}"
    )
    scaled_points = add_salt(valid_points, "sample_id").selectExpr(
        "*", *(f"int(rint({axis} * {SCALE}D)) AS _{axis}" for axis in "xy")
    )
    bound_exprs = map(
        expr,
        [
            "min(_x) AS _left",
            "max(_x) AS _right",
            "min(_y) AS _top",
            "max(_y) AS _bottom",
        ],
    )
    bounds = scaled_points.groupBy("atlas_name").agg(
        *bound_exprs, expr("explode(collect_set(_salt)) AS _salt")
    )
    return scaled_points.join(bounds, ["atlas_name", "_salt"]).selectExpr(
        *points.columns,
        "_x - _left AS offset_x",
        "_y - _top AS offset_y",
        f"_right - _left + {MARGIN} AS canvas_width",
        f"_bottom - _top + {MARGIN} AS canvas_height",
    )


class _Tile:
    """A compositing buffer for one tile that tracks the ID of the sample visible at each pixel."""

    # Output schemas of `as_layer` and `as_finished`.
    LAYER = "pictures bigint, cells binary, colours binary, owners array<bigint>, runs array<bigint>"
    FINISHED = """pictures bigint, covered bigint, byte_sum bigint, pixels binary,
        shown array<bigint>, shown_pixels array<bigint>"""

    def __init__(self) -> None:
        self.pictures = 0
        self.covered = np.zeros(TILE_SIDE * TILE_SIDE, bool)
        self.owners = np.empty(TILE_SIDE * TILE_SIDE, np.int64)
        self.colours = np.zeros(TILE_SIDE * TILE_SIDE, "V3")

    def _paint(
        self, indices: np.ndarray, sample_ids: np.ndarray, colours: np.ndarray
    ) -> None:
        is_visible = ~self.covered[indices] | (sample_ids > self.owners[indices])
        indices = indices[is_visible]
        self.covered[indices], self.owners[indices], self.colours[indices] = (
            True,
            sample_ids[is_visible],
            colours[is_visible],
        )

    def paste_picture(self, row: dict) -> None:
        left = row["left"]
        top = row["top"]
        side = row["side"]
        ys = np.arange(max(top, 0), min(top + row["height"], TILE_SIDE))[:, None]
        xs = np.arange(max(left, 0), min(left + row["width"], TILE_SIDE))
        colours = np.frombuffer(row["pixels"], "V3")[
            ((ys - top) * side + xs - left).ravel()
        ]
        self._paint(
            (ys * TILE_SIDE + xs).ravel(),
            np.full(len(colours), row["sample_id"]),
            colours,
        )
        self.pictures += 1

    def paste_layer(self, row: dict) -> None:
        indices = np.frombuffer(row["cells"], np.uint16)
        sample_ids = np.repeat(row["owners"], row["runs"])
        self._paint(indices, sample_ids, np.frombuffer(row["colours"], "V3"))
        self.pictures += row["pictures"]

    def as_layer(self) -> tuple:
        """Serialize the covered pixels as a sparse layer with run-length encoded sample IDs."""
        indices = np.flatnonzero(self.covered)
        sample_ids = self.owners[indices]
        run_starts = np.flatnonzero(np.append(True, sample_ids[1:] != sample_ids[:-1]))
        pixel_buffers = (
            indices.astype(np.uint16).tobytes(),
            self.colours[indices].tobytes(),
        )
        return (
            self.pictures,
            *pixel_buffers,
            sample_ids[run_starts],
            np.diff(run_starts, append=len(indices)),
        )

    def as_finished(self) -> tuple:
        indices = np.flatnonzero(self.covered)
        byte_sum = self.colours[indices].view(np.uint8).sum(dtype=np.int64)
        visible_ids, pixel_counts = np.unique(self.owners[indices], return_counts=True)
        return (
            self.pictures,
            len(indices),
            byte_sum,
            self.colours.tobytes(),
            visible_ids,
            pixel_counts,
        )


def _aggregate_tiles(
    df: DataFrame, update: Callable, finalize: Callable, result_ddl: str
) -> DataFrame:
    """Aggregate by tile within each partition, calling `update` per input row and `finalize` to build the output row."""
    schema = StructType(
        [*df.select(_TILE_COLUMNS).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_tile_rows(batches: Batches) -> Iterable[tuple]:
        for key, group in groupby(iter_records(batches), itemgetter(*_TILE_COLUMNS)):
            tile = _Tile()
            for row in group:
                update(tile, row)
            yield *key, *finalize(tile)

    def aggregate_partition(batches: Batches) -> Batches:
        for tile_rows in batched(iter_tile_rows(batches), _TILES_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*tile_rows)], arrow_schema
            )

    return map_partitions(
        df.sortWithinPartitions(TILE_KEY), aggregate_partition, schema
    )


def _explode_tile_indices_sql(start: str, length: str) -> str:
    return f"explode(sequence(int({start} div {TILE_SIDE}), int(({start} + {length} - 1) div {TILE_SIDE})))"


def composite(positioned_images: DataFrame) -> DataFrame:
    """Composite positioned images onto a black background and return one row per non-empty tile.

    Each image needs a `side` and RGB `pixels`, and is clipped to the canvas. Each tile has its `pixels`, their
    `byte_sum`, the number of intersecting images (`pictures`), the number of `covered` pixels, and the visible
    sample IDs (`shown`) with their pixel counts (`shown_pixels`).
    """
    clipped_images = positioned_images.selectExpr(
        "*",
        "least(side, canvas_width - offset_x) AS width",
        "least(side, canvas_height - offset_y) AS height",
    )
    images_by_tile = (
        clipped_images.withColumn(
            "tile_x", expr(_explode_tile_indices_sql("offset_x", "width"))
        )
        .withColumn("tile_y", expr(_explode_tile_indices_sql("offset_y", "height")))
        .selectExpr(
            *_TILE_COLUMNS,
            *("sample_id", "side", "pixels", "width", "height"),
            f"offset_x - tile_x * {TILE_SIDE} AS `left`",
            f"offset_y - tile_y * {TILE_SIDE} AS top",
        )
    )
    layers = _aggregate_tiles(
        images_by_tile, _Tile.paste_picture, _Tile.as_layer, _Tile.LAYER
    )
    return _aggregate_tiles(
        repartition_by_keys(layers, *TILE_KEY),
        _Tile.paste_layer,
        _Tile.as_finished,
        _Tile.FINISHED,
    )


def file_name_sql(suffix: str) -> str:
    """Build a SQL expression for a file name that is unique per atlas, even if its name has special characters."""
    encoded_name = "url_encode(atlas_name)"
    return f"concat('atlas-', IF(length({encoded_name}) <= 200, {encoded_name}, concat('=', sha2(atlas_name, 256))), {suffix})"


def export_tiles(tiles: DataFrame, folder: Location) -> DataFrame:
    """Write each tile to `atlas-<name>-<tile_x>-<tile_y>.png` and return the rows with `pixels` replaced by a digest.

    Tiles that contain no images are implicitly black and are not written.
    """
    file_name = file_name_sql("format_string('-%d-%d.png', tile_x, tile_y)")
    named_tiles = tiles.selectExpr(
        "*", "sha2(pixels, 256) AS pixel_sha256", f"{file_name} AS file_name"
    )
    output_columns = [name for name in named_tiles.columns if name != "pixels"]
    return write_pngs(
        named_tiles.withColumn("side", lit(TILE_SIDE)), folder, output_columns
    )


def visible_pixels(tiles: DataFrame) -> DataFrame:
    """Count visible pixels per atlas and sample. Fully occluded samples are omitted."""
    pixel_counts = tiles.selectExpr(
        "atlas_name", "inline(arrays_zip(shown, shown_pixels)) AS (sample_id, pixels)"
    )
    return pixel_counts.groupBy("atlas_name", "sample_id").agg(
        expr("sum(pixels) AS visible_pixels")
    )
