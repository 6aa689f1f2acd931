"""Downsample each atlas to a single overview image of bounded size, regardless of its canvas size."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from impasto.operators.atlas import TILE_SIDE, file_name_sql
from impasto.runtime.folders import Location
from impasto.runtime.partitions import repartition_by_keys
from impasto.runtime.tasks import (
    Batches,
    DerivedBatches,
    derive,
    map_partitions,
    iter_records,
    split_by_row_count,
)
from impasto.sources.files import write_pngs

MAX_SIDE = 1024

_OVERVIEW_COLUMNS = ["atlas_name", "shrink", "width", "height"]


def _downsample_tiles(batch: pa.RecordBatch) -> DerivedBatches:
    """Reduce each tile to sparse partial `sums` of its pixel values and their flat overview indices, `cells`."""
    for row in split_by_row_count(batch, 1):
        (tile,) = row.to_pylist()
        pixels = np.frombuffer(tile["pixels"], np.uint8)
        nonzero_indices = np.flatnonzero(pixels)
        y, x, channel = np.unravel_index(nonzero_indices, (TILE_SIDE, TILE_SIDE, 3))
        y = (tile["tile_y"] * TILE_SIDE + y) // tile["shrink"]
        x = (tile["tile_x"] * TILE_SIDE + x) // tile["shrink"]
        cells, group_indices = np.unique(
            (y * tile["width"] + x) * 3 + channel, return_inverse=True
        )
        sums = np.bincount(group_indices, pixels[nonzero_indices]).astype(np.float64)
        yield row, [
            pa.array([cells.astype(np.int32).tobytes()]),
            pa.array([sums.tobytes()]),
        ]


def downsample_atlases(tiles: DataFrame, max_side: int = MAX_SIDE) -> DataFrame:
    """Downsample with a box filter, returning one row per atlas with `width`, `height` and `pixels`.

    `shrink` is the smallest integer factor that fits the canvas within `max_side`. Tiles are downsampled
    before the shuffle, so each atlas's task receives only its overview image plus a few values per tile.
    """
    sized = tiles.selectExpr(
        "*", f"int(ceil(greatest(canvas_width, canvas_height) / {max_side})) AS shrink"
    )
    sized = sized.selectExpr(
        *("atlas_name", "shrink", "tile_x", "tile_y", "pixels"),
        "int(ceil(canvas_width / shrink)) AS width",
        "int(ceil(canvas_height / shrink)) AS height",
    )
    schema = sized.select(*_OVERVIEW_COLUMNS, "pixels").schema
    arrow_schema = to_arrow_schema(schema)

    def merge_partial_sums(batches: Batches) -> Batches:
        for (name, factor, width, height), records in groupby(
            iter_records(batches), itemgetter(*_OVERVIEW_COLUMNS)
        ):
            sums = np.zeros(height * width * 3)
            for record in records:
                sums[np.frombuffer(record["cells"], np.int32)] += np.frombuffer(
                    record["sums"]
                )
            pixels = np.rint(sums / factor**2).astype(np.uint8).tobytes()
            yield pa.record_batch(
                [[name], [factor], [width], [height], [pixels]], arrow_schema
            )

    partial_sums = derive(
        sized,
        _downsample_tiles,
        "cells binary, sums binary",
        drops=["tile_x", "tile_y", "pixels"],
    )
    return map_partitions(
        repartition_by_keys(partial_sums, "atlas_name").sortWithinPartitions(
            "atlas_name"
        ),
        merge_partial_sums,
        schema,
    )


def export_overviews(overviews: DataFrame, output_dir: Location) -> DataFrame:
    """Write each overview to `atlas-<name>@overview.png` and return the rows with a SHA-256 digest in place of pixels."""
    file_name = file_name_sql("'@overview.png'")
    files = overviews.selectExpr(
        "*", f"{file_name} AS file_name", "sha2(pixels, 256) AS pixel_sha256"
    )
    return write_pngs(
        files,
        output_dir,
        [*_OVERVIEW_COLUMNS, "file_name", "pixel_sha256"],
        width="width",
    )
