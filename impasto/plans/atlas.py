"""Activation atlases: generated images arranged by the similarity of their network activations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from impasto.kernels.denoiser import Denoiser
from impasto.operators import atlas, frames, overviews, sampling
from impasto.operators.embedding import embed
from impasto.operators.schedules import COSINE, NoiseSchedule
from impasto.plans.frames import usable_frames
from impasto.plans.neighbors import read_activation_vectors
from impasto.plans.scoring import load_saved_network
from impasto.runtime.folders import Location
from impasto.runtime.workspace import checkpoint, materialize, resolve_output_folder
from impasto.sources.tables import read_table

PLACEMENT_COLUMNS = ["offset_x", "offset_y", "canvas_width", "canvas_height"]


def _read_latest_images(spark: SparkSession, data_dir: Location) -> DataFrame:
    return frames.quantize(frames.latest(usable_frames(spark, data_dir)))


def _compute_layout(vectors: DataFrame, atlas_name: str, seed: int) -> DataFrame:
    return checkpoint(
        atlas.lay_out(
            embed(vectors, seed=seed).withColumn("atlas_name", lit(atlas_name))
        )
    )


def atlas_layout(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each stored point's pixel offset within its atlas, along with the atlas's canvas size."""
    points = read_table(spark, data_dir, "atlas_points").dropDuplicates(
        ["atlas_name", "sample_id"]
    )
    return atlas.lay_out(points).select("atlas_name", "sample_id", *PLACEMENT_COLUMNS)


ATLAS_LAYOUT_SQL = """
WITH scaled AS (
    SELECT DISTINCT atlas_name, sample_id, round_even(x::DOUBLE * 400, 0)::INTEGER AS x,
           round_even(y::DOUBLE * 400, 0)::INTEGER AS y
    FROM atlas_points WHERE isfinite(x) AND isfinite(y) AND abs(x) <= 1e6 AND abs(y) <= 1e6
)
SELECT atlas_name, sample_id, x - min(x) OVER atlas AS offset_x, y - min(y) OVER atlas AS offset_y,
       max(x) OVER atlas - min(x) OVER atlas + 256 AS canvas_width,
       max(y) OVER atlas - min(y) OVER atlas + 256 AS canvas_height
FROM scaled WINDOW atlas AS (PARTITION BY atlas_name)
"""


def _build_tiles_from_stored_layout(
    spark: SparkSession, data_dir: Location
) -> DataFrame:
    return atlas.composite(
        atlas_layout(spark, data_dir).join(
            _read_latest_images(spark, data_dir), "sample_id"
        )
    )


def atlas_composite(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Paint every stored atlas from its samples' latest frames, write it as PNG tiles, and list the tiles."""
    tiles = atlas.export_tiles(
        _build_tiles_from_stored_layout(spark, data_dir),
        resolve_output_folder(spark, output, "atlases"),
    )
    return tiles.select(
        *atlas.TILE_KEY, "pictures", "covered", "byte_sum", "pixel_sha256"
    )


def atlas_overview(
    spark: SparkSession,
    data_dir: Location,
    output: Location | None = None,
    max_side: int = overviews.MAX_SIDE,
) -> DataFrame:
    """Write each stored atlas as one PNG, downsampled to fit `max_side`, and return the file metadata."""
    downsampled = overviews.downsample_atlases(
        _build_tiles_from_stored_layout(spark, data_dir), max_side
    )
    return overviews.export_overviews(
        downsampled, resolve_output_folder(spark, output, "overviews")
    )


def atlas_from_activations(
    spark: SparkSession,
    data_dir: Location,
    output: Location | None = None,
    name: str = "activations",
    seed: int = 0,
) -> DataFrame:
    """Build an atlas from stored activations and frames, returning each sample's position and visible pixel count."""
    layout = _compute_layout(read_activation_vectors(spark, data_dir), name, seed)
    placements = checkpoint(
        layout.join(_read_latest_images(spark, data_dir), "sample_id", "left")
    )
    composited = atlas.composite(placements.filter("pixels IS NOT NULL"))
    tiles = atlas.export_tiles(
        composited, resolve_output_folder(spark, output, "atlas")
    )
    return placements.join(
        atlas.visible_pixels(tiles), ["atlas_name", "sample_id"], "left"
    ).selectExpr(
        "sample_id",
        "x",
        "y",
        *PLACEMENT_COLUMNS,
        "step",
        "side",
        "coalesce(visible_pixels, 0) AS visible_pixels",
    )


def sample_and_lay_out(
    requests: DataFrame,
    network: Denoiser,
    side: int,
    atlas_name: str,
    seed: int = 0,
    schedule: NoiseSchedule = COSINE,
) -> DataFrame:
    """Generate images for requests matching `side` and lay them out by their activations, ready for compositing.

    Each image and its activations come from the same sampling run. Requests for other sizes are reported
    and skipped, since their activation vectors have a different length.
    """
    valid_requests = sampling.accept_requests(
        requests, sampling.has_usable_side(network) & expr(f"side <=> {side}")
    )
    raw_samples = sampling.sample(
        valid_requests,
        network,
        [schedule.timesteps - 1],
        sampling.ATLAS_TIMESTEP,
        seed,
        schedule,
    )
    samples = materialize(frames.quantize(raw_samples, "state"))
    return _compute_layout(samples, atlas_name, seed).join(samples, "sample_id")


def activation_atlas(
    spark: SparkSession,
    data_dir: Location,
    output: Location | None = None,
    name: str = "activations",
    side: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Generate images for the stored requests matching `side` and arrange them as an atlas."""
    requests = read_table(spark, data_dir, "sample_requests")
    network = load_saved_network(spark, data_dir, np.float32)
    placements = sample_and_lay_out(requests, network, side, name, seed)
    atlas.export_tiles(
        atlas.composite(placements), resolve_output_folder(spark, output, "atlas")
    )
    return placements.select("sample_id", "features", "x", "y", *PLACEMENT_COLUMNS)
