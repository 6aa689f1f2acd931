"""Image decoding and the preprocessing steps that convert images to tensors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from impasto.functions.tensors import is_valid_image
from impasto.operators import labels, pictures
from impasto.runtime.folders import Location
from impasto.runtime.partitions import repartition_if_small
from impasto.sources.files import decode_images, list_archive_files
from impasto.sources.tables import read_table

FLAT_IMAGES_SQL = """
SELECT * EXCLUDE (name),
       CASE WHEN regexp_matches(regexp_replace(name, '%[0-9A-Fa-f]{2}', '_', 'g'), '%') THEN name
            ELSE coalesce(try(url_decode(replace(name, '+', '%2B'))), name) END AS file_name,
       coalesce(height > 0 AND width > 0 AND nchannels IN (1, 3, 4)
                AND octet_length(data) = height::HUGEINT * width * nchannels, false) AS is_valid
FROM (SELECT image_id, scanned_at, image.*, string_split(image.origin, '/')[-1] AS name FROM decoded_images)
"""


def read_image_files(spark: SparkSession, data_dir: Location) -> DataFrame:
    return list_archive_files(read_table(spark, data_dir, "image_files"))


def read_flat_images(spark: SparkSession, data_dir: Location) -> DataFrame:
    return pictures.flatten(read_table(spark, data_dir, "decoded_images"))


def _read_image_pixels(spark: SparkSession, data_dir: Location) -> DataFrame:
    images = read_table(spark, data_dir, "decoded_images")
    return repartition_if_small(
        images.select(
            "image_id", "image.height", "image.width", "image.nchannels", "image.data"
        )
    )


def image_scan(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Decode the image folder into one row of raw pixels per file."""
    return decode_images(read_image_files(spark, data_dir))


def image_folder_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Audit the image folder before training: report each file's actual format, encoding, validity and mean color."""
    return decode_images(read_image_files(spark, data_dir), pictures.audit)


def image_flatten(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Flatten each decoded image struct into columns, adding the file name and a validity flag."""
    return read_flat_images(spark, data_dir).select(
        *("image_id", "origin", "file_name", "height", "width", "nchannels", "mode"),
        expr("bigint(length(data)) AS data_bytes"),
        is_valid_image().alias("is_valid"),
    )


IMAGE_FLATTEN_SQL = f"""
SELECT image_id, origin, file_name, height, width, nchannels, mode, octet_length(data) AS data_bytes, is_valid
FROM ({FLAT_IMAGES_SQL})
"""


def images_to_rgb(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Convert each valid image to RGB pixel values."""
    return pictures.to_rgb(_read_image_pixels(spark, data_dir), on_invalid="drop").drop(
        "nchannels"
    )


IMAGES_TO_RGB_SQL = f"""
WITH bytes AS (
    SELECT image_id, height, width, nchannels, unnest(range(octet_length(data))) AS position,
           ('0x' || unnest(regexp_extract_all(hex(data), '..')))::INTEGER AS level
    FROM ({FLAT_IMAGES_SQL}) WHERE is_valid
),
channels AS (
    SELECT *, unnest(CASE WHEN nchannels = 1 THEN [0, 1, 2] ELSE [2 - position % nchannels] END) AS channel FROM bytes
)
SELECT image_id, height, width, list(level ORDER BY position // nchannels, channel) AS rgb
FROM channels WHERE channel >= 0 GROUP BY ALL
"""


def normalize_images(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Normalize each valid image to RGB floats in [-1, 1] without resizing."""
    return pictures.normalize(
        _read_image_pixels(spark, data_dir), on_invalid="drop"
    ).drop("nchannels")


NORMALIZE_IMAGES_SQL = f"""
SELECT image_id, height, width, list_transform(rgb, lambda level: (level / 255 * 2 - 1)::FLOAT) AS pixels
FROM ({IMAGES_TO_RGB_SQL})
"""


def resize_images(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Resize each valid image to 256x256 and return the result's channel sums and digest."""
    outputs = [pictures.CHANNEL_SUMS, pictures.DIGEST]
    resized = pictures.resize(
        _read_image_pixels(spark, data_dir), outputs=outputs, on_invalid="drop"
    )
    return resized.drop("height", "width", "nchannels")


def preprocess_images(
    spark: SparkSession,
    data_dir: Location,
    transform: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Build each image's training tensor and return its channel means and antidiagonal."""
    flagged_images = _read_image_pixels(spark, data_dir).withColumn(
        "is_valid", is_valid_image()
    )
    outputs = [pictures.CHANNEL_MEANS_OUTPUT, pictures.ANTIDIAGONAL_OUTPUT]
    tensors = pictures.preprocess(
        flagged_images, outputs=outputs, on_invalid="keep", transform=transform
    )
    return tensors.drop("height", "width", "nchannels")


def image_profile_approx(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Profile the dataset before ingestion: estimate artist counts and typical image dimensions by channel count."""
    return pictures.profile_images(labels.with_label(read_flat_images(spark, data_dir)))
