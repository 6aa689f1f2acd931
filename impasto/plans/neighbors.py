"""Nearest-neighbor graphs and 2D projections of the stored activation vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impasto.functions.tensors import is_finite_vector
from impasto.operators.components import principal_plane
from impasto.operators.descent import RECALL, NeighborDescent
from impasto.operators.embedding import embed, fuzzy_union
from impasto.operators.neighbors import nearest_neighbors
from impasto.runtime.folders import Location
from impasto.sources.tables import read_table

# Length of the saved denoiser's bottleneck output for an 8x8 image.
FEATURE_DIM = 64


def read_activation_vectors(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "activations").filter(
        is_finite_vector("features", FEATURE_DIM)
    )


def knn_graph(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find the 14 exact nearest neighbors of each vector, excluding itself."""
    return nearest_neighbors(read_activation_vectors(spark, data_dir))


KNN_GRAPH_SQL = """
WITH vectors AS (
    SELECT sample_id, features::DOUBLE[] AS features FROM activations
    WHERE len(features) = 64 AND len(list_filter(features, lambda v: isfinite(v))) = 64
)
SELECT point.sample_id, (row_number() OVER nearest)::INTEGER AS neighbor_rank, other.sample_id AS neighbor_id, distance
FROM vectors AS point JOIN vectors AS other ON point.sample_id != other.sample_id,
     LATERAL (SELECT list_distance(point.features, other.features) AS distance)
WINDOW nearest AS (PARTITION BY point.sample_id ORDER BY distance, other.sample_id)
QUALIFY neighbor_rank <= 14
"""


def knn_graph_approx(
    spark: SparkSession, data_dir: Location, recall: float = RECALL, seed: int = 0
) -> DataFrame:
    """Find 14 approximate nearest neighbors of each vector, with a recall of roughly `recall` or higher."""
    return NeighborDescent(read_activation_vectors(spark, data_dir), seed=seed).edges(
        recall
    )


def fuzzy_neighbor_graph(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Weight and symmetrize the exact k-NN graph for use in a UMAP embedding."""
    return fuzzy_union(knn_graph(spark, data_dir))


def project_2d(spark: SparkSession, data_dir: Location, seed: int = 0) -> DataFrame:
    """Compute a 2D UMAP embedding of the vectors."""
    return embed(read_activation_vectors(spark, data_dir), seed=seed)


def pca_2d(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Project the vectors onto their first two principal components."""
    return principal_plane(read_activation_vectors(spark, data_dir), FEATURE_DIM)
