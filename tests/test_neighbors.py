from itertools import product

import numpy as np
import pytest
from impasto.kernels.embedding import fit_similarity_curve
from impasto.operators import embedding
from impasto.plans import neighbors as jobs
from tests.support import plain
from tests.support.results import (
    create_vectors_df,
    assert_matches_sql,
    assert_rows_equal,
    index_by_key,
    rows,
    table,
)

GRAPH_SCHEMA = (
    "sample_id bigint, neighbor_rank int, neighbor_id bigint, distance double"
)
GRAPH_KEY = ["sample_id", "neighbor_rank"]
PROJECTION_SCHEMA = "sample_id bigint, x double, y double"


def make_clustered_points(size: int, dim: int, centres: int = 6) -> np.ndarray:
    rng = np.random.default_rng(size)
    points = 4 * rng.standard_normal((centres, dim))[rng.integers(centres, size=size)]
    return (
        (points + rng.standard_normal((size, dim)))
        .astype(np.float32)
        .astype(np.float64)
    )


def collect_coordinates(projection_df, ids) -> np.ndarray:
    rows_by_id = index_by_key(rows(projection_df, PROJECTION_SCHEMA), "sample_id")
    assert rows_by_id.keys() == set(ids)
    coordinates = np.array(
        [[rows_by_id[sample_id]["x"], rows_by_id[sample_id]["y"]] for sample_id in ids]
    )
    assert np.isfinite(coordinates).all()
    return coordinates


def recall(edges: list[dict], ids: list[int], points: np.ndarray) -> float:
    """Return recall against the exact k-NN graph, asserting that edges are well formed and distances are correct."""
    exact = index_by_key(plain.neighbor_graph(ids, points), *GRAPH_KEY)
    edges, vectors = index_by_key(edges, *GRAPH_KEY), dict(zip(ids, points))
    assert edges.keys() == exact.keys()
    for (sample_id, rank), edge in edges.items():
        assert edge["neighbor_id"] != sample_id
        assert np.isclose(
            edge["distance"],
            np.linalg.norm(vectors[sample_id] - vectors[edge["neighbor_id"]]),
            rtol=1e-12,
        )
        if previous := edges.get((sample_id, rank - 1)):
            assert (previous["distance"], previous["neighbor_id"]) < (
                edge["distance"],
                edge["neighbor_id"],
            )
    return np.mean(
        [
            edge["distance"] <= exact[key[0], 14]["distance"] * (1 + 1e-12)
            for key, edge in edges.items()
        ]
    )


def principal_components(points: np.ndarray) -> np.ndarray:
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:2]
    return (
        centred
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def test_knn_graph(spark, data_dir):
    result_df = jobs.knn_graph(spark, data_dir)
    assert_rows_equal(
        rows(result_df, GRAPH_SCHEMA),
        plain.neighbor_graph(*plain.vectors(table(data_dir, "activations"))),
        GRAPH_KEY,
    )
    assert_matches_sql(result_df, GRAPH_SCHEMA, data_dir, jobs.KNN_GRAPH_SQL, GRAPH_KEY)


def test_knn_graph_approx(spark, data_dir):
    edges = rows(jobs.knn_graph_approx(spark, data_dir), GRAPH_SCHEMA)
    assert recall(edges, *plain.vectors(table(data_dir, "activations"))) >= 0.9
    assert index_by_key(
        rows(jobs.knn_graph_approx(spark, data_dir)), *GRAPH_KEY
    ) == index_by_key(edges, *GRAPH_KEY)


def sampled_recall(edges_df, points: np.ndarray) -> float:
    """Return recall against a brute-force search, sampling every 20th point."""
    edges = rows(edges_df.filter("sample_id % 20 = 0"))
    kth_distances = {
        i: np.sort(plain.neighbors_by_distance(points, i)[1])[14]
        for i in range(0, len(points), 20)
    }
    assert len(edges) == 14 * len(kth_distances)
    return np.mean(
        [
            edge["distance"] <= kth_distances[edge["sample_id"]] * (1 + 1e-9)
            for edge in edges
        ]
    )


def test_fuzzy_neighbor_graph(spark, data_dir):
    actual = rows(
        jobs.fuzzy_neighbor_graph(spark, data_dir),
        "sample_a bigint, sample_b bigint, weight double",
    )
    expected = plain.fuzzy_graph(*plain.vectors(table(data_dir, "activations")))
    assert_rows_equal(actual, expected, ["sample_a", "sample_b"], absolute=1e-4)


def test_project_2d_preserves_neighborhoods(spark, generated_dir):
    ids, points = plain.vectors(table(generated_dir, "activations"))
    assert (
        plain.trustworthiness(
            points, collect_coordinates(jobs.project_2d(spark, generated_dir), ids)
        )
        >= 0.92
    )


def test_multi_block_embedding_preserves_neighborhoods(spark):
    points = make_clustered_points(embedding.BLOCK_POINTS + 1000, 16, centres=20)
    num_points, rank_penalties = len(points), []
    coordinates = collect_coordinates(
        embedding.embed(create_vectors_df(spark, points)), range(num_points)
    )
    for i in range(0, num_points, 50):
        input_neighbors, embedded_neighbors = (
            plain.neighbors_by_distance(space, i)[0] for space in (points, coordinates)
        )
        ranks = 1 + np.flatnonzero(np.isin(input_neighbors, embedded_neighbors[:14]))
        rank_penalties.append((ranks - 14).clip(0).sum())
    assert 1 - 2 * np.mean(rank_penalties) / (14 * (2 * num_points - 43)) >= 0.95


def test_embedding_is_deterministic_and_maps_duplicates_to_same_point(
    spark, awkward_dir
):
    ids, points = plain.vectors(table(awkward_dir, "activations"))
    coordinates = collect_coordinates(jobs.project_2d(spark, awkward_dir), ids)
    rerun_df = embedding.embed(
        jobs.read_activation_vectors(spark, awkward_dir).repartition(3)
    )
    assert np.array_equal(collect_coordinates(rerun_df, ids), coordinates)
    assert len(np.unique(coordinates, axis=0)) == len(np.unique(points, axis=0))


def test_embedding_preserves_high_dimensional_clusters_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding, "BLOCK_POINTS", 30)
    points = make_clustered_points(400, 700, centres=12)
    assert (
        plain.trustworthiness(
            points,
            collect_coordinates(
                embedding.embed(create_vectors_df(spark, points)), range(400)
            ),
        )
        >= 0.95
    )


def test_embedding_handles_tiny_blocks_and_many_sweeps(spark, monkeypatch):
    monkeypatch.setattr(embedding, "BLOCK_POINTS", 1)
    collect_coordinates(
        embedding.embed(
            create_vectors_df(spark, make_clustered_points(80, 3)), epochs=9, sweeps=9
        ),
        range(80),
    )


def test_similarity_curve_matches_published_parameters():
    assert fit_similarity_curve(0.1) == pytest.approx((1.577, 0.895), abs=1e-3)


def test_pca_2d(spark, data_dir):
    ids, points = plain.vectors(table(data_dir, "activations"))
    assert np.allclose(
        collect_coordinates(jobs.pca_2d(spark, data_dir), ids),
        principal_components(points),
        rtol=1e-7,
        atol=1e-7,
    )
