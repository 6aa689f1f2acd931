"""UMAP on Spark: build a weighted neighbor graph and a layout that preserves local neighborhoods.

The layout is optimized per block. Blocks are bounded ranges of a random-projection tree, so most
edges stay within a block. In each sweep, a block optimizes its own points for many epochs with all
other points fixed, and then one shuffle sends every block the updated positions it depends on.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from impasto.kernels.embedding import (
    membership_strengths,
    optimize_layout,
    fit_similarity_curve,
)
from impasto.operators.components import SUBSPACE, principal_plane, sketch_rows
from impasto.operators.descent import RECALL, NeighborDescent
from impasto.operators.neighbors import FINGERPRINT, NEIGHBORHOOD, with_fingerprint
from impasto.runtime.partitions import broadcast_if_small, add_salt
from impasto.runtime.tasks import (
    DerivedBatches,
    derive,
    from_matrix,
    map_cogroups,
    to_matrix,
    split_into_uniform_chunks,
    get_element_lengths,
)
from impasto.runtime.workspace import checkpoint, checkpoint_with_metrics

MIN_DIST = 0.1

# Total optimization epochs, and the number of sweeps they are split into. Blocks synchronize once per sweep.
EPOCHS, SWEEPS = 200, 5

BLOCK_POINTS = 16_384

# Number of other blocks that receive each point as a negative sample in each sweep.
AUDIENCE = 7

# Root mean square distance of the initial layout's points from its center.
START_RADIUS = 7.0

SWEEPS_PER_CHECKPOINT = 8

_POSITION_SCHEMA = (
    "block int, sample_id bigint, x float, y float, role tinyint, weight float"
)
_MEMBER, _NEIGHBOR, _PULL, _BYSTANDER = range(4)


def _weighted_pairs(edges: DataFrame, n_neighbors: int) -> DataFrame:
    """Compute `fuzzy_union` plus `listers`: the one or two endpoints that have the other as a neighbor."""
    adjacency = edges.groupBy("sample_id").agg(
        expr("sort_array(collect_list(struct(distance, neighbor_id))) AS edges")
    )

    def compute(batch: pa.RecordBatch) -> DerivedBatches:
        for _, chunk in split_into_uniform_chunks(
            batch, get_element_lengths(batch["distances"])
        ):
            yield chunk, [
                from_matrix(
                    membership_strengths(to_matrix(chunk["distances"]), n_neighbors)
                )
            ]

    adjacency = adjacency.selectExpr(
        "sample_id", "edges.neighbor_id AS ids", "edges.distance AS distances"
    )
    weighted = derive(adjacency, compute, "weights array<double>", drops=["distances"])
    directed = weighted.selectExpr(
        "sample_id", "inline(arrays_zip(ids, weights)) AS (neighbor_id, weight)"
    )
    endpoints = expr("least(sample_id, neighbor_id) AS sample_a"), expr(
        "greatest(sample_id, neighbor_id) AS sample_b"
    )
    return directed.groupBy(*endpoints).agg(
        expr("sum(weight) - IF(count(*) > 1, min(weight) * max(weight), 0) AS weight"),
        expr("array_distinct(array(min(sample_id), max(sample_id))) AS listers"),
    )


def fuzzy_union(edges: DataFrame, n_neighbors: int = NEIGHBORHOOD) -> DataFrame:
    """Symmetrize directed edges into one `weight` per pair, with `sample_a` < `sample_b`.

    The weight is the probability that the edge exists in at least one direction.
    """
    return _weighted_pairs(edges, n_neighbors).drop("listers")


def build_block_links(
    graph: NeighborDescent, block_assignments: DataFrame, recall: float = RECALL
) -> DataFrame:
    """Build each `block`'s attraction edges, plus routing rows listing which `watcher` block needs which point.

    Every edge attracts both endpoints. For one-way edges whose tail is in another block, `far`, the head's
    block aggregates the attractions on that tail. A hub point therefore receives one attraction per block.
    """
    pairs = _weighted_pairs(graph.edges(recall), graph.neighbors + 1)
    edges = (
        pairs.selectExpr("*", "explode(listers) AS head")
        .selectExpr(
            "head",
            "IF(head = sample_a, sample_b, sample_a) AS tail",
            "weight",
            "size(listers) = 1 AS one_way",
        )
        .join(
            broadcast_if_small(block_assignments.toDF("head", "near"), graph.size),
            "head",
        )
        .join(
            broadcast_if_small(block_assignments.toDF("tail", "far"), graph.size),
            "tail",
        )
    )
    links = edges.selectExpr(
        """stack(3, near, head, tail, float(weight), IF(one_way, nullif(far, near), NULL), NULL,
                    IF(near = far AND one_way, near, NULL), tail, head, float(weight), NULL, NULL,
                    nullif(far, near), tail, NULL, NULL, NULL, near
           ) AS (block, head, tail, weight, far, watcher)"""
    )
    return checkpoint(links.filter("block IS NOT NULL").distinct())


def _initial_positions(
    graph: NeighborDescent, block_assignments: DataFrame
) -> DataFrame:
    """Initialize the layout with a 2D PCA of all vectors, clipping outliers so they do not dominate it."""
    center = np.median(graph.probe_sketches, axis=0).astype(np.float64)
    seed = graph.seed
    radius = np.median(np.linalg.norm(graph.probe_sketches - center, axis=1)) or 1

    def compute(batch: pa.RecordBatch) -> DerivedBatches:
        centered = np.pad(
            to_matrix(batch["features"]) - center, [(0, 0), (0, len(center) == 1)]
        )
        clipped = centered / np.maximum(
            np.linalg.norm(centered, axis=1, keepdims=True), radius
        )
        yield batch, [
            from_matrix(sketch_rows(clipped.astype(np.float32), SUBSPACE, seed))
        ]

    clipped_sketches = checkpoint(
        derive(graph.sketches, compute, "features array<float>", drops=["features"])
    )
    projected = principal_plane(clipped_sketches, min(max(2, len(center)), SUBSPACE))
    projected = projected.join(
        broadcast_if_small(block_assignments, graph.size), "sample_id"
    )
    projected, metrics = checkpoint_with_metrics(
        projected, radius="sqrt(avg(x * x + y * y))"
    )
    scale = START_RADIUS / (metrics["radius"] or 1)
    # Round off floating-point differences in the sums, which depend on row order.
    scaled = (f"float(rint({axis} * {scale * 256}D) / 256) AS {axis}" for axis in "xy")
    return projected.selectExpr(
        "block", "sample_id", *scaled, f"{_MEMBER}Y AS role", "0F AS weight"
    )


def _build_messages(
    role: int,
    target_blocks: np.ndarray,
    sample_ids: np.ndarray,
    positions: np.ndarray,
    weights: np.ndarray | float = 0,
) -> pa.Table:
    columns = {
        "block": target_blocks.astype(np.int32),
        "sample_id": sample_ids,
        "x": positions.real.astype(np.float32),
        "y": positions.imag.astype(np.float32),
        "role": np.full(len(sample_ids), role, np.int8),
        "weight": np.full(len(sample_ids), weights, np.float32),
    }
    return pa.table(columns)


def _aggregate_attractions(edges: pa.Table, head_positions: np.ndarray) -> pa.Table:
    """Return one message per tail, with its total edge weight and the weighted centroid of its `head_positions`."""
    tails, first_indices, group_indices = np.unique(
        edges["tail"].to_numpy(), return_index=True, return_inverse=True
    )
    weights = edges["weight"].to_numpy()
    weighted_sums = np.zeros(len(tails), complex)
    totals = np.bincount(group_indices, weights)
    np.add.at(weighted_sums, group_indices, weights * head_positions)
    return _build_messages(
        _PULL,
        edges["far"].to_numpy()[first_indices],
        tails,
        weighted_sums / np.maximum(totals, 1e-30),
        totals,
    )


def _optimize_block(
    points: pa.Table,
    links: pa.Table,
    rates: np.ndarray,
    curve: tuple,
    blocks: int,
    size: int,
    seeds: tuple,
) -> pa.Table:
    """Optimize one block's points and route new positions and aggregated attractions to the blocks that need them."""
    block = points["block"][0].as_py()
    rng = np.random.default_rng([*seeds, block])
    points = points.sort_by(
        [(name, "ascending") for name in ("role", "sample_id", "x", "y")]
    )
    ids = points["sample_id"].to_numpy()
    positions = (points["x"].to_numpy() + 1j * points["y"].to_numpy()).astype(
        np.complex64
    )
    n_members, neighbors_end, attractions_end = np.searchsorted(
        points["role"].to_numpy(), [_NEIGHBOR, _PULL, _BYSTANDER]
    )
    id_order = np.argsort(ids[:neighbors_end])

    def get_indices(column: pa.ChunkedArray) -> np.ndarray:
        return id_order[
            np.searchsorted(ids[:neighbors_end], column.to_numpy(), sorter=id_order)
        ]

    edges = links.filter(links["tail"].is_valid()).sort_by(
        [("head", "ascending"), ("tail", "ascending")]
    )
    if len(rates):
        # The negative sampling pool mixes local and remote points in the same ratio as the full dataset.
        remote_negatives = np.arange(attractions_end, len(ids))
        aggregated = points[neighbors_end:attractions_end]
        n_local = (
            round(len(remote_negatives) * n_members / (size - n_members))
            if len(remote_negatives)
            else n_members
        )
        negative_pool = np.concatenate(
            [np.resize(rng.permutation(n_members), n_local), remote_negatives]
        )
        edge_attractions = (
            get_indices(edges["head"]),
            get_indices(edges["tail"]),
            edges["weight"].to_numpy(),
        )
        agg_attractions = (
            get_indices(aggregated["sample_id"]),
            np.arange(neighbors_end, attractions_end),
            aggregated["weight"].to_numpy(),
        )
        attractions = tuple(map(np.concatenate, zip(edge_attractions, agg_attractions)))
        optimize_layout(
            positions, n_members, attractions, negative_pool, rates, curve, rng
        )

    outgoing_edges = edges.filter(edges["far"].is_valid())
    routes = links.filter(links["watcher"].is_valid())
    fanout = min(AUDIENCE, blocks - 1)
    block_offsets = (
        rng.integers(blocks, size=(n_members, 1)) + np.arange(fanout)
    ) % max(1, blocks - 1)
    targets_by_role = {
        _MEMBER: (np.full(n_members, block), np.arange(n_members)),
        _NEIGHBOR: (routes["watcher"].to_numpy(), get_indices(routes["head"])),
        _BYSTANDER: (
            ((block + 1 + block_offsets) % blocks).ravel(),
            np.arange(n_members).repeat(fanout),
        ),
    }
    messages = [
        _build_messages(role, targets, ids[rows], positions[rows])
        for role, (targets, rows) in targets_by_role.items()
    ]
    return pa.concat_tables(
        [
            *messages,
            _aggregate_attractions(
                outgoing_edges, positions[get_indices(outgoing_edges["head"])]
            ),
        ]
    )


def embed(
    vectors: DataFrame,
    n_neighbors: int = NEIGHBORHOOD,
    min_dist: float = MIN_DIST,
    epochs: int = EPOCHS,
    sweeps: int = SWEEPS,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Embed finite, equal-length `features` in 2D, returning `sample_id`, `x` and `y`. Deterministic for a given seed.

    Regardless of row count or dimensionality, this builds a neighbor graph with at least `recall` on the full
    vectors, then runs `epochs` split into `sweeps`. Duplicate vectors are embedded once and share a position.
    """
    salted = checkpoint(
        add_salt(with_fingerprint(vectors.select("sample_id", "features")), "sample_id")
    )
    agg_exprs = (
        "min(sample_id) AS sample_id",
        "first(features) AS features",
        "collect_set(_salt) AS salts",
    )
    graph = NeighborDescent(
        salted.groupBy(FINGERPRINT).agg(*map(expr, agg_exprs)), n_neighbors, seed
    )
    block_size = max(
        1, math.ceil(graph.size / max(1, math.ceil(graph.size / BLOCK_POINTS)))
    )
    blocks = max(1, math.ceil(graph.size / block_size))
    block_assignments = graph.places.selectExpr(
        "sample_id", f"int(place div {block_size}) AS block"
    )
    links = build_block_links(graph, block_assignments, recall)
    positions = _initial_positions(graph, block_assignments)

    learning_rates = np.linspace(1, 0, epochs, endpoint=False) ** 2
    curve = fit_similarity_curve(min_dist)
    # The first sweep runs no epochs; it only distributes the initial positions.
    for sweep, sweep_rates in enumerate(
        [learning_rates[:0], *np.array_split(learning_rates, sweeps)]
    ):
        optimize = partial(
            _optimize_block,
            rates=sweep_rates,
            curve=curve,
            blocks=blocks,
            size=graph.size,
            seeds=(seed, sweep),
        )
        positions = map_cogroups(
            positions, links, "block", blocks, optimize, _POSITION_SCHEMA
        )
        if (
            sweep % SWEEPS_PER_CHECKPOINT == SWEEPS_PER_CHECKPOINT - 1
            or sweep == sweeps
        ):
            positions = checkpoint(positions)

    embedded = positions.filter(f"role = {_MEMBER}").join(graph.vectors, "sample_id")
    embedded = embedded.selectExpr(
        *FINGERPRINT, "explode(salts) AS _salt", "double(x) AS x", "double(y) AS y"
    )
    return salted.join(embedded, [*FINGERPRINT, "_salt"]).select("sample_id", "x", "y")
