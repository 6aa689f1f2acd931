import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from impasto.llm import golay, joins, reports, simhash
from impasto.llm.components import connected_components
from impasto.runtime.workspace import temp_folder
from tests.llm.support import (
    create_docs_df,
    assert_filtered,
    edge_case_rows,
    generate_text,
    collect_multiset,
)
from tests.support.results import rows, table


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def components(docs: list[tuple]) -> list[list[tuple]]:
    """Cluster (ID, text, fingerprint) rows by all-pairs comparison, sorting each cluster by ID with nulls last."""
    clusters = []
    for row in ((*doc, reference_simhash(doc[1])) for doc in docs):
        connected = [
            cluster
            for cluster in clusters
            if any((row[2] ^ other[2]).bit_count() <= 4 for other in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in connected] + [
            sum(connected, [row])
        ]
    return [
        sorted(cluster, key=lambda row: (row[0] is None, row[0] or 0))
        for cluster in clusters
    ]


def expected_clusters(docs: list[tuple]) -> Counter:
    return Counter(
        (doc_id, f"{fingerprint:016x}", cluster[0][0])
        for cluster in components(docs)
        for doc_id, _, fingerprint in cluster
    )


def near_duplicate_rows() -> list[tuple]:
    rng = random.Random(0)
    words = generate_text(150, 0).split()
    docs = []
    for doc_id in range(300):
        mutated_words = [
            f"x{doc_id}" if rng.random() < 0.01 else word for word in words
        ]
        docs.append((doc_id, " ".join(mutated_words)))
    return docs + edge_case_rows()


def test_report_matches_all_pairs_comparison(spark, generated_dir):
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    report = rows(reports.near_duplicate_groups(spark, generated_dir), schema)
    docs = [(row["doc_id"], row["text"]) for row in table(generated_dir, "documents")]
    assert Counter(tuple(row.values()) for row in report) == expected_clusters(docs)


def test_handles_edge_case_rows_and_skewed_bucket_splitting(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr(joins, "SHARE_ROWS", 8)
    assert collect_multiset(
        simhash.near_duplicates(
            create_docs_df(spark, near_duplicate_rows()), block_rows=8
        )
    ) == expected_clusters(near_duplicate_rows())


def test_keeps_one_row_per_connected_component(spark):
    docs_df = create_docs_df(spark, near_duplicate_rows())
    assert_filtered(
        simhash.drop_near_duplicates(docs_df),
        docs_df,
        [cluster[0][:2] for cluster in components(near_duplicate_rows())],
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicates(create_docs_df(spark, [])).collect() == []


def test_bucket_size_is_bounded_by_roughly_two_blocks(spark):
    skewed_df = spark.range(3000).selectExpr("id AS bits")
    with temp_folder(spark) as folder:
        bucket_sizes_df = (
            simhash._assign_buckets(skewed_df, 4, 200, folder).groupBy("bucket").count()
        )
        assert bucket_sizes_df.selectExpr("max(count)").first()[0] < 500


def test_golay_code_is_perfect():
    words = np.arange(1 << golay.WORD_BITS, dtype=np.int32)
    indices = golay.nearest_codeword_indices(words, np.zeros(1, np.int32)).ravel()
    codewords = words[golay._syndromes(words) == 0]
    assert (
        set(np.bincount(indices)) == {2048}
        and np.bitwise_count(codewords[indices] ^ words).max() == 3
    )


@pytest.mark.parametrize("distance", range(8))
def test_fingerprints_within_hamming_distance_always_share_a_key(distance):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(4000)]
    perturbed = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for fingerprint in fingerprints
    ]
    keys = (
        golay.fuzzy_keys(np.array(side, np.uint64).view(np.int64), distance)
        for side in (fingerprints, perturbed)
    )
    shared_keys = np.intersect1d(*(row << 32 | key for row, key in keys))
    assert len(np.unique(shared_keys >> 32)) == len(fingerprints)


def test_random_fingerprints_have_low_key_collision_rate():
    row_indices, keys = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 5000), 4
    )
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert (
        np.bincount(row_indices).max() <= 33
        and (bucket_sizes * (bucket_sizes - 1)).sum() / 5000**2 < 1e-4
    )


def test_connected_components_of_long_chains_stars_and_cliques(spark, uncoalesced):
    nodes = random.Random(0).sample(range(-500, 500), 460)
    chain = nodes[:150]
    star = nodes[150:450]
    clique = nodes[450:]
    edges = [*zip(chain, chain[1:]), *combinations(clique, 2)]
    edges += [(max(star), leaf) for leaf in star if leaf < max(star)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    with temp_folder(spark) as folder:
        actual = collect_multiset(connected_components(edges_df, folder, run_edges=40))
    assert actual == Counter(
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
        if node > min(component)
    )
