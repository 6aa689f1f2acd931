"""Near-duplicate detection using SimHash fingerprints, joined on Golay-code keys and verified by Hamming distance.

Texts are read once. After that only fingerprints are shuffled, and identical ones are deduplicated first.
Fingerprints that share a key are compared within a task, which emits a spanning forest instead of every
matching pair.
"""

from __future__ import annotations

from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from impasto.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from impasto.llm.corpus import (
    ROW_KEY,
    select_one_row_per_key,
    select_keyed_text,
    derive_text_columns,
    row_key,
    rebatch_by_group,
)
from impasto.llm.golay import fuzzy_keys
from impasto.llm.joins import skew_join
from impasto.runtime.folders import Folder
from impasto.runtime.partitions import broadcast_if_small, repartition_by_keys
from impasto.runtime.tasks import Batches, map_partitions, split_by_row_count
from impasto.runtime.workspace import materialize, temp_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Keys with more fingerprints than this are split into blocks, and each pair of blocks is compared separately.
BLOCK_ROWS = 2048

_MAX_VOTES_PER_BATCH = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and A-Z is lowercased. A text shorter than a shingle is treated as a single shingle, and a
    text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_VOTES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_VOTES_PER_BATCH].view(np.uint8)
        )
        votes += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, block_rows: int, folder: Folder
) -> DataFrame:
    """Return (`bucket`, `bits`) rows in which similar fingerprints share a bucket, splitting hot keys to limit skew."""

    def generate_keys(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_by_row_count(batch, 2048):
                fingerprints = chunk["bits"].to_numpy()
                row_indices, keys = fuzzy_keys(fingerprints, max_distance)
                yield pa.record_batch({"key": keys, "bits": fingerprints[row_indices]})

    keys = map_partitions(
        repartition_by_keys(distinct_fingerprints.select("bits"), "bits"),
        generate_keys,
        "key int, bits long",
    )
    block_counts = keys.groupBy("key").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    hot_keys = materialize(block_counts.filter("blocks > 1"), folder)
    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("bits"), num_blocks)
    return (
        keys.join(broadcast_if_small(hot_keys, hot_keys.count()), "key", "left")
        .select(
            "key",
            "bits",
            block_id.alias("own"),
            explode(sequence(lit(0), num_blocks - 1)).alias("other"),
        )
        .select(
            xxhash64("key", least("own", "other"), greatest("own", "other")).alias(
                "bucket"
            ),
            "bits",
        )
    )


def _verified_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Find the pairs within `max_distance` bits in each bucket and return a forest with the same connectivity."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "bucket", 1 << 15):
            bucket_ids = batch["bucket"].to_numpy()
            fingerprints = batch["bits"].to_numpy()
            union_find = UnionFind(fingerprints)
            unsigned = fingerprints.view(np.uint64)
            indices = np.arange(len(fingerprints))
            bucket_ends = bucket_ids.searchsorted(bucket_ids, "right")
            for offset in count(1):
                indices = indices[indices + offset < bucket_ends[indices]]
                if not len(indices):
                    break
                matches = indices[
                    np.bitwise_count(unsigned[indices] ^ unsigned[indices + offset])
                    <= max_distance
                ]
                union_find.unite(matches, matches + offset)
            yield union_find.stars()

    return map_partitions(
        repartition_by_keys(buckets, "bucket").sortWithinPartitions("bucket"),
        verify_pairs,
        EDGE_SCHEMA,
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and cluster the fingerprints into connected components.

    Returns two DataFrames: each row's key and fingerprint (`bits`), and a mapping from each distinct
    fingerprint to the smallest row key in its component (`first`), with null IDs sorted last.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "A shingle needs at least one word, and the distance must be from 0 to 7 bits"
        )
    keyed_texts = select_keyed_text(docs)
    hash_columns = derive_text_columns(
        keyed_texts,
        lambda texts: [[simhash(text, shingle_words) for text in texts]],
        "bits long",
    )
    fingerprints = materialize(keyed_texts.withColumns(hash_columns).drop("text"))
    nulls_last_key = struct(col(f"{ROW_KEY}.doc_id").isNull().alias("unnamed"), ROW_KEY)
    with temp_folder(docs.sparkSession) as folder:
        distinct_fingerprints = materialize(
            fingerprints.groupBy("bits").agg(F.min(nulls_last_key).alias("least")),
            folder,
        )
        edges = _verified_edges(
            _assign_buckets(distinct_fingerprints, max_distance, block_rows, folder),
            max_distance,
        )
        roots = connected_components(edges, folder).withColumnRenamed("node", "bits")
        clustered = distinct_fingerprints.join(roots, "bits", "left").withColumn(
            "parent", coalesce("parent", "bits")
        )
        clustered = materialize(clustered, folder)
        representatives = materialize(
            clustered.groupBy("parent").agg(F.min("least")[ROW_KEY].alias("first")),
            folder,
        )
        return fingerprints, materialize(
            clustered.join(representatives, "parent").select("bits", "first")
        )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `doc_id`, hexadecimal `fingerprint` and near-duplicate `component_id` of each input row.

    Rows are connected if their fingerprints differ in at most `max_distance` bits, and no such pair is missed.
    `component_id` is the smallest ID in the connected component, and is null only if all its IDs are null.
    Null and empty texts have fingerprint 0 and are compared like any other text. Duplicate rows are
    preserved, and sharing an ID does not by itself connect two rows. Other columns are ignored.
    """
    fingerprints, components = _cluster_fingerprints(
        docs, shingle_words, max_distance, block_rows
    )
    return skew_join(fingerprints, components, "bits").select(
        f"{ROW_KEY}.doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, choosing the smallest ID. Columns are unchanged."""
    _, components = _cluster_fingerprints(docs, shingle_words, max_distance, block_rows)
    return select_one_row_per_key(
        docs, row_key(), components.select("first").distinct()
    )
