"""Detect documents that contain exact or approximate quotes of benchmark items.

Items are indexed in blocks of bounded size, and each block is broadcast. Every window of every document is
looked up map-side, and each pass outputs only the matches. See `cgk` for details of the index.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from impasto.llm.cgk import ItemIndex, WordSequences
from impasto.llm.corpus import derive_text_columns, row_key, text_or_empty
from impasto.llm.joins import join_by_row_key
from impasto.llm.words import ALPHANUMERIC, Words
from impasto.runtime.workspace import materialize, temp_folder

# Maximum word-level edit distance of a match, as a fraction of the item's word count.
MAX_EDIT_RATIO = 0.2

# Required recall for matches at the maximum edit distance. Closer matches have higher recall.
TARGET_RECALL = 0.95

# Bytes of item text indexed and broadcast per block. The index is tens of times larger than the text.
BLOCK_BYTES = 2 << 20

_QUOTES_TYPE = "array<struct<item_id long, first_word int, end_word int, edits int, similarity double>>"


def word_sequences(texts: list[bytes]) -> WordSequences:
    """Tokenize into lowercase alphanumeric words, so case, spacing and punctuation do not count as edits."""
    lowercased = pc.utf8_lower(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    normalized = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
    words = Words.split(normalized.view(pa.large_binary()).to_pylist(), ALPHANUMERIC)
    return WordSequences.of(words.hashes, words.offsets)


def _iter_benchmark_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Collect items one block at a time, recursively splitting oversized blocks before collecting them."""
    total_bytes, count = items.agg(F.sum(length("text") + 8), F.count("*")).first()
    if count > 1 and total_bytes > block_bytes:
        num_buckets = math.ceil(1.25 * total_bytes / block_bytes)
        for bucket in range(num_buckets):
            in_bucket = (
                pmod(xxhash64(lit(depth), "item_id", "text"), lit(num_buckets))
                == bucket
            )
            yield from _iter_benchmark_blocks(
                items.filter(in_bucket), block_bytes, depth + 1
            )
    elif count:
        yield sorted(map(tuple, items.collect()), key=repr)


def _find_quotes(docs: DataFrame, ids: list[int | None], index: ItemIndex) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast((ids, index))

    def search(texts: list[bytes]) -> list[list]:
        item_ids, local_index = broadcast_index.value
        quotes = [[] for _ in texts]
        for text_idx, item_idx, start, end, edits in local_index.search(
            word_sequences(texts)
        ):
            quotes[text_idx].append(
                (
                    item_ids[item_idx],
                    start,
                    end,
                    edits,
                    1 - edits / int(local_index.items.lengths[item_idx]),
                )
            )
        return [quotes]

    return derive_text_columns(docs, search, f"quotes {_QUOTES_TYPE}")["quotes"]


def _iter_quote_columns(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float,
    recall: float,
    seed: int,
    block_bytes: int,
) -> Iterator[Column]:
    """Yield one column of quotes per benchmark block, skipping blocks that contain no words."""
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    for block in _iter_benchmark_blocks(items, block_bytes):
        nonempty_items = [
            item
            for item, word_count in zip(
                block, word_sequences([text for _, text in block]).lengths
            )
            if word_count
        ]
        if nonempty_items:
            ids, texts = map(list, zip(*nonempty_items))
            yield _find_quotes(
                docs, ids, ItemIndex(word_sequences(texts), edit_share, recall, seed)
            )


def _with_quotes(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    edit_share: float = MAX_EDIT_RATIO,
    recall: float = TARGET_RECALL,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    if not 0 <= edit_share < 0.5 or not 0 < recall <= 1:
        raise ValueError(
            "The share of edits must be from 0 to under 0.5, and the recall above 0 and at most 1"
        )
    spark = docs.sparkSession
    empty_quotes = array().cast(_QUOTES_TYPE)
    quote_columns = _iter_quote_columns(
        docs, benchmark, edit_share, recall, seed, block_bytes
    )
    current_quotes = next(quote_columns, empty_quotes)
    matches = None
    with temp_folder(spark) as folder:
        # Run one pass per block so a task holds one index at a time. The last pass runs in the caller's action.
        for next_quotes in quote_columns:
            matches = docs.select(
                row_key().alias("key"), explode(current_quotes).alias("quote")
            )
            matches.write.mode("append").parquet(folder.uri)
            current_quotes = next_quotes
        if matches is not None:
            staged_matches = spark.read.schema(matches.schema).parquet(folder.pattern)
            previous_quotes = materialize(
                staged_matches.groupBy("key").agg(collect_set("quote").alias(name))
            )
            docs = join_by_row_key(
                docs.drop(name), previous_quotes, staged_matches.count()
            )
            current_quotes = concat(coalesce(name, empty_quotes), current_quotes)
    return docs.withColumn(name, sort_array(current_quotes))


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a `quotes` column of matches against `benchmark` (`item_id`, `text`) and a `contaminated` flag.

    A quote is a span of words that matches a whole item with at most `edit_share` edits per item word. It holds
    the `item_id`, `first_word`, `end_word`, the exact number of `edits`, and a `similarity` of at most 1. Exact
    matches are always found; matches at the maximum edit distance are found with probability `recall`, depending
    on `seed`. A benchmark larger than `block_bytes` requires multiple scans of `docs` and one join with the
    quotes, which shuffles the texts only if there are too many quotes to broadcast.

    Each row is searched independently and in full, so ids may be null or duplicated. Null and empty texts are
    never contaminated. Items with no words match nothing, and duplicate items count once. Existing `quotes` and
    `contaminated` columns are replaced.
    """
    return _with_quotes(docs, "quotes", benchmark, **options).withColumn(
        "contaminated", size("quotes") > 0
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving all columns unchanged."""
    quotes_col = f"quotes_{uuid.uuid4().hex}"
    return (
        _with_quotes(docs, quotes_col, benchmark, **options)
        .filter(size(quotes_col) == 0)
        .drop(quotes_col)
    )
