"""Exact substring deduplication: remove long repeated word sequences from a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content. A window's
anchor (minimizer) is the smallest hash of its word n-grams, so identical windows have the same anchor. Each
text is split into overlapping passages whose windows share an anchor, and a passage only needs to be checked
against the shard for that anchor. There it is indexed and queried against the index, and its matching
statistics identify the duplicated intervals.

Three optimizations keep shards small and balanced without losing matches:

- A passage whose anchor occurs only once cannot be duplicated, so it is not sent to a shard.
- Identical passages are deduplicated by a 128-bit hash and shuffled as one passage with a count.
- A hot anchor, with more distinct passages than fit in a shard, is partitioned by individual window instead.

Joins spread skewed anchors, passages and rows across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from impasto.llm.corpus import (
    ROW_KEY,
    select_keyed_text,
    iter_text_chunks,
    rebatch_by_group,
)
from impasto.llm.fm_index import FMIndex
from impasto.llm.joins import skew_join
from impasto.llm.words import Words, lengths_to_offsets, concat_ranges
from impasto.operators.ranking import top_row_per_key
from impasto.runtime.folders import Folder
from impasto.runtime.partitions import repartition_by_keys
from impasto.runtime.tasks import Batches, map_partitions
from impasto.runtime.workspace import materialize, temp_folder

WINDOW_WORDS = 35

# Number of passages per index. Each passage is shorter than two windows.
SHARD_PASSAGES = 4096

_LOCATION_SCHEMA = f"""{ROW_KEY} struct<doc_id long, text_hash long>, start int, words int,
    anchor long, passage binary, recurs boolean"""
_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start int, end int>>"

# A segment, keyed by `piece`, is the unit of indexing: a whole passage, or its single window starting at `offset`.
_SEGMENT_SCHEMA = pa.schema(
    {
        "piece": pa.binary(),
        "passage": pa.binary(),
        "offset": pa.int32(),
        "anchor": pa.int64(),
        "copies": pa.int64(),
        "text": pa.binary(),
    }
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _locate_passages(batches: Batches, window: int) -> Batches:
    """Yield one row per passage, without its text. `recurs` is true if the anchor repeats within the passage."""
    ngram_size = max(1, window // 3)
    ngrams_per_window = window - ngram_size + 1
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = Words.split(texts)
            window_starts = words.gram_starts(window)
            ngram_hashes = words.gram_hashes(ngram_size)
            if not len(window_starts):
                continue
            anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
            text_indices = words.owners[window_starts]
            run_starts = np.flatnonzero(
                np.r_[
                    True,
                    (anchors[1:] != anchors[:-1])
                    | (text_indices[1:] != text_indices[:-1]),
                ]
            )
            # Split runs that keep one anchor for more than `ngrams_per_window` windows, which only periodic text does.
            is_passage_start = (
                concat_ranges(
                    np.zeros_like(run_starts),
                    np.diff(run_starts, append=len(window_starts)),
                )
                % ngrams_per_window
                == 0
            )
            first_windows = np.flatnonzero(is_passage_start)
            passage_starts = window_starts[first_windows]
            passage_lengths = (
                np.diff(first_windows, append=len(window_starts)) + window - 1
            )
            anchor_repeats = (ngram_hashes[window_starts] == anchors) & np.r_[
                ~is_passage_start[1:], False
            ]
            word_hashes = memoryview(words.hashes)
            bounds = zip(
                passage_starts.tolist(), (passage_starts + passage_lengths).tolist()
            )
            yield pa.record_batch(
                {
                    ROW_KEY: batch[ROW_KEY][rows].take(text_indices[first_windows]),
                    "start": (
                        passage_starts - words.offsets[text_indices[first_windows]]
                    ).astype(np.int32),
                    "words": passage_lengths.astype(np.int32),
                    "anchor": anchors[first_windows].view(np.int64),
                    "passage": pa.array(
                        [
                            xxh3_128_digest(word_hashes[start:end])
                            for start, end in bounds
                        ],
                        pa.binary(),
                    ),
                    "recurs": np.logical_or.reduceat(anchor_repeats, first_windows),
                }
            )


def _find_candidate_locations(
    texts: DataFrame, window: int, output_folder: Folder
) -> DataFrame:
    """Return the locations of all passages whose anchor occurs at least twice in the corpus."""
    with temp_folder(texts.sparkSession) as folder:
        locations = materialize(
            map_partitions(
                texts, partial(_locate_passages, window=window), _LOCATION_SCHEMA
            ),
            folder,
        )
        anchor_counts = locations.groupBy("anchor").agg(
            F.sum(1 + col("recurs").cast("int")).alias("uses")
        )
        repeated_anchors = materialize(anchor_counts.where("uses > 1"), folder)
        candidates = skew_join(
            locations.drop("recurs"),
            repeated_anchors.select("anchor"),
            "anchor",
            "left_semi",
            sizes=repeated_anchors,
        )
        return materialize(candidates, output_folder)


def _extract_segments(batches: Batches, window: int) -> Batches:
    """Extract the passages listed in `wanted` from each text. A null anchor yields one segment per window."""

    def iter_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
        for rows, texts in iter_text_chunks(batch["text"]):
            words, passage_lists = [text.split() for text in texts], batch["wanted"][
                rows
            ]
            text_indices = np.repeat(
                np.arange(len(texts)), pc.list_value_length(passage_lists).to_numpy()
            ).tolist()
            fields = (field.to_pylist() for field in passage_lists.flatten().flatten())
            for text_index, start, length, anchor, passage_hash, num_copies in zip(
                text_indices, *fields
            ):
                if anchor is not None:
                    yield passage_hash, passage_hash, 0, anchor, num_copies, b" ".join(
                        words[text_index][start : start + length]
                    )
                    continue
                for offset in range(length - window + 1):
                    text = b" ".join(
                        words[text_index][start + offset : start + offset + window]
                    )
                    yield xxh3_128_digest(
                        text
                    ), passage_hash, offset, None, num_copies, text

    for batch in batches:
        for segments in batched(iter_segments(batch), 8192):
            yield pa.record_batch(list(zip(*segments)), schema=_SEGMENT_SCHEMA)


def _pieces(
    texts: DataFrame,
    locations: DataFrame,
    window: int,
    shard_passages: int,
    output_folder: Folder,
) -> DataFrame:
    """Return the text segments and occurrence count of each distinct passage in `locations`."""
    distinct_passages = locations.groupBy("anchor", "passage", "words").agg(
        count("*").alias("copies"), F.min(struct(ROW_KEY, "start")).alias("place")
    )
    distinct_passages = materialize(distinct_passages, output_folder)
    hot_anchors = materialize(
        distinct_passages.groupBy("anchor")
        .count()
        .where(col("count") > shard_passages),
        output_folder,
    )
    anchor = when(col("count").isNull(), col("anchor")).alias("anchor")
    passages_by_row = (
        distinct_passages.join(hot_anchors, "anchor", "left")
        .groupBy(col("place")[ROW_KEY].alias(ROW_KEY))
        .agg(
            collect_list(
                struct("place.start", "words", anchor, "passage", "copies")
            ).alias("wanted")
        )
    )
    # Deduplicate rows before the shuffle so that duplicates cannot skew a single task.
    source_texts = (
        top_row_per_key(texts, [ROW_KEY], ["text"])
        .join(passages_by_row.hint("merge"), ROW_KEY)
        .select("text", "wanted")
    )
    return materialize(
        map_partitions(
            source_texts,
            partial(_extract_segments, window=window),
            from_arrow_schema(_SEGMENT_SCHEMA),
        ),
        output_folder,
    )


def _search_shards(batches: Batches, window: int, shard_passages: int) -> Batches:
    """Build an FM-index per shard and yield each segment's duplicated `intervals` of at least `window` words."""
    for shard in rebatch_by_group(batches, "anchor", shard_passages):
        words = pc.split_pattern(shard["text"], " ")
        symbols = words.flatten().dictionary_encode().indices.to_numpy()
        offsets = words.offsets.to_numpy().astype(np.int64)
        # A segment always matches itself, which counts as a duplicate only if it represents multiple copies.
        min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
        match_lengths = FMIndex(symbols, offsets).matching_statistics(
            symbols, offsets, min_occurrences
        )
        starts = np.flatnonzero(
            (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        segment_indices = offsets.searchsorted(starts, "right") - 1
        matched_segments, counts = np.unique(segment_indices, return_counts=True)
        intervals = _interval_lists(
            starts - offsets[segment_indices],
            starts - offsets[segment_indices] + match_lengths[starts],
            counts,
        )
        yield pa.record_batch(
            {"piece": shard["piece"].take(matched_segments), "intervals": intervals}
        )


def _interval_lists(
    starts: np.ndarray, ends: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    intervals = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), intervals
    )


def _repeated_intervals(
    texts: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return the duplicated word `intervals` for each row key that has any. Intervals may overlap."""
    with temp_folder(texts.sparkSession) as folder:
        locations = _find_candidate_locations(texts, window, folder)
        segments = _pieces(texts, locations, window, shard_passages, folder)
        windows = (
            segments.where("anchor IS NULL")
            .groupBy("piece", "text")
            .agg(F.sum("copies").alias("copies"))
        )
        passages = segments.where("anchor IS NOT NULL").select(
            "piece", "text", "copies", "anchor"
        )
        shards = repartition_by_keys(
            passages.unionByName(windows.withColumn("anchor", xxhash64("piece"))),
            "anchor",
        )
        search = partial(_search_shards, window=window, shard_passages=shard_passages)
        schema = "piece binary, intervals array<struct<start int, end int>>"
        segment_matches = materialize(
            map_partitions(shards.sortWithinPartitions("anchor"), search, schema),
            folder,
        )
        passage_matches = segments.select("piece", "passage", "offset").join(
            segment_matches, "piece"
        )
        doc_matches = skew_join(
            locations,
            passage_matches,
            "passage",
            sizes=segments.where("offset = 0").select("passage", "copies"),
        )
        exploded_intervals = doc_matches.select(
            ROW_KEY, expr("start + offset AS shift"), inline("intervals")
        )
        doc_interval = expr("struct(start + shift AS start, end + shift AS end)")
        return materialize(
            exploded_intervals.groupBy(ROW_KEY).agg(
                collect_set(doc_interval).alias("intervals")
            )
        )


def _remove_intervals(batches: Batches) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words, intervals = Words.split(texts), batch["intervals"][rows]
            # Pad each text with one unused position so that intervals from adjacent texts do not merge.
            padded_offsets = words.offsets + np.arange(len(texts) + 1)
            shifts = np.repeat(
                padded_offsets[:-1],
                pc.list_value_length(intervals).fill_null(0).to_numpy(),
            )
            endpoints = (
                field.to_numpy() + shifts for field in intervals.flatten().flatten()
            )
            start_counts, end_counts = (
                np.bincount(positions, minlength=padded_offsets[-1])
                for positions in endpoints
            )
            starts, ends = (
                np.flatnonzero(
                    np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
                )
                .reshape(-1, 2)
                .T
            )
            text_indices = padded_offsets.searchsorted(starts, "right") - 1
            # Also remove each interval's trailing whitespace, up to the next word or the end of the text.
            text_ends = words.origins[1:] - 1
            byte_ends = np.minimum(
                np.append(words.starts, len(words.data))[ends - text_indices],
                text_ends[text_indices],
            )
            retained_bounds = [
                [text_start] for text_start in words.origins[:-1].tolist()
            ]
            for text_index, byte_start, byte_end in zip(
                text_indices.tolist(),
                words.starts[starts - text_indices].tolist(),
                byte_ends.tolist(),
            ):
                retained_bounds[text_index] += byte_start, byte_end
            cleaned_texts = [
                b"".join(
                    words.data[start:stop]
                    for start, stop in batched([*bounds, text_end], 2)
                )
                for bounds, text_end in zip(retained_bounds, text_ends.tolist())
            ]
            interval_counts = np.bincount(text_indices, minlength=len(texts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                    "n_words": words.counts,
                    "n_removed": np.bincount(
                        text_indices, ends - starts, len(texts)
                    ).astype(np.int64),
                    "removed": _interval_lists(
                        starts - padded_offsets[text_indices],
                        ends - padded_offsets[text_indices],
                        interval_counts,
                    ),
                }
            )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and compared without
    normalization. Returns one row per input row: `doc_id`; the remaining `text`, with its original whitespace;
    the input word count `n_words`; `n_removed`; and `removed`, the zero-based, end-exclusive word intervals.

    Null texts become empty, and texts shorter than a window are unchanged. IDs may be null or non-unique.
    Duplicate rows count as repeats of each other, so their words are removed from every copy. Other columns
    are ignored.
    """
    if window < 1 or shard_passages < 1:
        raise ValueError(
            "A window needs at least one word, and a shard at least one passage"
        )
    texts = select_keyed_text(docs)
    texts_with_intervals = skew_join(
        texts, _repeated_intervals(texts, window, shard_passages), ROW_KEY, "left"
    )
    return map_partitions(
        texts_with_intervals.select(f"{ROW_KEY}.doc_id", "text", "intervals"),
        _remove_intervals,
        _CLEANED_SCHEMA,
    )
