"""Exact deduplication using Grace hash aggregation.

Records are partitioned by a hash of their text: first by Spark's shuffle, then recursively into spill files
within each task, until a bucket's distinct texts fit in an open-addressing hash table. Hashes are only used
for partitioning and lookup. Texts are compared byte for byte.

Before the shuffle, each task uses the same table to pre-aggregate its duplicates into one record. The other
ids are shuffled separately, without text, so no single task receives a large duplicate group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lower, row_number, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from impasto.llm.corpus import select_one_row_per_key, text_or_empty
from impasto.runtime.folders import Folder
from impasto.runtime.tasks import Batches, map_partitions, iter_records
from impasto.runtime.workspace import get_shared_folder

TABLE_BYTES = 64 << 20

# Number of spill files an oversized bucket is split into.
FAN_OUT = 16

# Memory overhead per table entry and per stored id, excluding the text.
_ENTRY_BYTES, _ID_BYTES = 300, 40

# `leader` is the largest id among the duplicates one task pre-aggregated. Only its record has `text` and `rows`.
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "leader": pa.int64(),
        "digest": pa.binary(),
        "rows": pa.int64(),
        "text": pa.binary(),
    }
)
_GROUPED_SCHEMA = _RECORD_SCHEMA.remove(4).append(pa.field("keep_id", pa.int64()))


@dataclass(slots=True)
class _DuplicateGroup:
    text: bytes
    code: int
    rows: int = 0
    largest_id: int | None = None
    ids: list[int | None] = field(default_factory=list)

    def count(self, doc_id: int | None, row_count: int) -> None:
        self.rows += row_count
        if self.largest_id is None or (doc_id is not None and doc_id > self.largest_id):
            self.largest_id = doc_id


class TextHashTable:
    """An open-addressing hash table with linear probing, keyed by full text."""

    def __init__(self, hash_text: Callable[[bytes], int] = xxh3_64_intdigest) -> None:
        self._hash_text = hash_text
        self._slots: list[_DuplicateGroup | None] = [None] * 16
        self.entries: list[_DuplicateGroup] = []
        self.bytes = 0

    def _slot(self, text: bytes, hash_code: int) -> int:
        slot = hash_code % len(self._slots)
        while (entry := self._slots[slot]) and (
            entry.code != hash_code or entry.text != text
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def entry(self, text: bytes) -> _DuplicateGroup:
        """Return the entry for `text`, inserting one if it is missing."""
        hash_code = self._hash_text(text)
        slot = self._slot(text, hash_code)
        if existing := self._slots[slot]:
            return existing
        self._slots[slot] = new_entry = _DuplicateGroup(text, hash_code)
        self.entries.append(new_entry)
        self.bytes += len(text) + _ENTRY_BYTES
        if 2 * len(self.entries) > len(self._slots):
            self._slots = [None] * (4 * len(self._slots))
            for entry in self.entries:
                self._slots[self._slot(entry.text, entry.code)] = entry
        return new_entry


def _as_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    return (
        pa.record_batch(list(zip(*chunk)), schema=schema)
        for chunk in batched(rows, 1024)
    )


def _preaggregate_duplicates(batches: Batches, table_bytes: int) -> Iterator[tuple]:
    """Yield one record per row, including each distinct text only once per hash table flush."""

    def flush(table: TextHashTable) -> Iterator[tuple]:
        for group in table.entries:
            leader, digest = group.largest_id, sha256(group.text).digest()
            group.ids.remove(leader)
            yield leader, leader, digest, group.rows, group.text
            yield from ((doc_id, leader, digest, None, None) for doc_id in group.ids)

    table = TextHashTable()
    for row in iter_records(batches):
        group = table.entry(row["text"])
        group.count(row["doc_id"], 1)
        group.ids.append(row["doc_id"])
        table.bytes += _ID_BYTES
        if table.bytes > table_bytes:
            yield from flush(table)
            table = TextHashTable()
    yield from flush(table)


def _read_spill(folder: Folder, name: str) -> Batches:
    with folder.open_input(name) as source:
        yield from pa.ipc.open_stream(source)


@dataclass(frozen=True)
class _GraceHashAggregator:
    """Annotates each leader record with its duplicate group's total size and largest id, in bounded memory."""

    shared: Folder
    table_bytes: int

    def group(self, batches: Batches) -> Iterator[tuple]:
        """Aggregate a partition. It can only be read once, so it is buffered if small and spilled otherwise."""
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes > self.table_bytes:
                return self._partition(chain(iter(buffer), batches), depth=1)
        return self._resolve(partial(iter, buffer), depth=0)

    def _build(self, bucket: Batches) -> TextHashTable | None:
        """Build a bucket's hash table, or return None if it exceeds the budget. A single text is always allowed."""
        table = TextHashTable()
        for record in iter_records(bucket):
            if record["text"] is not None:
                table.entry(record["text"]).count(record["doc_id"], record["rows"])
                if table.bytes > self.table_bytes and len(table.entries) > 1:
                    return None
        return table

    def _resolve(
        self, read_bucket: Callable[[], Batches], depth: int
    ) -> Iterator[tuple]:
        table = self._build(read_bucket())
        if table is None:
            yield from self._partition(read_bucket(), depth + 1)
            return
        for doc_id, leader, digest, _, text in map(
            dict.values, iter_records(read_bucket())
        ):
            group = None if text is None else table.entry(text)
            yield doc_id, leader, digest, group and group.rows, group and group.largest_id

    def _partition(self, bucket: Batches, depth: int) -> Iterator[tuple]:
        """Split a bucket by a hash seeded with `depth` and aggregate each part. Spill files are per task attempt."""
        with self.shared.temporary("spill") as folder:
            writers = {}
            with ExitStack() as stack:
                for batch in bucket:
                    digests = batch["digest"].to_pylist()
                    partition_ids = np.array(
                        [
                            xxh3_64_intdigest(digest, depth) % FAN_OUT
                            for digest in digests
                        ]
                    )
                    for partition_id in np.unique(partition_ids).tolist():
                        if partition_id not in writers:
                            sink = stack.enter_context(
                                folder.open_output(f"{partition_id}.arrows")
                            )
                            options = pa.ipc.IpcWriteOptions(
                                compression="lz4", use_threads=False
                            )
                            writers[partition_id] = stack.enter_context(
                                pa.ipc.new_stream(sink, batch.schema, options=options)
                            )
                        writers[partition_id].write_batch(
                            batch.filter(partition_ids == partition_id)
                        )
            for partition_id in writers:
                yield from self._resolve(
                    partial(_read_spill, folder, f"{partition_id}.arrows"), depth
                )


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Among rows with identical text, the one with the largest id is kept. Null text is treated as empty, and a
    null id sorts below all others. Duplicate rows all count toward the group size, and exactly one row per
    group is `kept`, even on a tie. Other columns are ignored.

    Each task's hash table holds about `table_bytes`, or a single text if that is larger. Spill files are
    written to the shared folder and deleted by the task that wrote them.
    """
    aggregator = _GraceHashAggregator(get_shared_folder(docs.sparkSession), table_bytes)
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    # Sort so that pre-aggregation is deterministic when a task is retried, regardless of input order.
    texts = texts.sortWithinPartitions("doc_id", "text")
    preaggregated = map_partitions(
        texts,
        lambda batches: _as_batches(
            _preaggregate_duplicates(batches, table_bytes), _RECORD_SCHEMA
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    buckets = preaggregated.repartition(
        "digest", when(col("text").isNull(), col("doc_id"))
    )
    grouped = map_partitions(
        buckets,
        lambda batches: _as_batches(aggregator.group(batches), _GROUPED_SCHEMA),
        from_arrow_schema(_GROUPED_SCHEMA),
    )
    leader_window = Window.partitionBy("digest", "leader").orderBy(
        col("rows").desc_nulls_last()
    )
    keep_id = first("keep_id").over(leader_window)
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        first("rows").over(leader_window).alias("group_size"),
        (
            (row_number().over(leader_window) == 1) & col("doc_id").eqNullSafe(keep_id)
        ).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Deduplicate by text, keeping the row selected by `exact_duplicates` with all columns unchanged."""
    keys_to_keep = (
        exact_duplicates(docs, table_bytes)
        .where("kept")
        .select(struct("doc_id", "text_sha256"))
    )
    key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    return select_one_row_per_key(docs, key, keys_to_keep)
