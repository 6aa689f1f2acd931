"""Shared helpers for text operators: batching text within tasks and identifying rows across shuffles."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from impasto.runtime.tasks import Batches, distribute_package

# Bytes of text a task processes at a time, sized so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# The key column produced by `select_keyed_text`. Its hash only matters when ids are null or duplicated.
ROW_KEY = "row_key"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a join key from the document id and text hash. As a struct, it matches even when the id is null."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select `row_key` and a non-null `text` column."""
    return docs.select(row_key().alias(ROW_KEY), text_or_empty().alias("text"))


def select_one_row_per_key(
    docs: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one unchanged row of `docs` per `key` value in `keys_to_keep`, a single column of distinct keys.

    Ties are broken by row content rather than input order. Each task deduplicates before the shuffle, so a
    heavily duplicated row does not cause partition skew.
    """
    key_col, rank_col = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "rank"))
    tiebreakers = [
        docs[f"`{column.replace('`', '``')}`"]
        for column in docs.columns
        if column != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(struct(*tiebreakers).cast("string"))
    )
    deduplicated = (
        docs.withColumn(key_col, key)
        .withColumn(rank_col, row_number)
        .where(col(rank_col) == 1)
    )
    # Avoid a semi join: Spark would push it below the window and shuffle the duplicates anyway.
    return deduplicated.join(keys_to_keep.toDF(key_col).hint("merge"), key_col).drop(
        key_col, rank_col
    )


def rebatch_by_group(batches: Batches, key: str, target_rows: int) -> Batches:
    """Rebatch input sorted by `key` into batches of about `target_rows` rows without splitting a group.

    The key must be numeric and non-null, and group sizes must be bounded.
    """
    buffer, buffered_rows, last_key = [], 0, None
    for batch in batches:
        keys, start = batch[key].to_numpy(), 0
        while start < len(keys):
            if buffered_rows >= target_rows and keys[start] != last_key:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
            last_key = keys[
                min(start + max(1, target_rows - buffered_rows), len(keys)) - 1
            ]
            end = int(keys.searchsorted(last_key, "right"))
            buffer.append(batch.slice(start, end - start))
            buffered_rows = buffered_rows + end - start
            start = end
    if buffer:
        yield pa.concat_batches(buffer)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) chunks of about `chunk_bytes` from a non-null text column."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield slice(start, end), texts[start:end].cast(pa.large_binary()).to_pylist()


def derive_text_columns(
    docs: DataFrame,
    compute: Callable[[list[bytes]], Sequence],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> dict[str, Column]:
    """Return the columns declared in `output_ddl`, derived by applying `compute` to each chunk of texts.

    Only the text is sent to the Python workers, once for all columns, and only the new columns are returned.
    """
    distribute_package(docs.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def annotate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for _, texts in iter_text_chunks(column, chunk_bytes):
                values = [
                    pa.array(value, field.type)
                    for value, field in zip(compute(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(values, fields=fields)

    result = arrow_udf(annotate, schema)(text_or_empty())
    return {name: result[name] for name in schema.names}
