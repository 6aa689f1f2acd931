"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from impasto.kernels import packing
from impasto.runtime.partitions import repartition_by_group_id

Batches = Iterator[pa.RecordBatch]
DerivedBatches = Iterable[tuple[pa.RecordBatch, Sequence[pa.Array]]]

# Large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
VALUES_PER_CHUNK = 1 << 16

_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to Spark's Python workers so it does not have to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-library.zip"
    )
    zip_path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(zip_path, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(zip_path.as_uri())
    _contexts_with_package.add(sc)


def map_partitions(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the workers and apply `transform` with `mapInArrow`, skipping empty batches."""
    distribute_package(df.sparkSession)

    def transform_partition(batches: Batches) -> Batches:
        return transform(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(transform_partition, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    num_groups: int,
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `transform` to the rows for each group ID in `group_col`. Groups must be bounded in size."""
    distribute_package(df.sparkSession)
    return (
        repartition_by_group_id(df, group_col, num_groups)
        .groupBy(group_col)
        .applyInArrow(lambda table: transform(table), schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    num_groups: int,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by the IDs in `group_col` and apply `combine`. Groups must be bounded in size."""
    distribute_package(left.sparkSession)

    def combine_cogroup(left_table, right_table):
        return combine(left_table, right_table)

    left_groups, right_groups = (
        repartition_by_group_id(df, group_col, num_groups).groupBy(group_col)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(combine_cogroup, schema)


def derive(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], DerivedBatches],
    derived_schema: str,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in the DDL string `derived_schema` and drop the input columns in `drops`.

    `compute` processes a batch in chunks, yielding a subset of its rows with their derived columns.
    This bounds memory use even when a few input bytes expand into a full tensor.
    """
    passthrough_fields = [field for field in df.schema if field.name not in drops]
    schema = StructType(passthrough_fields + StructType.fromDDL(derived_schema).fields)
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = schema.names

    def transform(batches: Batches) -> Batches:
        for batch in batches:
            for chunk, derived_arrays in compute(batch):
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, *derived_arrays],
                    output_cols,
                )

    return map_partitions(df, transform, schema)


def split_by_row_count(batch: pa.RecordBatch, max_rows: int) -> Batches:
    """Split a batch into chunks of at most `max_rows` rows. A limit below 1 is treated as 1."""
    max_rows = max(1, max_rows)
    return (
        batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
    )


def split_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, max_size: int
) -> Batches:
    """Split a batch into chunks whose `row_sizes` sum to at most `max_size`. An oversized row gets its own chunk."""
    start = 0
    end_offsets = np.cumsum(row_sizes, dtype=np.int64)
    while start < batch.num_rows:
        stop = max(
            start + 1,
            int(
                end_offsets.searchsorted(
                    end_offsets[start] - row_sizes[start] + max_size, "right"
                )
            ),
        )
        yield batch[start:stop]
        start = stop


def split_into_uniform_chunks(
    batch: pa.RecordBatch,
    row_sizes: np.ndarray,
    values_per_chunk: int = VALUES_PER_CHUNK,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(row_size, chunk)` pairs, where each chunk has equally sized rows and about `values_per_chunk` values.

    Rows of the same size keep their relative order.
    """
    for row_size in np.unique(row_sizes).tolist():
        mask = row_sizes == row_size
        matching_rows = batch if mask.all() else batch.filter(mask)
        num_chunks = max(1, round(matching_rows.num_rows * row_size / values_per_chunk))
        for chunk in split_by_row_count(
            matching_rows, -(-matching_rows.num_rows // num_chunks)
        ):
            yield row_size, chunk


def iter_records(batches: Batches) -> Iterator[dict]:
    """Yield the rows of a partition as dictionaries, converting them in small chunks."""
    for batch in batches:
        for chunk in split_by_row_count(batch, 64):
            yield from chunk.to_pylist()


def _is_packed(column: pa.Array) -> bool:
    return pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)


def get_element_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each element in a column of arrays, or of packed or compact float32 tensors."""
    if _is_packed(column):
        return np.array(
            [packing.value_count(element.as_buffer()) for element in column], np.int64
        )
    return pc.list_value_length(column).to_numpy()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a column of equal-length arrays, or of packed or compact float32 tensors, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if _is_packed(column):
        return np.stack([packing.unpack(element.as_buffer()) for element in column])
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_vectors(column: pa.Array) -> list[np.ndarray]:
    """Convert a column of variable-length arrays, or of packed or compact float32 tensors, to flat vectors."""
    if _is_packed(column):
        return [packing.unpack(element.as_buffer()) for element in column]
    values = column.flatten().to_numpy(zero_copy_only=False)
    end_offsets = get_element_lengths(column).cumsum().tolist()
    return [values[start:end] for start, end in pairwise([0, *end_offsets])]


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one element per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
