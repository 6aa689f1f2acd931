"""Element-wise summation of fixed-size arrays, such as gradients, across all partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from impasto.runtime.partitions import repartition_by_group_id
from impasto.runtime.session import SHUFFLE_CLEANUP_CONF, use_default_conf
from impasto.runtime.tasks import Batches, map_partitions

# Partial sums are split into blocks of this many values, so no reduce task has to sum entire arrays.
VALUES_PER_BLOCK = 1 << 16

# Maximum bytes of partial sums collected directly to the driver. Larger results are first reduced through a shuffle.
MAX_DIRECT_COLLECT_BYTES = 64 << 20

_BLOCK_SCHEMA = "block int, sums binary"


def _split_into_blocks(arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
    flat = [array.reshape(-1) for array in arrays]
    return [
        array[start : start + VALUES_PER_BLOCK]
        for array in flat
        for start in range(0, array.size, VALUES_PER_BLOCK)
    ]


def _block_to_record_batch(number: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([number], pa.int32()),
            "sums": pa.array([sums.tobytes()], pa.binary()),
        }
    )


def sum_arrays(
    df: DataFrame,
    make_zeros: Callable[[], Sequence[np.ndarray]],
    add_batch: Callable[..., None],
    max_partitions: int | None = None,
) -> Sequence[np.ndarray]:
    """Sum per-partition accumulators created by `make_zeros()` and updated by `add_batch(batch, *accumulators)`.

    Pass `max_partitions`, a known upper bound on the partition count of `df`, to skip the shuffle for small arrays.
    """
    totals = make_zeros()
    output_blocks = _split_into_blocks(totals)
    dtypes = [block.dtype for block in output_blocks]

    def sum_partition(batches: Batches) -> Batches:
        accumulators = None
        for batch in batches:
            accumulators = accumulators or make_zeros()
            add_batch(batch, *accumulators)
        for block_id, block in enumerate(_split_into_blocks(accumulators or ())):
            yield _block_to_record_batch(block_id, block)

    def sum_blocks(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for block_id, partial_sum in zip(batch["block"].to_pylist(), batch["sums"]):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    partial_sum.as_buffer(), dtypes[block_id]
                )
        yield from starmap(_block_to_record_batch, sums.items())

    partial_sums = map_partitions(df, sum_partition, _BLOCK_SCHEMA)
    if (
        max_partitions is None
        or max_partitions * sum(array.nbytes for array in totals)
        > MAX_DIRECT_COLLECT_BYTES
    ):
        partial_sums = map_partitions(
            repartition_by_group_id(partial_sums, "block", len(output_blocks)),
            sum_blocks,
            _BLOCK_SCHEMA,
        )
    with use_default_conf(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        for block_id, sums in partial_sums.collect():
            output_blocks[block_id] += np.frombuffer(sums, dtypes[block_id])
    return totals
