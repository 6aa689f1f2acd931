"""Training metrics derived from run logs: batch errors, epoch losses, learning rates and durations."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import StructType

from impasto.functions.tensors import is_square_tensor, squared_error
from impasto.kernels.optimizer import PATIENCE, Plateau
from impasto.runtime.tasks import Batches, map_partitions

EPOCH_KEY = ["run_id", "epoch"]
BATCH_KEY = [*EPOCH_KEY, "shard", "batch"]

# Per-epoch aggregations over batch logs. Non-finite losses must be replaced with null first.
EPOCH_METRICS = {
    "batches": "count(loss)",
    "skipped": "count_if(loss IS NULL)",
    "loss": "avg(loss)",
    "weighted_loss": """sum(loss * batch_size) FILTER (WHERE batch_size > 0)
                        / sum(batch_size) FILTER (WHERE batch_size > 0 AND loss IS NOT NULL)""",
    "workers": "bigint(size(collect_set(shard)))",
    "images": "sum(IF(batch_size > 0, batch_size, 0))",
    "first_logged_at": "min(logged_at)",
    "last_logged_at": "max(logged_at)",
}


def batch_errors(examples: DataFrame) -> DataFrame:
    """Compute each batch's mean squared error of `noise_pred` over all elements of its valid examples."""
    errors = examples.withColumn(
        "usable", is_square_tensor("noise", "noise_pred")
    ).select(
        *BATCH_KEY,
        when(expr("usable"), squared_error("noise_pred", "noise")).alias("error"),
        expr("IF(usable, array_size(noise), 0) AS size"),
    )
    return errors.groupBy(BATCH_KEY).agg(
        expr("count_if(size > 0) AS examples"),
        expr("count_if(size = 0) AS skipped"),
        expr("sum(size) AS value_count"),
        expr("try_divide(sum(error), sum(size)) AS mse"),
    )


def summarize_epochs(logs: DataFrame, *metrics: str) -> DataFrame:
    """Deduplicate batch logs and compute the named `EPOCH_METRICS` per run and epoch.

    `logs` may be a streaming DataFrame.
    """
    cleaned_logs = logs.withColumn(
        "loss", expr("IF(abs(loss) < double('inf'), loss, NULL)")
    )
    agg_exprs = (expr(f"{EPOCH_METRICS[name]} AS {name}") for name in metrics)
    return cleaned_logs.dropDuplicates(BATCH_KEY).groupBy(EPOCH_KEY).agg(*agg_exprs)


def replay_plateau(epochs: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Add the trainer's reduce-on-plateau scheduler state after each epoch: `best_loss`, `bad_epochs` and `lr`.

    Each state depends on the previous one, which a window function cannot express. Runs are streamed
    through their task in sorted order, so memory use is independent of run length.
    """
    schema = StructType(
        [
            *epochs.schema,
            *StructType.fromDDL("best_loss double, bad_epochs int, lr double"),
        ]
    )
    column_names = schema.names

    def replay(batches: Batches) -> Batches:
        current_run_id, state = None, Plateau()
        for batch in batches:
            states = []
            for run_id, loss in zip(
                batch["run_id"].to_pylist(), batch["loss"].to_pylist()
            ):
                state = (state if run_id == current_run_id else Plateau()).after(
                    loss, patience
                )
                current_run_id = run_id
                states.append(state)
            learning_rates, best_losses, bad_epochs = zip(*states)
            state_cols = (
                pa.array(best_losses, pa.float64()),
                pa.array(bad_epochs, pa.int32()),
                pa.array(learning_rates),
            )
            yield pa.record_batch([*batch.columns, *state_cols], column_names)

    return map_partitions(
        epochs.repartition("run_id").sortWithinPartitions(EPOCH_KEY), replay, schema
    )


def with_epoch_durations(epochs: DataFrame) -> DataFrame:
    """Replace `first_logged_at` and `last_logged_at` with `epoch_seconds` and the run's cumulative `total_seconds`.

    An epoch starts at the last non-null end time of an earlier epoch, or at the start of the run if there is none.
    """
    window_prefix = (
        "PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    run_start = f"min(first_logged_at) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    previous_end = f"last(last_logged_at, true) OVER ({window_prefix} 1 PRECEDING)"
    return epochs.selectExpr(
        "*", f"{run_start} AS started", f"{previous_end} AS previous"
    ).selectExpr(
        "* EXCEPT (first_logged_at, last_logged_at, started, previous)",
        "(unix_micros(last_logged_at) - unix_micros(coalesce(previous, started))) / 1e6 AS epoch_seconds",
        "(unix_micros(last_logged_at) - unix_micros(started)) / 1e6 AS total_seconds",
    )
