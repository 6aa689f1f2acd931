"""Reports on past training runs, reconstructed from worker logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impasto.operators import losses
from impasto.plans.frames import whole_tensor_sql
from impasto.runtime.folders import Location
from impasto.sources.tables import read_table

EPOCH_SUMMARY_SQL = """
SELECT run_id, epoch, count(finite) AS batches, count(*) - count(finite) AS skipped, avg(finite) AS loss,
       weighted_avg(finite, CASE WHEN batch_size > 0 THEN batch_size END) AS weighted,
       count(DISTINCT shard) AS workers, sum(greatest(batch_size, 0))::BIGINT AS images,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT *, CASE WHEN isfinite(loss) THEN loss END AS finite FROM batch_losses)
GROUP BY run_id, epoch
"""


def batch_mse(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the mean squared error between predicted and true noise for each logged batch."""
    return losses.batch_errors(read_table(spark, data_dir, "noised_examples"))


BATCH_MSE_SQL = f"""
WITH errors AS (
    SELECT *, CASE WHEN {whole_tensor_sql("noise")} AND {whole_tensor_sql("noise_pred")}
                   THEN list_transform(list_zip(noise_pred, noise), lambda pair: (pair[1]::DOUBLE - pair[2]) ** 2)
              END AS squares
    FROM noised_examples
)
SELECT run_id, epoch, shard, batch, count(squares) AS examples, count(*) - count(squares) AS skipped,
       coalesce(sum(len(squares)), 0)::BIGINT AS value_count, sum(list_sum(squares)) / sum(len(squares)) AS mse
FROM errors GROUP BY run_id, epoch, shard, batch
"""


def epoch_loss(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each epoch's mean batch loss across all workers, both unweighted and weighted by batch size."""
    logs = read_table(spark, data_dir, "batch_losses")
    return losses.summarize_epochs(logs, "batches", "skipped", "loss", "weighted_loss")


EPOCH_LOSS_SQL = f"""
SELECT run_id, epoch, batches, skipped, loss, CASE WHEN isfinite(weighted) THEN weighted END AS weighted_loss
FROM ({EPOCH_SUMMARY_SQL})
"""


def plateau_learning_rate(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each run's learning rate after every epoch by replaying the plateau scheduler on its losses."""
    return losses.replay_plateau(
        losses.summarize_epochs(read_table(spark, data_dir, "batch_losses"), "loss")
    )


PLATEAU_LEARNING_RATE_SQL = f"""
WITH RECURSIVE epochs AS (
    SELECT run_id, epoch, loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS place
    FROM ({EPOCH_SUMMARY_SQL})
),
walk(run_id, place, best_loss, bad_epochs, lr) AS (
    SELECT DISTINCT run_id, 0::BIGINT, NULL::DOUBLE, 0, 1e-3 FROM epochs
    UNION ALL
    SELECT run_id, place, CASE WHEN improves THEN loss ELSE best_loss END,
           CASE WHEN improves THEN 0 ELSE (bad_epochs + 1) % 4 END,
           CASE WHEN improves OR bad_epochs < 3 THEN lr ELSE greatest(lr * 0.1, 1e-8) END
    FROM (
        SELECT epochs.*, best_loss, bad_epochs, lr,
               coalesce(loss < best_loss * (1 - 1e-4), loss IS NOT NULL) AS improves
        FROM walk JOIN epochs ON epochs.run_id = walk.run_id AND epochs.place = walk.place + 1
    )
)
SELECT run_id, epoch, loss, best_loss, bad_epochs, lr FROM epochs JOIN walk USING (run_id, place)
"""


def training_history(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report worker count, image count, loss, learning rate, epoch duration and elapsed time per run and epoch."""
    logs = read_table(spark, data_dir, "batch_losses")
    epochs = losses.summarize_epochs(
        logs, "workers", "images", "loss", "first_logged_at", "last_logged_at"
    )
    history = losses.replay_plateau(losses.with_epoch_durations(epochs))
    return history.select(
        "run_id",
        "epoch",
        "workers",
        "images",
        "loss",
        "lr",
        "epoch_seconds",
        "total_seconds",
    )


TRAINING_HISTORY_SQL = f"""
WITH timed AS (
    SELECT *, min(first_logged_at) OVER (PARTITION BY run_id) AS started,
           lag(last_logged_at IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY epoch) AS previous
    FROM ({EPOCH_SUMMARY_SQL})
)
SELECT run_id, epoch, workers, images, timed.loss, lr,
       (epoch_us(last_logged_at) - epoch_us(coalesce(previous, started))) / 1e6 AS epoch_seconds,
       (epoch_us(last_logged_at) - epoch_us(started)) / 1e6 AS total_seconds
FROM timed JOIN ({PLATEAU_LEARNING_RATE_SQL}) USING (run_id, epoch)
"""
