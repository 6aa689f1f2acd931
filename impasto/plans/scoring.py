"""Jobs that score logged examples with the saved denoiser, in double precision."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, sqrt

from impasto.functions.tensors import sum_of_squares
from impasto.kernels.architecture import Architecture
from impasto.kernels.denoiser import Denoiser
from impasto.operators import scoring
from impasto.operators.gradients import mean_gradient
from impasto.runtime.folders import Location
from impasto.runtime.partitions import repartition_if_small
from impasto.runtime.workspace import resolve_output_folder
from impasto.sources.checkpoints import RunFolder, load_network, load_state
from impasto.sources.tables import read_table


def load_saved_network(
    spark: SparkSession, data_dir: Location, dtype: type = np.float64
) -> Denoiser:
    return load_network(read_table(spark, data_dir, "model_state")).astype(dtype)


def read_scorable_examples(
    spark: SparkSession,
    data_dir: Location,
    architecture: Architecture,
    *tensor_cols: str,
) -> DataFrame:
    examples = scoring.scorable(
        read_table(spark, data_dir, "noised_examples"), architecture, *tensor_cols
    )
    return repartition_if_small(examples.select("example_id", "t", "x_t", *tensor_cols))


def time_embedding(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the denoiser's timestep embedding for each example."""
    examples = read_table(spark, data_dir, "noised_examples")
    return scoring.embed_timesteps(
        examples, load_saved_network(spark, data_dir)
    ).select("example_id", "t", "embedding")


def extract_activations(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Extract the denoiser's bottleneck activations for each example."""
    network = load_saved_network(spark, data_dir)
    return scoring.capture_bottleneck(
        read_scorable_examples(spark, data_dir, network.architecture), network
    )


def predict_noise(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the denoiser's noise prediction for each example."""
    network = load_saved_network(spark, data_dir)
    return scoring.predict(
        read_scorable_examples(spark, data_dir, network.architecture), network
    )


def evaluate_denoiser(
    spark: SparkSession, data_dir: Location, timesteps_per_bucket: int = 100
) -> DataFrame:
    """Compute the denoiser's loss per timestep bucket to show the noise levels where it performs poorly."""
    network = load_saved_network(spark, data_dir)
    examples = read_scorable_examples(spark, data_dir, network.architecture, "noise")
    errors = scoring.summed_losses(examples, {"error": network})
    return errors.groupBy(expr(f"t - t % {timesteps_per_bucket} AS t_from")).agg(
        expr("count(*) AS examples"),
        expr("sum(value_count) AS value_count"),
        expr("sum(error) / sum(value_count) AS mse"),
    )


def split_by_parameter(
    spark: SparkSession, architecture: Architecture, vectors: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return one row per network parameter, with its slice of each flat vector."""
    columns = {
        name: [part.ravel() for part in architecture.split(vector).values()]
        for name, vector in vectors.items()
    }
    return spark.createDataFrame(
        pa.table({"entry": list(architecture.shapes), **columns})
    )


def loss_gradient(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the loss gradient per network parameter over all logged examples. Empty if there are no examples."""
    network = load_saved_network(spark, data_dir)
    gradient_result = mean_gradient(
        read_scorable_examples(spark, data_dir, network.architecture, "noise"), network
    )
    param_gradients = split_by_parameter(
        spark, network.architecture, {"gradient": gradient_result.gradient}
    )
    return param_gradients.select(
        "*",
        sqrt(sum_of_squares("gradient")).alias("gradient_norm"),
        lit(gradient_result.loss).alias("loss"),
        expr(f"{gradient_result.examples}L AS examples"),
    ).filter("examples > 0")


def optimizer_step(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Apply one AdamW update using the mean loss gradient, save a new checkpoint and report the changes."""
    state = load_state(read_table(spark, data_dir, "model_state"))
    examples = read_scorable_examples(spark, data_dir, state.architecture, "noise")
    gradient_result = mean_gradient(examples, state.network.astype(np.float64))
    state, weight_change = state.updated(gradient_result.gradient)
    vectors = {
        "weight_change": weight_change,
        "exp_avg": state.exp_avg,
        "exp_avg_sq": state.exp_avg_sq,
    }
    report = split_by_parameter(spark, state.architecture, vectors).selectExpr(
        "*", f"{state.updates_done}L AS updates_done"
    )
    if not gradient_result.examples:
        return report.limit(0)
    RunFolder(spark, resolve_output_folder(spark, output, "run")).save(state)
    return report
