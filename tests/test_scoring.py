import numpy as np
import pytest

from impasto.kernels.architecture import Architecture
from impasto.kernels.denoiser import Denoiser, to_planes, to_rows
from impasto.plans import scoring as jobs
from impasto.sources.checkpoints import RunFolder
from tests.support import awkward, plain
from tests.support.results import assert_rows_equal, index_by_key, rows, table

GRADIENT_SCHEMA = "entry string, gradient array<double>, gradient_norm double, loss double, examples bigint"
UPDATE_SCHEMA = """entry string, weight_change array<double>, exp_avg array<double>,
    exp_avg_sq array<double>, updates_done bigint"""


@pytest.fixture
def network(data_dir) -> plain.ReferenceDenoiser:
    return plain.ReferenceDenoiser.saved(table(data_dir, "model_state"))


def scorable(data_dir, *columns: str) -> list[dict]:
    return [
        row
        for row in table(data_dir, "noised_examples")
        if plain.is_scorable(row, *columns)
    ]


def directional_derivative(
    loss_fn, weights: np.ndarray, direction: np.ndarray, step: float = 1e-8
) -> float:
    """Estimate the derivative of `loss_fn` by central difference, perturbing `weights` in place along `direction`."""
    weights += step * direction
    loss_plus = loss_fn()
    weights -= 2 * step * direction
    loss_minus = loss_fn()
    weights += step * direction
    return (loss_plus - loss_minus) / (2 * step)


def test_time_embedding(spark, data_dir, network):
    expected = [
        {
            "example_id": row["example_id"],
            "t": row["t"],
            "embedding": network.time([row["t"]])[0],
        }
        for row in table(data_dir, "noised_examples")
        if row["t"] in range(1000)
    ]
    actual = rows(
        jobs.time_embedding(spark, data_dir),
        "example_id bigint, t bigint, embedding array<float>",
    )
    assert_rows_equal(actual, expected, ["example_id"], relative=2e-7)


@pytest.mark.parametrize(
    ("job", "column", "output"),
    [(jobs.predict_noise, "prediction", 0), (jobs.extract_activations, "features", 1)],
)
def test_predictions_and_activations(spark, data_dir, network, job, column, output):
    expected = [
        {
            "example_id": row["example_id"],
            "t": row["t"],
            column: network.run([row["x_t"]], [row["t"]])[output][0],
        }
        for row in scorable(data_dir)
    ]
    actual = rows(
        job(spark, data_dir), f"example_id bigint, t bigint, {column} array<float>"
    )
    assert_rows_equal(actual, expected, ["example_id"], relative=2e-7)


def test_evaluate_denoiser(spark, data_dir, network):
    examples = scorable(data_dir, "noise")
    expected = []
    for t_from in range(0, 1000, 100):
        if bucket := [row for row in examples if t_from <= row["t"] < t_from + 100]:
            value_count = sum(len(row["noise"]) for row in bucket)
            expected.append(
                {
                    "t_from": t_from,
                    "examples": len(bucket),
                    "value_count": value_count,
                    "mse": network.loss(bucket),
                }
            )
    schema = "t_from bigint, examples bigint, value_count bigint, mse double"
    assert_rows_equal(
        rows(jobs.evaluate_denoiser(spark, data_dir), schema), expected, ["t_from"]
    )


def test_loss_gradient_matches_finite_differences(spark, data_dir, network):
    gradients = index_by_key(
        rows(jobs.loss_gradient(spark, data_dir), GRADIENT_SCHEMA), "entry"
    )
    examples = scorable(data_dir, "noise")
    assert gradients.keys() == network.weights.keys()
    rng = np.random.default_rng(0)
    loss = network.loss(examples)
    for param_name, row in gradients.items():
        direction = rng.standard_normal(network.weights[param_name].shape)
        derivative = directional_derivative(
            lambda: network.loss(examples), network.weights[param_name], direction
        )
        assert np.dot(row["gradient"], direction.ravel()) == pytest.approx(
            derivative, rel=1e-4, abs=1e-6
        )
        assert row["gradient_norm"] == pytest.approx(
            np.linalg.norm(row["gradient"]), rel=1e-12
        )
        assert (row["loss"], row["examples"]) == (
            pytest.approx(loss, rel=1e-12),
            len(examples),
        )


def test_optimizer_step(spark, data_dir, tmp_path):
    model_state = table(data_dir, "model_state")
    weights, exp_avg, exp_avg_sq, progress = (
        plain.entries(model_state, kind)
        for kind in ("model", "exp_avg", "exp_avg_sq", "progress")
    )
    lr = float(progress["lr"])
    step = int(progress["updates_done"]) + 1
    expected = []
    for row in rows(jobs.loss_gradient(spark, data_dir)):
        param_name = row["entry"]
        gradient = np.array(row["gradient"])
        m = 0.9 * exp_avg[param_name].ravel() + 0.1 * gradient
        v = 0.999 * exp_avg_sq[param_name].ravel() + 0.001 * gradient**2
        delta = -lr * 1e-6 * weights[param_name].ravel() - lr * m / (
            1 - 0.9**step
        ) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        expected.append(
            {
                "entry": param_name,
                "weight_change": delta,
                "exp_avg": m,
                "exp_avg_sq": v,
                "updates_done": step,
            }
        )
    assert_rows_equal(
        rows(jobs.optimizer_step(spark, data_dir, tmp_path), UPDATE_SCHEMA),
        expected,
        ["entry"],
        absolute=1e-16,
    )

    state, _ = RunFolder(spark, tmp_path).restore()
    assert state.updates_done == step
    for row in expected:
        updated_weights = weights[row["entry"]].ravel() + row["weight_change"]
        assert state.network.weights[row["entry"]].ravel() == pytest.approx(
            updated_weights, rel=2e-7
        )


def test_optimizer_step_is_noop_without_valid_examples(spark, tmp_path):
    examples = [(1, 1, 1, 0, 0, -1, 4, [0.0] * 48, [0.0] * 48, None)]
    data_dir = awkward.write_tables(
        tmp_path, model_state=awkward.model_state(), noised_examples=examples
    )
    assert rows(jobs.loss_gradient(spark, data_dir), GRADIENT_SCHEMA) == []
    assert (
        rows(jobs.optimizer_step(spark, data_dir, tmp_path / "run"), UPDATE_SCHEMA)
        == []
    )
    assert not (tmp_path / "run").exists()


@pytest.mark.parametrize(
    ("architecture", "side", "examples"),
    [
        (Architecture((3, 2), (5, 3, 4)), 2, 1),
        (Architecture((3, 4, 5, 6), (7, 9, 6)), 16, 3),
        (Architecture((3, 40, 70), (4, 4, 4)), 12, 2),
        (Architecture((3, 130), (4, 4, 4)), 6, 2),
    ],
)
def test_denoiser_matches_reference_across_architectures(architecture, side, examples):
    rng = np.random.default_rng(1)
    network = Denoiser(
        Architecture.of(architecture.shapes),
        2 * architecture.fresh_weights(0).astype(np.float64),
    )
    (x, noise), t = rng.standard_normal((2, examples, 3 * side * side)), rng.integers(
        1000, size=examples
    )
    reference = plain.ReferenceDenoiser(network.weights)
    scale = rng.random(examples)

    prediction, bottleneck = network.predict(to_planes(x), network.time_shifts(t))
    assert to_rows(prediction) == pytest.approx(reference.run(x, t)[0])
    assert to_rows(bottleneck) == pytest.approx(reference.run(x, t)[1])
    assert to_rows(bottleneck).shape[1] == architecture.feature_width(side)

    gradient = np.zeros(architecture.size)
    network.add_gradient(gradient, to_planes(x), t, to_planes(noise), scale)
    for param_name, param_gradient in architecture.split(gradient).items():
        direction = rng.standard_normal(param_gradient.shape)
        derivative = directional_derivative(
            lambda: scale @ np.square(reference.run(x, t)[0] - noise).sum(axis=1),
            reference.weights[param_name],
            direction,
            1e-7,
        )
        assert np.sum(param_gradient * direction) == pytest.approx(
            derivative, rel=1e-4, abs=1e-4
        ), param_name


def test_default_architecture_dimensions_and_depth_limit():
    architecture = Architecture.scaled()
    assert (
        architecture.size,
        architecture.side_multiple,
        architecture.feature_width(256),
    ) == (44_924_582, 32, 65_536)
    with pytest.raises(ValueError, match="too many"):
        Architecture.scaled(depth=7)


def test_initial_weights_are_scaled_by_fan_in():
    weights = awkward.SMALL_NETWORK.split(awkward.SMALL_NETWORK.fresh_weights(0))
    for param_name, fan_in in (
        ("bottleneck.cnn.0.weight", 144),
        ("time_embed.mlp.0.bias", 32),
    ):
        assert 0.9 < np.abs(weights[param_name]).max() * np.sqrt(fan_in) <= 1
