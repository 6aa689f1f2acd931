"""Model weights and training state stored as Parquet, one row per entry: `entry`, `kind`, `shape` and `vals`.

`kind` is 'model' for weights, 'exp_avg' or 'exp_avg_sq' for the optimizer's moments, and 'progress'
for scalars. Checkpoints written by this module also store those scalars in a double column, `exact`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from impasto.kernels.architecture import Architecture, Shape
from impasto.kernels.denoiser import Denoiser
from impasto.kernels.optimizer import Plateau, TrainingState
from impasto.runtime.folders import Folder, Location
from impasto.sources.versions import VersionStore, commit_version

MOMENT_NAMES = ("exp_avg", "exp_avg_sq")
PROGRESS_FIELDS = ("epochs_done", "updates_done", "lr", "best_loss", "bad_epochs")

STATE_SCHEMA = pa.schema(
    {
        "entry": pa.string(),
        "kind": pa.string(),
        "shape": pa.list_(pa.int32()),
        "vals": pa.list_(pa.float32()),
        "exact": pa.float64(),
    }
)

HISTORY_SCHEMA = pa.schema(
    {
        "epoch": pa.int32(),
        "attempt": pa.int32(),
        "tensors": pa.int64(),
        "workers": pa.int32(),
        "updates": pa.int64(),
        "loss": pa.float64(),
        "lr_used": pa.float64(),
        "lr": pa.float64(),
        "bad_epochs": pa.int32(),
        "weight_norm": pa.float64(),
        "epoch_seconds": pa.float64(),
        "total_seconds": pa.float64(),
        "version": pa.string(),
    }
)

_WEIGHTS = "weights.parquet"
_OPTIMIZER = "optimizer.parquet"
_HISTORY = "history.parquet"
_SETTINGS_FILE = "settings.parquet"


def _filter_by_kind(table: pa.Table, kind: str) -> pa.Table:
    rows = table.filter(pc.field("kind") == kind)
    if len(rows["entry"].unique()) < rows.num_rows:
        raise ValueError(f"The checkpoint repeats entries of kind {kind!r}")
    return rows


def _get_shapes(rows: pa.Table) -> dict[str, Shape]:
    return dict(zip(rows["entry"].to_pylist(), map(tuple, rows["shape"].to_pylist())))


def _to_vector(rows: pa.Table, architecture: Architecture) -> np.ndarray:
    architecture.require(_get_shapes(rows))
    vector = np.empty(architecture.size, np.float32)
    views = architecture.split(vector)
    for entry, cell in zip(rows["entry"].to_pylist(), rows["vals"]):
        values = (
            cell.values.to_numpy(zero_copy_only=False) if cell.is_valid else np.empty(0)
        )
        if values.size != views[entry].size or not np.isfinite(values).all():
            raise ValueError(
                f"The weights are incomplete: {entry} needs {views[entry].size} finite values"
            )
        views[entry][...] = values.reshape(views[entry].shape)
    return vector


def _to_network(table: pa.Table) -> Denoiser:
    rows = _filter_by_kind(table, "model")
    architecture = Architecture.of(_get_shapes(rows))
    return Denoiser(architecture, _to_vector(rows, architecture))


def _to_state(table: pa.Table) -> TrainingState:
    network = _to_network(table)
    moments = [
        _to_vector(_filter_by_kind(table, kind), network.architecture)
        for kind in MOMENT_NAMES
    ]
    progress = {
        row["entry"]: row["vals"][0] if row.get("exact") is None else row["exact"]
        for row in _filter_by_kind(table, "progress").to_pylist()
        if row["vals"]
    }
    if missing := [name for name in PROGRESS_FIELDS if progress.get(name) is None]:
        raise ValueError(f"The checkpoint is incomplete: it lacks {', '.join(missing)}")
    best_loss = progress["best_loss"] if math.isfinite(progress["best_loss"]) else None
    return TrainingState(
        network.architecture,
        network.vector,
        *moments,
        epochs_done=int(progress["epochs_done"]),
        updates_done=int(progress["updates_done"]),
        plateau=Plateau(progress["lr"], best_loss, int(progress["bad_epochs"])),
    )


def load_architecture(model_state: DataFrame) -> Architecture:
    """Infer the architecture from the weight shapes alone. Raises if it is incomplete or too large to broadcast."""
    return Architecture.of(
        _get_shapes(
            model_state.filter("kind = 'model'").select("entry", "shape").toArrow()
        )
    )


def _collect_state_rows(model_state: DataFrame, kinds: list[str]) -> pa.Table:
    """Collect rows of the given kinds to the driver, after checking from the shapes that the network is small enough."""
    load_architecture(model_state)
    return model_state.filter(model_state["kind"].isin(kinds)).toArrow()


def load_network(model_state: DataFrame) -> Denoiser:
    """Load the network, inferring its depth and widths from the weights. Raises if they are incomplete."""
    return _to_network(_collect_state_rows(model_state, ["model"]))


def load_state(model_state: DataFrame) -> TrainingState:
    """Load the network, optimizer moments and training progress. Raises if entries are missing or mismatched."""
    return _to_state(
        _collect_state_rows(model_state, ["model", *MOMENT_NAMES, "progress"])
    )


def _tensors_to_table(kind: str, tensors: Mapping[str, np.ndarray]) -> pa.Table:
    columns = {
        "entry": list(tensors),
        "kind": [kind] * len(tensors),
        "shape": [values.shape for values in tensors.values()],
        "vals": [
            values.astype(np.float32, copy=False).ravel() for values in tensors.values()
        ],
        "exact": [
            float(values) if values.ndim == 0 else None for values in tensors.values()
        ],
    }
    return pa.table(columns, STATE_SCHEMA)


def _optimizer_state_to_table(state: TrainingState) -> pa.Table:
    lr, best_loss, bad_epochs = state.plateau
    scalars = (
        state.epochs_done,
        state.updates_done,
        lr,
        math.inf if best_loss is None else best_loss,
        bad_epochs,
    )
    progress = {
        name: np.array(value, np.float64)
        for name, value in zip(PROGRESS_FIELDS, scalars)
    }
    moments = [
        _tensors_to_table(kind, state.architecture.split(getattr(state, kind)))
        for kind in MOMENT_NAMES
    ]
    return pa.concat_tables([*moments, _tensors_to_table("progress", progress)])


def _read_parquet(version: Folder, name: str) -> pa.Table:
    with version.open_input(name) as file:
        return pq.ParquetFile(file).read()


class RunFolder:
    """The output folder of a training run: per-epoch `checkpoints/` and the final `weights/`.

    A checkpoint holds the weights, optimizer state, run settings and history so far. It is committed
    only after all of them are written, so an interrupted save leaves the previous checkpoint current.

    All checkpoints are retained unless `keep` sets a limit. Only checkpoints saved by this instance are deleted.
    """

    def __init__(
        self, spark: SparkSession, location: Location, keep: int | None = None
    ):
        if keep is not None and keep < 1:
            raise ValueError("A run must keep at least its last checkpoint")
        self.spark = spark
        self.keep = keep
        self._saved = []
        folder = Folder.at(spark, location)
        self.checkpoints = VersionStore(spark, folder / "checkpoints")
        self.weights = VersionStore(spark, folder / "weights")

    def write_version(self, version: Folder, tables: Mapping[str, pa.Table]) -> None:
        version.create()
        for name, table in tables.items():
            with version.open_output(name) as file:
                pq.write_table(table, file, compression="none", use_dictionary=False)
        commit_version(version)

    def save(
        self,
        state: TrainingState,
        history: Sequence[dict] = (),
        settings: Mapping | None = None,
    ) -> list[dict]:
        """Write a new checkpoint and return the history as saved."""
        version = self.checkpoints.upcoming()
        history = [{"version": version.name, **epoch} for epoch in history]
        tables = {
            _WEIGHTS: _tensors_to_table("model", state.network.weights),
            _OPTIMIZER: _optimizer_state_to_table(state),
            _HISTORY: pa.Table.from_pylist(history, HISTORY_SCHEMA),
            _SETTINGS_FILE: pa.table({"settings": [json.dumps(settings)]}),
        }
        self.write_version(version, tables)
        self._saved.append(version)
        if self.keep and len(self._saved) > self.keep:
            self._saved.pop(0).remove()
        return history

    def save_weights(self, network: Denoiser) -> None:
        self.write_version(
            self.weights.upcoming(),
            {_WEIGHTS: _tensors_to_table("model", network.weights)},
        )

    def restore(self) -> tuple[TrainingState, list[dict]] | None:
        """Return the state and history of the latest committed checkpoint, or None if there is none."""
        version = self.checkpoints.latest()
        if version is None:
            return None
        state = _to_state(
            pa.concat_tables(
                [_read_parquet(version, _WEIGHTS), _read_parquet(version, _OPTIMIZER)]
            )
        )
        return state, _read_parquet(version, _HISTORY).to_pylist()

    def settings(self) -> dict | None:
        """Return the settings saved with the latest committed checkpoint, if any."""
        version = self.checkpoints.latest()
        if version is None or not version.has(_SETTINGS_FILE):
            return None
        return json.loads(_read_parquet(version, _SETTINGS_FILE)["settings"][0].as_py())

    def network(self, epoch: int | None = None) -> Denoiser:
        """Load the network saved after `epoch`, defaulting to the latest committed checkpoint."""
        version = self.checkpoints.require_latest()
        if epoch is not None:
            versions = {
                row["epoch"]: row["version"]
                for row in _read_parquet(version, _HISTORY).to_pylist()
            }
            version = self.checkpoints.folder / versions[epoch]
        return _to_network(_read_parquet(version, _WEIGHTS))

    def history(self) -> DataFrame:
        """Return one row per completed epoch, across all restarts."""
        return self.spark.read.parquet(
            (self.checkpoints.require_latest() / _HISTORY).pattern
        )
