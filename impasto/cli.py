"""Command-line interface to ingest paintings, train a denoiser, generate images and build an atlas."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from impasto.kernels.architecture import Architecture
from impasto.kernels.optimizer import TrainingState
from impasto.operators import atlas, overviews, sampling
from impasto.operators.pictures import TENSOR_SIDE, audit
from impasto.operators.training import Training
from impasto.plans.artists import preview
from impasto.plans.atlas import sample_and_lay_out
from impasto.plans.end_to_end import Project
from impasto.plans.sweeps import export_sweeps
from impasto.runtime.folders import Folder
from impasto.runtime.session import open_session
from impasto.runtime.workspace import checkpoint
from impasto.sources.checkpoints import RunFolder
from impasto.sources.csv_files import read_csv
from impasto.sources.files import decode_images, read_folder
from impasto.sources.versions import VersionStore, commit_version


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the first records and the inferred schema of CSV metadata."""
    return preview(read_csv(read_folder(spark, options.csv)))


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the files in an image directory by validation status, detected format and encoding."""
    audit_df = decode_images(read_folder(spark, options.pictures), audit)
    return audit_df.groupBy("status", "format", "colour", "bits").count()


def _resolve_settings(spark: SparkSession, options: argparse.Namespace) -> Training:
    """Return the run's saved settings, or the defaults, with command-line overrides applied."""
    settings = (
        Training.saved_in(RunFolder(spark, Folder.at(spark, options.project) / "run"))
        or Training()
    )
    overrides = {
        name: value
        for name, value in vars(options).items()
        if name in vars(settings) and value is not None
    }
    return replace(settings, **overrides)


def _ensure_ingested(
    spark: SparkSession,
    options: argparse.Namespace,
    keep_checkpoints: int | None = None,
) -> Project:
    files = read_folder(spark, options.pictures)
    project = Project(
        files, options.project, _resolve_settings(spark, options), keep_checkpoints
    )
    project.ingest(list(project.clean(options.duplicate)))
    return project


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean an image directory and store its tensors, unless they are already ingested."""
    return _ensure_ingested(spark, options).table.files().groupBy("status").count()


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest an image directory and train the denoiser, resuming from the project's latest checkpoint."""
    project = _ensure_ingested(spark, options, options.keep_checkpoints)
    project.train(
        TrainingState.fresh(
            Architecture.scaled(options.depth, options.width), project.settings.seed
        )
    )
    return project.run.history().select(
        "epoch", "tensors", "workers", "loss", "lr", "epoch_seconds", "total_seconds"
    )


def _load_sampling_inputs(spark: SparkSession, options: argparse.Namespace) -> tuple:
    """Return the project directory, its latest model, its settings and a DataFrame of sampling requests."""
    project_dir = Folder.at(spark, options.project)
    settings = _resolve_settings(spark, options)
    model = RunFolder(spark, project_dir / "run").network()
    model.architecture.require_side(settings.side)
    requests_df = spark.range(options.count).selectExpr(
        "id AS sample_id", f"{settings.side} AS side"
    )
    return project_dir, model, settings, requests_df


def _generate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Generate images and write them to the project's `samples` directory."""
    project_dir, model, settings, requests_df = _load_sampling_inputs(spark, options)
    samples_df = sampling.generate(
        requests_df, model, project_dir / "samples", settings.seed, settings.schedule
    )
    return samples_df.select("file_name")


def _atlas(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Generate images and write their activation atlas to the project's `atlases` directory."""
    project_dir, model, settings, requests_df = _load_sampling_inputs(spark, options)
    version_dir = VersionStore(spark, project_dir / "atlases").upcoming()
    layout_df = sample_and_lay_out(
        requests_df,
        model,
        settings.side,
        options.name,
        settings.seed,
        settings.schedule,
    )
    tiles_df = checkpoint(atlas.composite(layout_df))
    atlas.export_tiles(tiles_df, version_dir)
    files_df = overviews.export_overviews(
        overviews.downsample_atlases(tiles_df), version_dir
    )
    commit_version(version_dir)
    return files_df.selectExpr(
        f"concat('{version_dir.name}/', file_name) AS file_name",
        "width",
        "height",
        "shrink",
    )


def _sweep(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export images at every tenth noise level to visualize the forward diffusion process."""
    files = read_folder(spark, options.pictures)
    side = options.side or TENSOR_SIDE
    return export_sweeps(files, options.output, side, options.seed or 0).selectExpr(
        "count(*) AS files"
    )


_ARGUMENTS = {
    "csv": {"help": "a CSV file with a header, or a folder of them"},
    "pictures": {"help": "a folder of JPEG and PNG files named <Artist_Name>_<number>"},
    "project": {"help": "the folder for tensors, checkpoints, samples and atlases"},
    "output": {"help": "the folder for the PNG files"},
    "--duplicate": {
        "action": "append",
        "default": [],
        "help": "part of the name of an artist who is filed twice",
    },
    "--side": {
        "type": int,
        "help": f"the side of tensors and samples; by default the run's, or {TENSOR_SIDE}",
    },
    "--epochs": {"type": int, "help": "the epochs to reach, earlier ones included"},
    "--workers": {
        "type": int,
        "help": "batches per update; by default one per core of the cluster",
    },
    "--warmup-updates": {
        "type": int,
        "help": "the first updates, over which the rate rises to its full value",
    },
    "--keep-checkpoints": {
        "type": int,
        "help": "how many of this call's checkpoints stay; by default all",
    },
    "--reset-rate": {
        "action": "store_true",
        "default": None,
        "help": "continue at the starting rate",
    },
    "--depth": {"type": int, "default": 5, "help": "the encoders of a new network"},
    "--width": {
        "type": int,
        "default": 64,
        "help": "the channels of a new network's first encoder",
    },
    "--count": {"type": int, "default": 10, "help": "the pictures to sample"},
    "--name": {"default": "activations", "help": "the atlas's name"},
    "--seed": {
        "type": int,
        "help": "the seed of all random draws; by default the run's, or 0",
    },
}

_COMMANDS = {
    "preview": (_preview, "csv"),
    "audit": (_audit, "pictures"),
    "ingest": (_ingest, "pictures project --duplicate --side"),
    "train": (
        _train,
        "pictures project --duplicate --side --epochs --workers --warmup-updates --reset-rate --keep-checkpoints"
        " --depth --width --seed",
    ),
    "generate": (_generate, "project --count --side --seed"),
    "atlas": (_atlas, "project --count --side --name --seed"),
    "sweep": (_sweep, "pictures output --side --seed"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("impasto", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("impasto").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or open_session(), options).show(
        200, truncate=60
    )
