"""A session's first job must succeed even if the library is not installed on its Python workers."""

import os
import subprocess
import sys
from pathlib import Path

TRAIN_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])

from impasto.kernels.architecture import Architecture
from impasto.kernels.optimizer import TrainingState
from impasto.operators.training import Training, fit
from impasto.runtime.session import open_session
from impasto.sources.checkpoints import RunFolder

spark = open_session(overrides={"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
tensors = spark.range(40).selectExpr("id", "array_repeat(0.5F, 192) AS pixels")
start = TrainingState.fresh(Architecture.scaled(depth=2, width=8))
assert fit(tensors, "id", start, RunFolder(spark, "run"), Training(side=8, epochs=1)).updates_done == 2
"""


def test_training_runs_as_first_job_in_new_session(tmp_path):
    command = [sys.executable, "-c", TRAIN_SCRIPT, Path(__file__).parents[1]]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr
