"""Test helpers for reading tables without Spark and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.types import StructType


def table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def create_vectors_df(spark: SparkSession, points: np.ndarray) -> DataFrame:
    features = pa.array(list(points.astype(np.float32)), pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table({"sample_id": np.arange(len(points)), "features": features})
    )


def rows(df: DataFrame, expected_schema: str | None = None) -> list[dict]:
    """Collect rows as dicts, first checking column names and types against the DDL schema if one is given."""
    if expected_schema is not None:
        assert df.dtypes == [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(expected_schema)
        ]
    return df.toArrow().to_pylist()


def index_by_key(records: Iterable[dict], *key: str) -> dict:
    """Index rows by the key columns, asserting that each key is unique."""
    records = list(records)
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in records
    }
    assert len(by_key) == len(records), f"{key} repeats"
    return by_key


def query_duckdb(data_dir: Path, sql: str) -> list[dict]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        pattern = str(path).replace("[", "[[]")
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection.sql(sql).to_arrow_table().to_pylist()


def _is_close(actual, expected, relative: float, absolute: float) -> bool:
    if isinstance(expected, np.ndarray):
        return np.shape(actual) == expected.shape and np.allclose(
            actual, expected, relative, absolute
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return actual == expected or (
            len(actual) == len(expected)
            and all(
                _is_close(*pair, relative, absolute) for pair in zip(actual, expected)
            )
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=relative, abs_tol=absolute)
    return actual == expected


def assert_rows_equal(
    actual: list[dict],
    expected: list[dict],
    key: Sequence[str],
    relative: float = 1e-9,
    absolute: float = 1e-12,
) -> None:
    """Assert that rows matched on `key` are equal, ignoring order and comparing floats within tolerance."""
    actual, expected = (
        sorted(records, key=lambda row: [repr(row[name]) for name in key])
        for records in (actual, expected)
    )
    actual_keys, expected_keys = (
        Counter(tuple(row[name] for name in key) for row in records)
        for records in (actual, expected)
    )
    assert (
        actual_keys == expected_keys
    ), f"surplus {actual_keys - expected_keys!r:.500}, missing {expected_keys - actual_keys!r:.500}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        for name in expected_row:
            row_key = {column: actual_row[column] for column in key}
            assert _is_close(
                actual_row[name], expected_row[name], relative, absolute
            ), f"{name} of {row_key}: {actual_row[name]!r:.300} != {expected_row[name]!r:.300}"


def assert_matches_sql(
    df: DataFrame,
    expected_schema: str,
    data_dir: Path,
    sql: str,
    key: Sequence[str],
    **tolerance,
) -> None:
    expected = query_duckdb(data_dir, sql)
    assert expected, "the comparison would be empty"
    assert_rows_equal(rows(df, expected_schema), expected, key, **tolerance)


def assert_uncorrelated(
    first: Sequence[float], second: Sequence[float], sigmas: float = 5
) -> None:
    assert abs(np.corrcoef(first, second)[0, 1]) < sigmas / math.sqrt(len(first))


def assert_standard_normal(tensors: Sequence[Sequence[float]]) -> None:
    """Assert standard normal mean, variance and one-sigma coverage, with no correlation within or between tensors."""
    tensors = [np.asarray(tensor, np.float64) for tensor in tensors]
    values = np.concatenate(tensors)
    standard_error = 1 / math.sqrt(len(values))
    assert abs(values.mean()) < 5 * standard_error
    assert abs(values.var() - 1) < 8 * standard_error
    assert abs(np.mean(np.abs(values) < 1) - 0.6827) < 3 * standard_error
    assert_uncorrelated(values[:-1], values[1:])
    pairs = np.concatenate(
        [list(zip(first, second)) for first, second in zip(tensors, tensors[1:])]
    )
    assert_uncorrelated(*pairs.T)
    assert len({tensor.tobytes() for tensor in tensors}) == len(tensors)


def snapshot_files(directory: Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file under a directory, for change detection."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {
        str(path.relative_to(directory)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }


def count_spark_jobs(spark, action) -> int:
    """Return the number of Spark jobs triggered by calling `action`."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def track_rows_read(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Add a pass-through filter that increments `rows_read` each time a row is read."""

    def count_row() -> bool:
        rows_read.add(1)
        return True

    return df.filter(udf(count_row, "boolean").asNondeterministic()())


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
