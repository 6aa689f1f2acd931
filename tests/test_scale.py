"""Scalability tests: column pruning, broadcast limits, avoiding tensor shuffles, and fault tolerance."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from impasto.operators import pictures
from impasto.operators.losses import summarize_epochs
from impasto.plans.pictures import read_image_files
from impasto.runtime import partitions, reduction
from impasto.runtime.session import use_default_conf
from impasto.runtime.tasks import derive
from impasto.runtime.workspace import materialize, temp_folder, get_shared_folder
from impasto.sources.files import decode_images
from impasto.sources.tables import read_table
from impasto.sources.tensor_tables import (
    IngestedTensorTable,
    build_ingest_report,
    build_ingest_rows,
)
from tests.support.results import explain_plan


def scanned_columns(df) -> str:
    return " ".join(re.findall("ReadSchema: (.*)", explain_plan(df)))


def shuffled_columns(df) -> list[list[str]]:
    """Return the input columns of each shuffle exchange in the query plan."""
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput (.*)", explain_plan(df))
    ]


def test_ingest_avoids_shuffle_and_report_prunes_tensor_column(
    spark, generated_dir, tmp_path
):
    images_df = decode_images(read_image_files(spark, generated_dir))
    assert shuffled_columns(build_ingest_rows(images_df)) == []
    table = IngestedTensorTable(spark, tmp_path, side=4)
    table.write(read_image_files(spark, generated_dir))
    assert "pixels" not in scanned_columns(build_ingest_report(table.files()))
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert (
        max(footer.row_group(0).num_rows for footer in footers)
        == 16
        < max(footer.num_rows for footer in footers)
    )


def test_normalize_bounds_chunk_size_for_skewed_image_sizes(spark, monkeypatch):
    monkeypatch.setattr(
        pictures, "derive", lambda df, compute, *args, **kwargs: compute
    )
    compute = pictures.normalize(
        spark.createDataFrame([], "height int, width int, nchannels int, data binary")
    )
    sides = [400] * 20 + [1] * 2000
    batch = pa.record_batch(
        {
            "height": sides,
            "width": sides,
            "data": [bytes(3 * side * side) for side in sides],
        }
    )
    chunk_sizes = [len(values.flatten()) for _, (values,) in compute(batch)]
    assert (
        max(chunk_sizes) <= 1 << 20 and sum(chunk_sizes) == 3 * np.square(sides).sum()
    )


def test_temp_folder_is_deleted_on_context_exit(spark):
    with temp_folder(spark) as folder:
        assert materialize(spark.range(3), folder).count() == 3 and folder.names()
    assert not get_shared_folder(spark).has(folder.name)


def test_broadcast_if_small_respects_row_threshold(spark):
    def explain_join(num_rows: int) -> str:
        return explain_plan(
            spark.range(5).join(
                partitions.broadcast_if_small(spark.range(9), num_rows), "id"
            )
        )

    assert "Broadcast" in explain_join(partitions.BROADCAST_ROW_THRESHOLD)
    assert "Broadcast" not in explain_join(partitions.BROADCAST_ROW_THRESHOLD + 1)


def test_repartition_if_small_only_shuffles_inputs_with_few_partitions(spark):
    assert "Exchange" in explain_plan(
        partitions.repartition_if_small(spark.range(0, 100, 1, 1))
    )
    assert "Exchange" not in explain_plan(
        partitions.repartition_if_small(spark.range(0, 100, 1, 50))
    )


def test_repartition_by_cost_splits_hot_key_and_colocates_rare_key(spark):
    source_df = spark.range(4000).selectExpr(
        "id", "IF(id < 20, 'rare', 'common') AS kind"
    )
    partitioned_df = partitions.repartition_by_cost(
        source_df, "id", "kind", work="1", task_work=200
    ).selectExpr("spark_partition_id()", "kind")
    row_counts = Counter(partitioned_df.collect())
    assert len({partition_id for partition_id, _ in row_counts}) == len(row_counts)
    assert [count for (_, kind), count in row_counts.items() if kind == "rare"] == [20]
    assert max(row_counts.values()) < 250


def test_sum_arrays_handles_multiple_blocks_and_mixed_dtypes(spark):
    def accumulate(batch, counts, total):
        counts += np.bincount(
            batch["id"].to_numpy() * 7 % len(counts), minlength=len(counts)
        )
        total += batch.num_rows

    size = 2 * reduction.VALUES_PER_BLOCK + 5
    for num_tasks in (None, 5):
        counts, total = reduction.sum_arrays(
            spark.range(0, 200_000, 1, 5),
            lambda: (np.zeros(size, np.float32), np.zeros(1, np.int64)),
            accumulate,
            num_tasks,
        )
        assert np.array_equal(
            counts, np.bincount(np.arange(200_000) * 7 % size, minlength=size)
        )
        assert total.tolist() == [200_000]


def test_use_default_conf_keeps_explicit_settings_and_restores_conf(spark):
    with use_default_conf(
        spark, {"spark.sql.shuffle.partitions": "3", "parquet.page.size": "5"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("parquet.page.size"),
        ) == ("8", "5")
    assert spark.conf.get("parquet.page.size", None) is None


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_is_under_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark).uri.startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )
