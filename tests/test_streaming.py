import os
import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from impasto.plans import tensors
from impasto.sources.files import stream_folder
from impasto.sources.keyed import KeyedTable
from impasto.streaming import followers, jobs
from tests.support import plain
from tests.support.results import (
    assert_matches_sql,
    assert_rows_equal,
    rows,
    snapshot_files,
    table,
)

STREAM_SQL_CASES = {
    "label counts": (
        jobs.stream_label_counts,
        "image_files",
        "label string, modified_on date, files bigint, total_bytes bigint",
        jobs.DAILY_LABEL_COUNTS_SQL,
        ["label", "modified_on"],
    ),
    "epoch loss": (
        jobs.stream_epoch_loss,
        "batch_losses",
        "run_id bigint, epoch int, batches bigint, skipped bigint, loss double, last_logged_at timestamp",
        jobs.LIVE_EPOCH_LOSS_SQL,
        ["run_id", "epoch"],
    ),
    "latest frames": (
        jobs.stream_latest_frames,
        "sample_frames",
        "sample_id bigint, step int, side int, saved_at timestamp, finished boolean, pixels binary",
        jobs.LATEST_FRAMES_SQL,
        ["sample_id"],
    ),
}
parametrize_streams = pytest.mark.parametrize(
    ("job", "source", "columns", "sql", "key"),
    STREAM_SQL_CASES.values(),
    ids=STREAM_SQL_CASES,
)


def write_incrementally(data_dir, table_name: str, target_dir, parts: int = 3):
    """Write a table to `target_dir` one part file at a time, yielding after each.

    Rows are written in random order, and each file's modification time is years earlier than the previous one's.
    """
    source_table = pq.read_table(data_dir / f"{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    (target_dir / f"{table_name}.parquet").mkdir(parents=True)
    for part in range(parts):
        path = target_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
        pq.write_table(source_table.take(shuffled_indices[part::parts]), path)
        os.utime(path, (1e9 - part * 1e8,) * 2)
        yield part


@parametrize_streams
def test_stream_matches_batch_result(spark, data_dir, job, source, columns, sql, key):
    assert_matches_sql(job(spark, data_dir), columns, data_dir, sql, key)


@parametrize_streams
def test_stream_handles_out_of_order_data_restarts_and_crash_before_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job, source, columns, sql, key
):
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(self, updates):
        original_upsert(self, updates)
        raise RuntimeError("crashed before the commit")

    for part in write_incrementally(awkward_dir, source, tmp_path / "in"):
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="crashed before the commit"
            ):
                patch.setattr(KeyedTable, "upsert", upsert_and_crash)
                job(spark, tmp_path / "in", tmp_path / "out")
        else:
            job(spark, tmp_path / "in", tmp_path / "out")
    assert_matches_sql(
        job(spark, tmp_path / "in", tmp_path / "out"), columns, awkward_dir, sql, key
    )


def test_stream_compacts_table_within_micro_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job, source, schema, sql, key = STREAM_SQL_CASES["latest frames"]
    monkeypatch.setattr(followers, "KeyedTable", partial(KeyedTable, compact_after=1))
    for _ in write_incrementally(awkward_dir, source, tmp_path / "in"):
        latest_df = job(spark, tmp_path / "in", tmp_path / "out")
    assert any(
        path.name.endswith("whole") for path in (tmp_path / "out" / "table").iterdir()
    )
    assert_matches_sql(latest_df, schema, awkward_dir, sql, key)


def test_stream_ingest_images(spark, data_dir, tmp_path):
    batch_df = tensors.ingest_image_folder(spark, data_dir)
    streamed_df = jobs.stream_ingest_images(spark, data_dir, tmp_path)
    assert (
        max(
            pq.read_metadata(path).row_group(0).num_rows
            for path in (tmp_path / "table").rglob("*.parquet")
        )
        <= 16
    )
    assert streamed_df.dtypes == batch_df.dtypes
    assert_rows_equal(rows(streamed_df), rows(batch_df), ["file_name"])


def test_images_are_ingested_exactly_once_across_restarts_regardless_of_file_age(
    spark, awkward_dir, tmp_path
):
    # Spark's file stream source cannot open files whose names contain a colon.
    files = [
        file
        for file in table(awkward_dir, "image_files")
        if ":" not in file["file_name"]
    ]
    input_dir = tmp_path / "inbox"
    (input_dir / "subfolder").mkdir(parents=True)
    (input_dir / "subfolder" / "Not_Listed_1.png").write_bytes(files[0]["content"])
    for part in range(3):
        for file in files[part::3]:
            (input_dir / file["file_name"]).write_bytes(file["content"])
        for path in input_dir.iterdir():
            os.utime(path, (1e9 - part * 1e8,) * 2)
        ingested_df = followers.build_image_ingest_pipeline(
            stream_folder(spark, input_dir), tmp_path / "out", side=4
        ).catch_up()
    expected = [
        {
            "file_name": file["file_name"],
            "bytes": 4 * 4 * 3 * 4 if plain.image_shape(file["content"]) else None,
        }
        for file in filter(plain.is_listed, files)
    ]
    assert_rows_equal(
        rows(ingested_df.selectExpr("file_name", "length(pixels) AS bytes")),
        expected,
        ["file_name"],
    )


def test_restarted_ingest_processes_only_new_rows_without_rewriting_files(
    spark, awkward_dir, tmp_path
):
    snapshot = {}
    for _ in write_incrementally(awkward_dir, "image_files", tmp_path / "in", parts=2):
        streamed_df = jobs.stream_ingest_images(
            spark, tmp_path / "in", tmp_path / "out"
        )
        previous_snapshot = snapshot
        snapshot = snapshot_files(tmp_path / "out" / "table")
        assert previous_snapshot.items() < snapshot.items()
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "progress",
        "table",
    ]
    assert_rows_equal(
        rows(streamed_df),
        rows(tensors.ingest_image_folder(spark, awkward_dir)),
        ["file_name"],
    )
