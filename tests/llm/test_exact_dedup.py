from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from impasto.llm import exact_dedup, reports
from impasto.runtime.folders import Folder
from impasto.runtime.workspace import get_shared_folder
from tests.llm.support import (
    create_docs_df,
    assert_filtered,
    fail_first_attempt,
    edge_case_rows,
    generate_text,
    collect_multiset,
)
from tests.support.results import assert_matches_sql

ROWS = (
    [
        (doc_id, generate_text(8, doc_id % 400 if doc_id % 3 else 0))
        for doc_id in range(900)
    ]
    + edge_case_rows()
    + [(7, "one")]
)


def groups() -> dict[str, list]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: sorted(doc_ids, key=lambda id_: (id_ is not None, id_ or 0))
        for text, doc_ids in ids_by_text.items()
    }


def expected_dedup_rows() -> Counter:
    return Counter(
        (
            doc_id,
            doc_ids[-1],
            len(doc_ids),
            row_number == len(doc_ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in groups().items()
        for row_number, doc_id in enumerate(doc_ids, 1)
    )


def test_report_matches_reference_sql(spark, generated_dir):
    schema = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    result_df = reports.exact_duplicate_groups(spark, generated_dir)
    assert_matches_sql(
        result_df, schema, generated_dir, reports.EXACT_DUPLICATE_GROUPS_SQL, ["doc_id"]
    )


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 1500])
def test_handles_edge_case_rows_with_and_without_spilling(spark, table_bytes):
    docs_df = fail_first_attempt(create_docs_df(spark, ROWS).select("doc_id", "text"))
    assert (
        collect_multiset(exact_dedup.exact_duplicates(docs_df, table_bytes))
        == expected_dedup_rows()
    )
    assert not list(
        Path(get_shared_folder(spark).uri.removeprefix("file:")).glob("spill-*")
    )


def test_keeps_one_row_per_distinct_text(spark):
    docs_df = create_docs_df(spark, ROWS)
    expected = [(doc_ids[-1], text or None) for text, doc_ids in groups().items()]
    assert_filtered(exact_dedup.drop_exact_duplicates(docs_df), docs_df, expected)


def test_handles_empty_input(spark):
    assert exact_dedup.exact_duplicates(create_docs_df(spark, [])).collect() == []


def test_hash_collisions_do_not_merge_distinct_texts():
    hash_table = exact_dedup.TextHashTable(hash_text=lambda text: 15)
    for doc_id in range(200):
        hash_table.entry(b"%d" % (doc_id % 50)).count(doc_id, 1)
    assert [
        (entry.text, entry.rows, entry.largest_id) for entry in hash_table.entries
    ] == [(b"%d" % i, 4, 150 + i) for i in range(50)]


def test_buckets_are_repartitioned_until_they_fit_in_memory(tmp_path, monkeypatch):
    depths = []
    original_partition = exact_dedup._GraceHashAggregator._partition
    monkeypatch.setattr(
        exact_dedup._GraceHashAggregator,
        "_partition",
        lambda self, rows, depth: depths.append(depth)
        or original_partition(self, rows, depth),
    )
    batch = pa.record_batch(
        {
            "doc_id": range(600),
            "text": [b"%d" % (doc_id % 300) for doc_id in range(600)],
        }
    )
    preaggregated = exact_dedup._as_batches(
        exact_dedup._preaggregate_duplicates(iter([batch]), 1000),
        exact_dedup._RECORD_SCHEMA,
    )
    grouped = exact_dedup._GraceHashAggregator(Folder(f"file:{tmp_path}"), 1000).group(
        preaggregated
    )
    assert {(row[0], *row[3:]) for row in grouped} == {
        (doc_id, 2, 300 + doc_id % 300) for doc_id in range(600)
    }
    assert max(depths) >= 2 and not list(tmp_path.iterdir())


def test_preaggregation_emits_duplicate_text_once_per_task():
    batch = pa.record_batch({"doc_id": range(5000), "text": [b"the same"] * 5000})
    assert [
        row[3]
        for row in exact_dedup._preaggregate_duplicates(iter([batch]), 1 << 20)
        if row[4]
    ] == [5000]
