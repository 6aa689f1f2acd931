import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from impasto.llm import reports
from impasto.llm.cgk import ItemIndex, best_alignment
from impasto.llm.decontamination import (
    MAX_EDIT_RATIO,
    TARGET_RECALL,
    drop_contaminated,
    find_contamination,
    word_sequences,
)
from tests.llm.support import (
    create_docs_df,
    assert_filtered,
    edit_distance,
    edge_case_rows,
    generate_text,
    deterministic_settings,
    collect_multiset,
)
from tests.support.results import index_by_key, explain_plan, rows, table

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [generate_text(12 + 3 * i, 1000 + i) for i in range(25)]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[pos : pos + (edit_type > 0)] = ["changed"] * (edit_type < 2)
    return " ".join(words)


def test_report_flags_only_contaminated_documents(spark, generated_dir):
    report = index_by_key(
        rows(reports.contaminated_documents(spark, generated_dir)), "doc_id"
    )
    items = {
        item["item_id"]: tokenize_words(item["text"])
        for item in table(generated_dir, "benchmark")
    }
    assert 0 < sum(row["contaminated"] for row in report.values()) < 0.1 * len(report)
    for doc in table(generated_dir, "documents"):
        words, row = tokenize_words(doc["text"]), report.pop(doc["doc_id"])
        matches = [
            tuple(map(int, span.split(":"))) for span in row["spans"].split(",") if span
        ]
        text = f" {' '.join(words)} "
        assert {
            item_id
            for item_id, item_words in items.items()
            if f" {' '.join(item_words)} " in text
        } <= {match[0] for match in matches}
        for item_id, start, end in matches:
            assert edit_distance(items[item_id], words[start:end]) <= 0.2 * len(
                items[item_id]
            )
        assert (row["contaminated"], row["n_matches"]) == (bool(matches), len(matches))
    assert not report


def test_recall_against_brute_force_at_max_edit_distance():
    index = ItemIndex(
        word_sequences([item.encode() for item in BENCHMARK_ITEMS]),
        MAX_EDIT_RATIO,
        TARGET_RECALL,
        0,
    )
    rng = random.Random(0)
    max_edits = [len(item.split()) // 5 for item in BENCHMARK_ITEMS]
    source_item_ids = [i % len(BENCHMARK_ITEMS) for i in range(500)]
    texts = [
        f"{generate_text(rng.randrange(15), doc_id)} {apply_random_edits(BENCHMARK_ITEMS[item_id], max_edits[item_id], rng)} {generate_text(9, -doc_id)}"
        for doc_id, item_id in enumerate(source_item_ids)
    ]
    expected = {
        (
            doc_id,
            item_id,
            edit_distance(
                BENCHMARK_ITEMS[item_id].split(), texts[doc_id].split(), free_ends=True
            ),
        )
        for doc_id, item_id in enumerate(source_item_ids)
    }
    batch_matches = index.search(word_sequences([text.encode() for text in texts]))
    actual = {
        (doc_id, item_id, edits) for doc_id, item_id, _, _, edits in batch_matches
    }
    assert (
        actual <= expected
        and len(actual) >= 0.93 * len(expected)
        and index.measured_recall >= TARGET_RECALL
    )
    per_doc_matches = [
        index.search(word_sequences([text.encode()])) for text in texts[:60]
    ]
    assert {doc_id for doc_id, matches in enumerate(per_doc_matches) if matches} == {
        doc_id for doc_id, _, _ in actual if doc_id < 60
    }


def test_finds_all_exact_matches_regardless_of_item_length():
    items = [
        " ".join(f"w{length}x{i}" for i in range(length)).encode()
        for length in (*range(1, 40), 700)
    ]
    index = ItemIndex(word_sequences(items), 0.1, 0.5, 3)
    matches = index.search(
        word_sequences([b"%b and %b" % (item, item) for item in items])
    )
    lengths = [len(item.split()) for item in items]
    assert matches == [
        (i, i, start, start + length, 0)
        for i, length in enumerate(lengths)
        for start in (0, length + 1)
    ]


def test_handles_edge_cases_with_and_without_benchmark_blocks(spark):
    items = [
        *enumerate(BENCHMARK_ITEMS[:6]),
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[6]),
        (7, None),
        (8, " ?! "),
    ]
    contaminated_rows = [
        (1, f"“{BENCHMARK_ITEMS[1].upper().replace(' ', ',\n')}”"),
        (None, BENCHMARK_ITEMS[6]),
    ]
    contaminated_rows += [(2, f"{generate_text(30_000, 1)} {BENCHMARK_ITEMS[5]}")] * 2
    docs_df = create_docs_df(spark, contaminated_rows + edge_case_rows())
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    expected = Counter(
        [
            (1, 1, 0, 15, 0, 1.0),
            (None, None, 0, 30, 0, 1.0),
            *[(2, 5, 30_000, 30_027, 0, 1.0)] * 2,
        ]
    )
    for options in ({}, {"block_bytes": 600}):
        assert (
            collect_multiset(
                find_contamination(docs_df, benchmark_df, **options),
                "doc_id",
                "inline(quotes)",
            )
            == expected
        )
    assert_filtered(drop_contaminated(docs_df, benchmark_df), docs_df, edge_case_rows())
    assert (
        explain_plan(drop_contaminated(docs_df, benchmark_df)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_multi_block_benchmark_materializes_matches_without_text(spark, tmp_path):
    contaminated_rows = [
        (
            doc_id,
            f"{generate_text(20, doc_id)} {BENCHMARK_ITEMS[doc_id]} {BENCHMARK_ITEMS[7 - doc_id]}",
        )
        for doc_id in range(4)
    ]
    clean_rows = [(doc_id, generate_text(5000, doc_id)) for doc_id in range(4, 20)]
    create_docs_df(spark, contaminated_rows + clean_rows).write.parquet(
        str(tmp_path / "docs")
    )
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    benchmark_df = spark.createDataFrame(
        list(enumerate(BENCHMARK_ITEMS[:8])), BENCHMARK_SCHEMA
    )
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=700)
    expected = Counter(
        (doc_id, item_id) for doc_id in range(4) for item_id in (doc_id, 7 - doc_id)
    )
    assert collect_multiset(result_df, "doc_id", "explode(quotes.item_id)") == expected
    intermediate_files = set(result_df.inputFiles()) - set(docs_df.inputFiles())
    assert (
        intermediate_files
        and "text" not in spark.read.parquet(*intermediate_files).columns
    )
    assert_filtered(
        drop_contaminated(docs_df, benchmark_df, block_bytes=700), docs_df, clean_rows
    )
    assert drop_contaminated(
        docs_df.filter("doc_id >= 4"), benchmark_df, block_bytes=700
    ).count() == len(clean_rows)


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        create_docs_df(spark, [(1, "a")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert collect_multiset(result_df, "contaminated") == {(False,): 1}
    assert (
        find_contamination(
            create_docs_df(spark, []),
            spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


@deterministic_settings
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=9),
    st.lists(st.integers(0, 3), max_size=15),
)
def test_alignment_matches_brute_force(item, region):
    edits, start, end = best_alignment(np.array(item), np.array(region))
    assert (
        edits
        == edit_distance(item, region, free_ends=True)
        == edit_distance(item, region[start:end])
    )
