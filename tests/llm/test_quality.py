import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from impasto.llm import quality, reports
from impasto.llm.additive_model import fit_additive
from tests.llm.support import (
    create_docs_df,
    assert_filtered,
    edge_case_rows,
    generate_text,
    collect_multiset,
)
from tests.support.results import index_by_key, explain_plan, rows, table

LABELS_SCHEMA = "doc_id long, quality int"
HIGH_QUALITY_DOCS = [(i, generate_text(40 + i, i)) for i in range(60)]
# Deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(40 + i, i).replace(" ", "$$$ ")) for i in range(30)
]


def test_classifies_held_out_documents_with_high_recall(spark, generated_dir):
    result_df = reports.quality_scores(spark, generated_dir)
    assert explain_plan(result_df).count(") ArrowEvalPython") == 1
    scores = index_by_key(
        rows(result_df, "doc_id bigint, held_out boolean, score double, predicted int"),
        "doc_id",
    )
    assert scores.keys() == {row["doc_id"] for row in table(generated_dir, "documents")}
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out_labels = [
        label
        for label in table(generated_dir, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    for true_label in (0, 1):
        is_correct = [
            scores[row["doc_id"]]["predicted"] == true_label
            for row in held_out_labels
            if row["quality"] == true_label
        ]
        assert np.mean(is_correct) > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, generated_dir, tmp_path):
    labels = table(generated_dir, "labels")
    modified_labels = [
        (
            row | {"quality": 0}
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            else row
        )
        for row in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(modified_labels[::-1]), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(table(generated_dir, "documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    expected, actual = (
        reports.fit_quality_model(spark, folder).tables
        for folder in (generated_dir, tmp_path)
    )
    assert expected.keys() == actual.keys() and all(
        np.array_equal(expected[term], actual[term]) for term in expected
    )


def test_handles_edge_case_rows_and_labels(spark):
    labels = [
        *((doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS),
        *((doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS),
    ]
    labels += [(None, 1), (0, 1), (1, None), (2, 0), (3, 7), (-1, 0), (-4, 1), (999, 1)]
    docs_df = create_docs_df(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + edge_case_rows()
    )
    model = quality.fit_quality(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_rows = list(
        collect_multiset(
            quality.score_quality(docs_df, model),
            "doc_id",
            "text",
            "score",
            "predicted",
        ).elements()
    )
    score_by_text = {text: score for _, text, score, _ in scored_rows}
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score == score_by_text[text] <= 1 for _, text, score, _ in scored_rows
    )
    assert score_by_text[None] == score_by_text[""]
    assert (
        min(score_by_text[text] for _, text in HIGH_QUALITY_DOCS)
        > 0.3
        > max(score_by_text[text] for _, text in LOW_QUALITY_DOCS)
    )
    assert_filtered(
        quality.drop_low_quality(docs_df, model),
        docs_df,
        [row[:2] for row in scored_rows if row[3]],
    )


def test_handles_empty_labels_and_documents(spark):
    model = quality.fit_quality(
        create_docs_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_multiset(
        quality.score_quality(create_docs_df(spark, HIGH_QUALITY_DOCS[:2]), model),
        "score",
        "predicted",
    ) == {(0.5, 1): 2}
    assert quality.score_quality(create_docs_df(spark, []), model).collect() == []


def test_training_sample_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_additive", lambda features, labels: len(labels))
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS], LABELS_SCHEMA
    )
    assert (
        quality.fit_quality(
            create_docs_df(spark, HIGH_QUALITY_DOCS * 2), labels_df, sample_rows=7
        )
        == 7
    )


def test_features_cover_full_text_and_are_batch_independent():
    texts = [b"aa aa B!\naa aa B!", b"", generate_text(9000, 1).encode() + b" #", b"#"]
    batch_features = quality.text_features(texts)
    assert [
        batch_features[name][0]
        for name in ("stutters", "repeated_words", "repeated_lines")
    ] == [2 / 6, 4 / 6, 1 / 2]
    assert batch_features["symbol_words"][2] == 1 / 9001 and not any(
        values[1] for values in batch_features.values()
    )
    for i, text in enumerate(texts):
        assert all(
            values[0] == batch_features[name][i]
            for name, values in quality.text_features([text]).items()
        )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)
    main_effects_model, pairwise_model = (
        fit_additive(features[:3000], labels[:3000], pairs=num_pairs)
        for num_pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert (
        accuracies[0] < 0.6 and accuracies[1] > 0.95 and (1, 3) in pairwise_model.tables
    )
