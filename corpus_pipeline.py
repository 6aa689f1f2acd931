"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels`
and `benchmark` tables. All stages except the last filter the rows of `docs` and pass every column through
unchanged, regardless of its name. Every stage treats null text as an empty string, accepts null and duplicate
IDs, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impasto.llm import bpe, decontamination, exact_dedup, quality, simhash
from impasto.llm.reports import fit_quality_model, read_table, load_word_vocabulary
from impasto.runtime.partitions import repartition_if_small
from impasto.runtime.workspace import materialize, temp_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Duplicate rows are treated alike. Keep all rows if no labels exist."""
    return quality.drop_low_quality(
        repartition_if_small(docs), fit_quality_model(spark, sf_dir)
    )


def drop_exact_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per SimHash cluster (4-word shingles, Hamming distance up to 4)."""
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Duplicate rows are kept or dropped together."""
    return decontamination.drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning `doc_id`, `n_tokens`, `token_ids` and the SHA-256 of the decoded text."""
    encoded_df = bpe.encode(
        repartition_if_small(docs), load_word_vocabulary(), decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicate_docs),
    ("simhash_near_dedup", drop_near_duplicate_docs),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory for the next to read.

    Intermediate outputs are deleted on return. The final output is retained until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temp_folder(spark) as temp_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))
