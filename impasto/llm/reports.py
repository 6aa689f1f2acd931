"""Predefined reports over a data folder, one per text operator.

Each report applies its operator to a full table and summarizes the output as counts and digests, so that runs
can be compared without storing their texts. The tables are `documents` (`doc_id`, `text`), `labels`
(`doc_id`, `quality`), `benchmark` (`item_id`, `text`) and `conversations` (`conv_id`, `turn`, `role`, `text`).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from impasto.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    licenses,
    pii,
    quality,
    secret_scan,
    simhash,
    substrings,
)
from impasto.llm.additive_model import AdditiveModel
from impasto.llm.pii_examples import generate_synthetic_examples
from impasto.runtime.folders import Folder, Location
from impasto.runtime.partitions import repartition_if_small
from impasto.runtime.tasks import Batches, map_partitions, iter_records

TOKENIZER_FILE = "word_bpe_49k.json"

# Notice phrases whose exact matches are counted in the licence report.
COUNTED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read a Parquet table from the data folder, including any extra columns."""
    return spark.read.parquet((Folder.at(spark, data_dir) / f"{name}.parquet").pattern)


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_quality_model(spark: SparkSession, data_dir: Location) -> AdditiveModel:
    """Train the quality classifier on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def load_word_vocabulary(
    tokenizer_dir: str | os.PathLike | None = None,
) -> bpe.Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def quality_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's quality `score`, `predicted` class and `held_out` flag."""
    scored = quality.score_quality(
        repartition_if_small(read_table(spark, data_dir, "documents")),
        fit_quality_model(spark, data_dir),
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's licence `labels` and `score`, its highest notice similarity or 0 if none match.

    `n_base`, `first_word`, `last_word` and `base_labels` summarize the exact matches of `COUNTED_PHRASES`.
    """
    annotated_docs = licenses.find_notices(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    exact_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*COUNTED_PHRASES),
    )
    return annotated_docs.withColumn("base", exact_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.similarity), 0D) AS score",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep, the largest in the group."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicate_groups(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the smallest id in its cluster.

    Clusters are connected components, with an edge between hashes at a Hamming distance of at most 4.
    """
    return simhash.near_duplicates(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )


def repeated_passages(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's number of words in duplicated 35-word spans, and a digest of the remaining words."""
    cleaned = substrings.remove_repeats(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def _span_summary(
    docs: DataFrame, spans: Column, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of `base_spans`, along with all `spans` serialized as kind:start:end."""

    def serialize_spans(spans_col: Column) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = (
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in kinds
    )
    return (
        docs.select("doc_id", spans.alias("spans"))
        .withColumn("base", base_spans)
        .select(
            "doc_id",
            *counts,
            sha2(serialize_spans("base"), 256).alias("base_sha256"),
            serialize_spans("spans").alias("spans"),
        )
    )


def pii_spans(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's PII spans sorted by kind and start, with counts and a digest of the strict spans."""
    annotated_docs = pii.find_pii(
        read_table(spark, data_dir, "documents"),
        pii.fit_pii(generate_synthetic_examples(spark)),
    )
    kinds = array(*map(lit, pii.KINDS))
    ranked_spans = transform(
        "spans",
        lambda span: struct(array_position(kinds, span.kind), span.alias("span")),
    )
    strict_spans = F.filter("spans", lambda span: span.strict)
    return _span_summary(
        annotated_docs,
        sort_array(ranked_spans).span,
        strict_spans,
        ["email", "ip", "card", "phone"],
    )


def contaminated_documents(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited, and list the spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        repartition_if_small(docs), benchmark
    ).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(quotes)) AS n_matches",
        "coalesce(array_max(quotes.similarity), 0D) AS similarity",
        "array_join(transform(quotes, q -> concat_ws(':', q.item_id, q.first_word, q.end_word)), ',') AS spans",
    )


def token_digests(
    spark: SparkSession,
    data_dir: Location,
    tokenizer_dir: str | os.PathLike | None = None,
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return bpe.encode(
        docs, load_word_vocabulary(tokenizer_dir), packed=True, decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def leaked_secrets(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's credential spans sorted by start, with counts and a digest of generic-rule matches."""
    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    annotated_docs = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_summary(
        annotated_docs,
        col("spans"),
        F.filter("spans", lambda span: span.kind.isin(kinds)),
        kinds,
    )


def conversation_digests(
    turns: DataFrame, part_turns: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format and re-parse each conversation, summarizing its turns, the text in its loss spans, and its length."""
    formatted = chat.format_transcripts(turns, part_turns)
    summary_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType([formatted.schema["conv_id"], *StructType.fromDDL(summary_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            transcript = part["formatted"]
            parsed_turns = [
                f"{role}\n{text}\n" for role, text in chat.parse_turns(transcript)
            ]
            loss_text = "".join(
                chat.unescape(transcript[span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update("".join(parsed_turns).encode())
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed_turns)
            loss_chars += len(loss_text)
            formatted_chars += len(transcript)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Batches) -> Batches:
        digests = (
            compute_digest(conv_id, parts)
            for conv_id, parts in groupby(iter_records(batches), itemgetter("conv_id"))
        )
        return (
            pa.record_batch(list(zip(*rows)), schema=arrow_schema)
            for rows in batched(digests, 1024)
        )

    # Hashing is sequential, so a conversation's parts stream through one task, with only a few in memory at once.
    sorted_parts = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_digests, multi_part_digests = (
        map_partitions(
            df.select("conv_id", "formatted", "loss_spans"), digest_partition, schema
        )
        for df in (formatted.where("n_parts = 1"), sorted_parts)
    )
    return single_part_digests.union(multi_part_digests)
