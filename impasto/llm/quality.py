"""Quality classifier that scores document-level text features with an additive model of lookup tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from impasto.llm.additive_model import AdditiveModel, fit_additive
from impasto.llm.corpus import derive_text_columns
from impasto.llm.words import NOT_NEWLINE, Words, byte_class
from impasto.runtime.partitions import broadcast_if_small
from impasto.runtime.tasks import from_matrix, to_matrix
from impasto.runtime.workspace import checkpoint_with_metrics

# Maximum number of labelled rows used for training.
SAMPLE_ROWS = 50_000

# Minimum score to keep a document. Below 0.5 because dropping good text costs more than keeping bad text.
THRESHOLD = 0.3

_BYTE_CLASSES = {
    kind: np.frombuffer(byte_class(pattern), bool)
    for kind, pattern in {
        "lower": rb"[a-z]",
        "upper": rb"[A-Z]",
        "digit": rb"[0-9]",
        "stop": rb"[.?]",
        "comma": rb"[,;:]",
        "symbol": rb"[^\w\s.?,;:\x80-\xff]",
        "non_ascii": rb"[\x80-\xff]",
    }.items()
}


def _ngram_repetition_ratios(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text fractions of `size`-grams that repeat any earlier one and the most frequent one."""
    starts = words.gram_starts(size)
    n_texts = len(words.counts)
    keys = (
        words.owners[starts].view(np.uint64) << 44
        | words.gram_hashes(size)[starts] >> 20
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    text_idx = (unique_keys[counts > 1] >> 44).view(np.int64)
    repeats = counts[counts > 1] - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_idx, repeats)
    ngram_counts = np.maximum(words.counts - size + 1, 1)
    return (
        np.bincount(text_idx, repeats, n_texts) / ngram_counts,
        max_repeats / ngram_counts,
    )


def text_features(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute language-agnostic features for each text, keyed by name. All features are 0 for an empty text."""
    histogram = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = np.maximum(histogram.sum(1), 1)
    byte_freqs = histogram / sizes[:, None]
    words = Words.split(texts)
    lines = Words.split(texts, NOT_NEWLINE)
    data = np.frombuffer(words.data, np.uint8)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    repeats_previous = np.zeros(len(words.starts), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    repeated_word_ratio, top_word_ratio = _ngram_repetition_ratios(words, 1)
    return {
        **{
            f"{kind}_bytes": histogram[:, mask].sum(1) / sizes
            for kind, mask in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(1),
        "log_words": np.log1p(words.counts),
        "log_line_words": np.log1p(words.counts / np.maximum(lines.counts, 1)),
        "word_length": average_over_words(words.lengths),
        "short_words": average_over_words((words.lengths == 2) | (words.lengths == 3)),
        "long_words": average_over_words(words.lengths > 15),
        "capitalized_words": average_over_words(
            _BYTE_CLASSES["upper"][data[words.starts]]
        ),
        "symbol_words": average_over_words(
            _BYTE_CLASSES["symbol"][data[words.ends - 1]]
        ),
        "stutters": average_over_words(repeats_previous),
        "repeated_words": repeated_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_trigrams": _ngram_repetition_ratios(words, 3)[0],
        "repeated_lines": _ngram_repetition_ratios(lines, 1)[0],
    }


def _feature_matrix(texts: list[bytes]) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> AdditiveModel:
    """Train a model to predict `labels.quality` (0 or 1) from the texts of `docs`, joined on `doc_id`.

    At most `sample_rows` rows are sampled by a hash of the id and collected to the driver as features,
    without their text. Null labels, labels with a null id and conflicting labels are dropped, and duplicate
    labels count once. If there are no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels, metrics = checkpoint_with_metrics(valid_labels, rows="count(*)")
    # Prefilter by hash so only slightly more than `sample_rows` labels reach the sort and limit at any scale.
    prefilter = xxhash64("doc_id") / 2.0**64 + 0.5 <= (1.1 * sample_rows + 100) / max(
        1, metrics["rows"]
    )
    sampled_labels = (
        valid_labels.filter(prefilter).orderBy(xxhash64("doc_id")).limit(sample_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, sample_rows), "doc_id"
    )
    feature_cols = derive_text_columns(
        labelled_docs,
        lambda texts: [from_matrix(_feature_matrix(texts))],
        "features array<double>",
    )
    examples = labelled_docs.withColumns(feature_cols).select("features", "label")
    # Reapply the limit in case of duplicate document ids, and sort so that training is independent of row order.
    sample = (
        examples.orderBy(xxhash64("features"), "label").limit(sample_rows).toArrow()
    )
    features = to_matrix(sample["features"]) if sample.num_rows else np.empty((0, 0))
    return fit_additive(features, sample["label"].to_numpy())


def _score(docs: DataFrame, model: AdditiveModel) -> Column:
    return derive_text_columns(
        docs, lambda texts: [model.predict(_feature_matrix(texts))], "score double"
    )["score"]


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the text is high quality, and `predicted`, 1 if `score >= threshold`.

    Each score depends only on the row's full text, so ids may be null or duplicated. Null text is scored
    as empty text. Existing `score` and `predicted` columns are overwritten.
    """
    score = _score(docs, model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` classifies as high quality, with all columns unchanged."""
    return docs.filter(_score(docs, model) >= threshold)
