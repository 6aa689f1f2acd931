"""Small test corpora for the text operators. All texts, names and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import HealthCheck, settings
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from impasto.runtime.tasks import map_partitions

Row = tuple[int | None, str | None]

# Property tests use the same examples on every run, regardless of machine speed.
deterministic_settings = settings(
    deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)

# Column names the operators create themselves, used to test for name collisions.
CONFLICTING_COLUMNS = """score predicted spans redacted notices n_words quotes contaminated token_ids n_tokens decoded row_key bits
    key keep_id kept digest leader rows intervals first fingerprint count node part branch""".split()


def generate_text(num_words: int, seed: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("ka lo mi ne su tü ra we py do".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and very long texts, duplicate rows and IDs, and multibyte characters."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, generate_text(50, -1)),
        (None, generate_text(50, -2)),
        *[(-4, generate_text(60, -3))] * 3,
        (-4, generate_text(60, -4)),
        (-5, "ONE"),
        (-6, "Ünï \U0001f3a8 日本語\u00a0x\u2028y \x00 e\u0301 \x1c\x85"),
        (-(2**63), generate_text(60_000, -5)),
        (2**63 - 1, "z" * 100_000),
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, all `CONFLICTING_COLUMNS` and a column whose name needs quoting."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    base_columns = {"doc_id": ids, "text": texts}
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in [*CONFLICTING_COLUMNS, "a.b c"]
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns)).repartition(
        num_partitions
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.selectExpr(*columns or "*").collect()))


def assert_filtered(
    filtered_df: DataFrame, docs_df: DataFrame, expected: Iterable[Row]
) -> None:
    """Assert that `filtered_df` has exactly the `expected` rows of `docs_df`, with all other columns unchanged."""
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df) == Counter(
        (*row, *docs_df.columns[2:]) for row in expected
    )


def fail_first_attempt(docs_df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task at the end of its first attempt to force a retry."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return map_partitions(docs_df, inject_failure, docs_df.schema)


def edit_distance(source, target, free_ends: bool = False) -> int:
    """Return the Levenshtein distance; with `free_ends`, the minimum over all contiguous slices of `target`."""
    row = [0] * (len(target) + 1) if free_ends else list(range(len(target) + 1))
    for source_token in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_token != target_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if free_ends else row[-1]
