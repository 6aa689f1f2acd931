"""Secret detection using a trigram index, implemented entirely in Spark SQL.

Each rule's regex is converted to a Boolean trigram query. The query is evaluated against the index's posting
lists, and the regex runs only on the candidate documents. Rules with no required trigram scan every document.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from impasto.llm.joins import join_by_row_key
from impasto.llm.spans import (
    TEXT_SQL,
    split_on_matches,
    literal,
    locate_matches,
    redact_spans,
)
from impasto.llm.trigrams import (
    MATCH_ALL,
    find_matching_rows,
    trigram_postings,
    trigram_query,
)
from impasto.runtime.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of `pattern`.

    Matches whose capture `group` is shorter than `min_length` are discarded. If `group` is set, the pattern
    must not use lookarounds outside the match, because the group is extracted from the matched text alone.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def long_enough(self, match_sql: str) -> str:
        secret_sql = (
            f"regexp_extract({match_sql}, {literal(self.pattern)}, {self.group})"
            if self.group
            else match_sql
        )
        return f"length({secret_sql}) >= {self.min_length}"


# Assignments to secret-like variable names, cloud access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of widely used keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIzaSy[A-Za-z0-9_-]{33}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]*",
    ),
    Rule("url_password", r"(?<=[a-z])://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add the `spans` of detected secrets and a `redacted` text with placeholders such as `[HEX]`.

    Each span has its rule's `kind` and `start` and `end` offsets in code points. Spans are sorted by start,
    then by rule, and spans from different rules may overlap. Pass the precomputed `trigram_postings` of
    `docs` as `postings` to skip the indexing pass.

    Null and empty texts produce no spans and an empty `redacted`. IDs may be null or non-unique, and duplicate
    rows are preserved. Existing `spans` or `redacted` columns are overwritten.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    candidate_kinds_col = f"satisfied_{uuid.uuid4().hex}"
    if queries:
        if postings is None:
            postings = trigram_postings(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        candidates = materialize(
            find_matching_rows(postings, queries)
        ).withColumnRenamed("satisfies", candidate_kinds_col)
        docs = join_by_row_key(docs, candidates, candidates.count())

    def build_match_sql(rule: Rule) -> str:
        is_candidate_sql = (
            f"array_contains({candidate_kinds_col}, {literal(rule.kind)})"
            if rule.kind in queries
            else "true"
        )
        return split_on_matches(TEXT_SQL, rule.pattern, is_candidate_sql)

    length_checks_sql = " ".join(
        f"WHEN {index} THEN {rule.long_enough('span.value')}"
        for index, rule in enumerate(rules)
    )
    kind_sql = f"array({', '.join(literal(rule.kind) for rule in rules)})[span.rule]"
    for step_sql in (
        f"array({', '.join(map(build_match_sql, rules))})",
        locate_matches("spans"),
        f"filter(spans, span -> CASE span.source {length_checks_sql} END)",
        "sort_array(transform(spans, span -> named_struct('start', span.start, 'rule', span.source, 'end', span.end)))",
        f"transform(spans, span -> named_struct('kind', {kind_sql}, 'start', span.start, 'end', span.end))",
    ):
        docs = docs.withColumn("spans", expr(step_sql))
    return docs.drop(candidate_kinds_col).withColumn(
        "redacted", expr(redact_spans(TEXT_SQL, "spans"))
    )
