"""PII detection and redaction in pure Spark SQL.

Generators produce candidate spans, which may overlap. Candidates in a strict format are always accepted. The
others, such as a phone number without a country code, come from loose patterns that also match prices and
order numbers. Boosted trees score them on format and context, and a calibrated threshold per kind filters them.
All operations are row-local, so detection needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline_outer, xxhash64

from impasto.llm.boosting import BoostedTrees, fit_trees
from impasto.llm.spans import (
    TEXT_SQL,
    split_on_matches,
    let,
    literal,
    locate_matches,
    preceding_max_ends,
    redact_spans,
)

# Maximum number of labelled candidates used for training and calibration.
SAMPLE_ROWS = 20_000

# Minimum precision required on the held-out set for each kind.
TARGET_PRECISION = 0.95

_DIGITS_SQL = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_SQL = f"""aggregate(transform(regexp_extract_all(reverse(span.value), '[0-9]', 0),
    (digit, i) -> if(i % 2 = 0, int(digit), int(digit) * 2 % 10 + int(int(digit) > 4))), 0, (a, b) -> a + b) % 10 = 0"""
_VALID_OCTETS_SQL = f"span.value RLIKE {literal(r'^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$')}"

# Cheap checks that must pass for a generator to match. Each is evaluated once per text.
_PREFILTERS = {
    "digit": f"{TEXT_SQL} RLIKE '[0-9]'",
    "at_sign": f"contains({TEXT_SQL}, '@')",
    "spelled": " OR ".join(
        f"contains({TEXT_SQL}, '{marker}')"
        for marker in ("at]", "at)", "AT]", "AT)", " dot ", " DOT ")
    ),
}

_SPELLED_AT = r" ?[\[(](?:at|AT)[\])] ?"
_SPELLED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"


@dataclass(frozen=True)
class CandidateGenerator:
    """Produces candidate spans of `kind` from `pattern`. Those that satisfy `strict` bypass the score threshold."""

    kind: str
    clue: str
    pattern: str
    strict: str = "false"


# Possessive quantifiers and anchored starts keep matching linear and stack depth bounded on very long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _VALID_OCTETS_SQL
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS_SQL}) BETWEEN 13 AND 19 AND {_LUHN_SQL}",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 9 AND 15",
    ),
    CandidateGenerator(
        "email",
        "spelled",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_SPELLED_AT}[\w-]++(?:(?:\.|{_SPELLED_DOT})[\w-]++)++"
        rf"|(?: at | AT )[\w-]++(?:{_SPELLED_DOT}[\w-]++)++)",
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}"
    ),
    CandidateGenerator("card", "digit", r"[0-9]{4}(?:[ .-]?[0-9]{3,6}){2,4}"),
    CandidateGenerator(
        "phone", "digit", r"[(0-9][0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}){2,5}"
    ),
    CandidateGenerator("national_id", "digit", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
    CandidateGenerator(
        "iban", "digit", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "birth_date", "digit", r"[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}"
    ),
)

KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))

# Context keywords that indicate each kind of PII, followed by those that indicate non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|write|contact|courriel|correo",
    "ip": "ip|address|host|client|server",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|security|tax|insurance",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
}
_NON_PII_KEYWORDS = "order|invoice|version|isbn|serial|total|price|ref|ticket|item|part|page|build|updated|tracking"


def _case_by_source_sql(expressions: list[str]) -> str:
    return f"CASE span.source {' '.join(f'WHEN {source} THEN {sql}' for source, sql in enumerate(expressions))} END"


def _preceded_by_sql(keywords: str) -> str:
    return f"span.before RLIKE {literal(rf'(?iU)\b(?:{keywords})\b[^0-9\n]*\z')}"


FEATURES = {
    "source": "span.source",
    "length": "length(span.value)",
    "digits": f"length({_DIGITS_SQL})",
    "letters": "regexp_count(span.value, '[A-Za-z]')",
    "groups": "regexp_count(span.value, '[0-9A-Za-z]+')",
    "first_group": "length(regexp_extract(span.value, '[0-9A-Za-z]+', 0))",
    "last_group": "length(regexp_extract(reverse(span.value), '[0-9A-Za-z]+', 0))",
    "first_character": "ascii(span.value)",
    "dots": "regexp_count(span.value, '[.]')",
    "dashes": "regexp_count(span.value, '-')",
    "spaces": "regexp_count(span.value, ' ')",
    "checksum": _LUHN_SQL,
    "own_cue": _case_by_source_sql(
        [
            _preceded_by_sql(_CONTEXT_KEYWORDS[generator.kind])
            for generator in CANDIDATE_GENERATORS
        ]
    ),
    "other_cue": _preceded_by_sql(_NON_PII_KEYWORDS),
    "joined_before": f"span.before RLIKE {literal(r'(?:[\w+#$€£]|[0-9][ ).,:/-]{1,2})\z')}",
    "joined_after": f"span.after RLIKE {literal(r'^(?:[\w%]|[ .,:/-][0-9])')}",
}


@dataclass(frozen=True)
class PiiModel:
    """PII classifier: `trees` predict a candidate's probability, and `thresholds` hold the minimum per kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _with_candidates(docs: DataFrame, output_col: str) -> DataFrame:
    """Add an array column of all candidate spans, each with its `kind`, `features` and `strict` flag."""
    prefilters_sql = f"named_struct({', '.join(f'{literal(name)}, {condition}' for name, condition in _PREFILTERS.items())})"
    splits_sql = ", ".join(
        split_on_matches(TEXT_SQL, generator.pattern, f"clues.{generator.clue}")
        for generator in CANDIDATE_GENERATORS
    )
    features_sql = ", ".join(
        f"least(int({feature}), 127)" for feature in FEATURES.values()
    )
    candidates_sql = f"""transform({output_col}, span -> named_struct('start', span.start, 'end', span.end,
        'kind', {_case_by_source_sql([literal(generator.kind) for generator in CANDIDATE_GENERATORS])},
        'strict', {_case_by_source_sql([generator.strict for generator in CANDIDATE_GENERATORS])}, 'features', array({features_sql})))"""
    for step in (
        let("clues", prefilters_sql, f"array({splits_sql})"),
        locate_matches(output_col),
        candidates_sql,
    ):
        docs = docs.withColumn(output_col, expr(step))
    return docs


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves `precision`, or 2.0 to reject every candidate."""
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]:
        if (
            len(selected := labels[probabilities >= threshold])
            and selected.mean() >= precision
        ):
            return threshold
    return 2.0


def fit_pii(
    examples: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    precision: float = TARGET_PRECISION,
) -> PiiModel:
    """Train a PII model on rows of `text` and ground-truth `spans`, each with `kind`, `start` and `end`.

    At most `sample_rows` candidates are sampled by hash and collected to the driver as features, without
    their text. Candidates from two thirds of the texts train the trees, and the rest calibrate the
    probabilities and thresholds. A kind with no positive examples is detected only in its strict format.
    """
    label_sql = "exists(spans, truth -> truth.kind = kind AND truth.start = start AND truth.end = end)"
    rows = (
        _with_candidates(examples.select("text", "spans"), "candidates")
        .select(xxhash64("text").alias("draw"), "spans", inline_outer("candidates"))
        .filter("kind IS NOT NULL")
        .orderBy(xxhash64("draw", "start", "features"))
        .limit(sample_rows)
        .selectExpr(
            "features",
            f"{label_sql} IS TRUE AS label",
            "kind",
            "pmod(draw, 3) = 0 AS held_out",
        )
        .collect()
    )
    if all(row.held_out for row in rows):
        return PiiModel(BoostedTrees((0.0,)), dict.fromkeys(KINDS, 2.0))
    features, labels, kinds, held_out = map(np.array, zip(*rows))
    trees = fit_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.predict(features)
    held_out_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    return PiiModel(
        trees,
        {
            kind: _select_threshold(probabilities[mask], labels[mask], precision)
            for kind, mask in held_out_masks.items()
        },
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the PII `spans`, and a `redacted` text that replaces each with a placeholder such as `[EMAIL]`.

    Each span has a `kind`, `start` and `end` code point offsets, a `probability`, and a `strict` format flag.
    Spans are sorted by start. Strict spans are always returned. Other spans are returned if they meet the
    threshold and are not contained in an earlier span.

    Each row is scanned independently and in full, so ids may be null or duplicated. Null and empty texts
    produce no spans and an empty `redacted`. Existing `spans` and `redacted` columns are overwritten.
    """
    probability_sql = model.trees.as_sql(
        [f"span.features[{index}]" for index in range(len(FEATURES))]
    )
    thresholds_sql = ", ".join(
        f"{literal(kind)}, {threshold!r}D"
        for kind, threshold in model.thresholds.items()
    )
    score_sql = f"""transform(spans, span -> named_struct('kind', span.kind, 'start', span.start, 'end', span.end,
        'probability', {probability_sql}, 'strict', span.strict))"""
    filter_sql = f"filter(spans, span -> span.strict OR span.probability >= map({thresholds_sql})[span.kind])"
    sort_outer_first_sql = """sort_array(transform(spans,
        span -> struct(span.start, -span.end, NOT span.strict, -span.probability, span AS span))).span"""
    drop_nested_sql = let(
        "reach",
        preceding_max_ends("ordered"),
        "filter(ordered, (span, i) -> span.strict OR span.end > reach[i])",
    )
    docs = _with_candidates(docs, "spans")
    for step in (
        score_sql,
        filter_sql,
        sort_outer_first_sql,
        let("ordered", "spans", drop_nested_sql),
    ):
        docs = docs.withColumn("spans", expr(step))
    return docs.withColumn("redacted", expr(redact_spans(TEXT_SQL, "spans")))
