"""Spark SQL expressions for locating and redacting regex matches, without Python UDFs or shuffles.

Spark can extract a pattern's matches but not their offsets. Offsets are derived from the lengths of the
matches and the gaps between them, which avoids rescanning the text for each match.

All functions take and return SQL expression strings.
"""

from __future__ import annotations

TEXT_SQL = "coalesce(string(text), '')"

# Number of context characters to keep on each side of a match.
CONTEXT_CHARS = 32


def literal(value: str) -> str:
    """Quote `value` as a raw SQL string, in which backslashes are not escape characters."""
    return " || chr(39) || ".join(f"r'{part}'" for part in value.split("'")).join("()")


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body` so that it is evaluated only once.

    Inside a lambda, Spark would otherwise re-evaluate it for every reference and every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def exclusive_scan(values: str, combine: str) -> str:
    """Compute an exclusive prefix scan of an integer array from 0, using `combine`, an expression in `a` and `b`.

    Spark has no built-in scan over arrays. Aggregating in blocks takes O(n * sqrt(n)) steps instead of O(n^2).
    """
    merge_fn = f"(a, b) -> {combine}"
    block_scan = f"""transform(slice(terms, block * width + 1, width),
        (unused, at) -> aggregate(slice(terms, block * width + 1, at), carried, {merge_fn}))"""
    seeded_block_scan = let(
        "carried",
        f"aggregate(slice(terms, 1, block * width), 0, {merge_fn})",
        block_scan,
    )
    full_scan = f"flatten(transform(sequence(0, int(size(terms) / width)), block -> {seeded_block_scan}))"
    return let("terms", values, let("width", "int(sqrt(size(terms))) + 1", full_scan))


def split_on_matches(text: str, pattern: str, condition: str = "true") -> str:
    """Split `text` into a struct of the leftmost non-overlapping matches (`found`) and the `gaps` around them.

    The text is searched only if `condition` is true, and the result is null if nothing is found. The pattern
    must not match an empty string.
    """
    matches = (
        f"if({condition}, regexp_extract_all({text}, {literal(pattern)}, 0), array())"
    )
    split_struct = (
        f"named_struct('found', found, 'gaps', split({text}, {literal(pattern)}))"
    )
    return let("found", matches, f"if(size(found) > 0, {split_struct}, NULL)")


def locate_matches(splits: str) -> str:
    """Convert an array of `split_on_matches` results to a flat array of match spans.

    Each span has its `source` index in the input array, zero-based `start` and `end` offsets in code points,
    the matched `value`, and the context `before` and `after` it. Context is limited to `CONTEXT_CHARS`
    characters and stops at an adjacent match of the same pattern.
    """
    segment_lengths = (
        "transform(cut.found, (value, i) -> length(cut.gaps[i]) + length(value))"
    )
    match_struct = f"""named_struct('source', source, 'start', passed + length(cut.gaps[i]),
        'end', passed + length(cut.gaps[i]) + length(cut.found[i]), 'value', cut.found[i],
        'before', right(cut.gaps[i], {CONTEXT_CHARS}), 'after', left(cut.gaps[i + 1], {CONTEXT_CHARS}))"""
    matches = f"transform({exclusive_scan(segment_lengths, 'a + b')}, (passed, i) -> {match_struct})"
    return f"flatten(transform({splits}, (cut, source) -> if(cut IS NULL, array(), {matches})))"


def preceding_max_ends(spans: str) -> str:
    """For each span, compute the maximum end offset of all preceding spans."""
    return exclusive_scan(f"{spans}.end", "greatest(a, b)")


def redact_spans(text: str, spans: str) -> str:
    """Replace each span in `text` with a `[KIND]` placeholder.

    `spans` must be sorted by start offset. Overlapping spans share one placeholder.
    """

    def slice_text(start: str, end: str) -> str:
        return f"array_join(slice(letters, {start} + 1, {end} - {start}), '')"

    redacted_segment = (
        f"concat({slice_text('reach', 'span.start')}, '[', upper(span.kind), ']')"
    )
    segments = f"zip_with({spans}, {preceding_max_ends(spans)}, (span, reach) -> if(span.start < reach, '', {redacted_segment}))"
    redacted_text = f"concat(array_join({segments}, ''), {slice_text(f'array_max({spans}.end)', 'size(letters)')})"
    chars = f"split({text}, '')"
    return f"if(size({spans}) = 0, {text}, {let('letters', chars, redacted_text)})"
