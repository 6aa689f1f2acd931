"""An inverted trigram index, and conversion of regular expressions to Boolean trigram queries.

A text can only match a pattern if it satisfies the pattern's query, so the index can prune texts without
scanning them (Cox, "Regular Expression Matching with a Trigram Index", 2012). Trigrams are lowercased
printable ASCII.
"""

from __future__ import annotations

import re
import re._parser
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

from impasto.llm.corpus import ROW_KEY, select_keyed_text

# Subpatterns that can match more strings than this are not enumerated.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """A Boolean query over `terms`: AND if `needs_all`, otherwise OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def holds(self, text_trigrams: Column) -> Column:
        """Return a Boolean column that evaluates the query against a text's array of trigrams."""
        predicates = (
            (
                array_contains(text_trigrams, term)
                if isinstance(term, str)
                else term.holds(text_trigrams)
            )
            for term in self.terms
        )
        return reduce(and_ if self.needs_all else or_, predicates, lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_char_class(items: list) -> set[str] | Query:
    if any(opcode.name not in ("LITERAL", "RANGE") for opcode, _ in items):
        return MATCH_ALL
    ranges = [
        (value, value) if opcode.name == "LITERAL" else value for opcode, value in items
    ]
    if any(low < 0x20 or high > 0x7E for low, high in ranges):
        return MATCH_ALL
    chars = {
        chr(code_point).lower()
        for low, high in ranges
        for code_point in range(low, high + 1)
    }
    return chars if 2 * len(chars) <= _MAX_EXACT_STRINGS else MATCH_ALL


def _analyse_concatenation(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    required_terms, exact_strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            required_terms, exact_strings = [*required_terms, exact_strings, part], {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required_terms, exact_strings = [*required_terms, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*required_terms, exact_strings]))
        if required_terms
        else exact_strings
    )


def _analyse(pattern: Iterable) -> set[str] | Query:
    """Return the set of strings a parsed pattern matches, or a query they all satisfy if there are too many."""

    def analyse_node(opcode, value) -> set[str] | Query:
        match opcode.name:
            case "LITERAL":
                return _analyse_char_class([(opcode, value)])
            case "IN":
                return _analyse_char_class(value)
            case "AT" | "ASSERT" | "ASSERT_NOT":
                return {""}
            case "SUBPATTERN":
                return _analyse(value[-1])
            case "ATOMIC_GROUP":
                return _analyse(value)
            case "BRANCH":
                return merge_alternatives([_analyse(branch) for branch in value[1]])
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                min_repeats = value[0]
                max_repeats = value[1]
                operand = _analyse(value[2])
                if (min_repeats, max_repeats) == (0, 1):
                    return merge_alternatives([{""}, operand])
                return _analyse_concatenation(
                    [operand] * min(min_repeats, 3)
                    + [MATCH_ALL] * (max_repeats > min(min_repeats, 3))
                )
        return MATCH_ALL

    def merge_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
        if all(isinstance(alternative, set) for alternative in alternatives):
            return set().union(*alternatives)
        return _any_of(map(_as_query, alternatives))

    return _analyse_concatenation(
        analyse_node(opcode, value) for opcode, value in pattern
    )


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match, or `MATCH_ALL` if no trigram is required.

    The pattern must have the same semantics in Python and Java, and must not match an empty string.
    """
    parsed = re._parser.parse(pattern, re.ASCII)
    if not parsed.getwidth()[0]:
        raise ValueError(f"{pattern!r} can match an empty string")
    return _as_query(_analyse(parsed))


def _hex_escape(letter: str) -> str:
    return rf"\x{ord(letter):02x}"


def _trie_pattern(words: list[str]) -> str:
    """Build a trie-structured regex from sorted, equal-length words, so shared prefixes are matched only once."""
    if not words[0]:
        return ""
    suffixes_by_char = {
        char: [word[1:] for word in group]
        for char, group in groupby(words, lambda word: word[0])
    }
    return f"(?:{'|'.join(_hex_escape(char) + _trie_pattern(suffixes) for char, suffixes in suffixes_by_char.items())})"


def trigram_postings(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index, with one (`trigram`, `row_key`) row per distinct trigram in each text.

    The full index supports any pattern and is worth persisting. For a one-off scan, pass the `vocabulary` of
    its queries to build a much smaller index.
    """
    if vocabulary is None:
        pattern = "(?=([ -~]{3}))"
    else:
        char_classes = (
            "".join(map(_hex_escape, sorted(set(chars)))) for chars in zip(*vocabulary)
        )
        pattern = f"(?i)(?={''.join(f'[{chars}]' for chars in char_classes)})(?=({_trie_pattern(sorted(vocabulary))}))"
    trigrams = array_distinct(regexp_extract_all("text", lit(pattern), 1))
    return select_keyed_text(docs).select(
        explode(array_distinct(transform(trigrams, lower))).alias("trigram"), ROW_KEY
    )


def find_matching_rows(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `row_key` that matches any of `queries`, with the matching query names in `satisfies`.

    The posting lists for all queries are intersected in a single aggregation, where group size is bounded by
    the queries' vocabulary.
    """
    vocabulary = sorted(set().union(*(query.trigrams() for query in queries.values())))
    matched_names = (
        when(query.holds(col("present")), name) for name, query in queries.items()
    )
    return (
        postings.filter(col("trigram").isin(vocabulary))
        .groupBy(ROW_KEY)
        .agg(collect_set("trigram").alias("present"))
        .select(ROW_KEY, array_compact(array(*matched_names)).alias("satisfies"))
        .filter(size("satisfies") > 0)
    )
