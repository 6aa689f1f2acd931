"""Typo-tolerant detection of short licence notices.

A phrase that allows `k` edits is split into `k + 1` seeds, so at least one seed must match exactly. A single
Aho-Corasick pass finds all seed hits, and fuzzy matching with a bounded edit distance verifies each candidate.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from impasto.llm.corpus import derive_text_columns
from impasto.llm.words import ALPHANUMERIC, Words, lengths_to_offsets

_NORMALIZATION_TABLE = bytes(
    value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
).lower()

_NOTICES_SCHEMA = """n_words long, notices array<struct<
    label string, phrase string, start long, end long, first_word long, edits int, similarity double>>"""


def _normalize(text: bytes) -> str:
    """Lowercase ASCII letters and join the words of the text with single spaces."""
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies the licence `label`, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if self.phrase != _normalize(self.phrase.encode()):
            raise ValueError(
                f"Write {self.phrase!r} as lower-case words with single spaces between them"
            )
        if not 0 <= 3 * self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")


# Standard wording of common licences. Abbreviations differ by only a letter or two, so they must match exactly.
COMMON_NOTICES = (
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache-2", "apache license version 2", 2),
    Notice("bsd", "under the bsd license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("isc", "under the isc license", 2),
    Notice("mpl", "under the mpl license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("gpl", "under the gpl license", 2),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 4),
    Notice("public-domain", "into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: int


class _Scanner:
    """Matches a set of notices using a seed automaton and precompiled fuzzy patterns."""

    def __init__(self, notices: tuple[Notice, ...]) -> None:
        self.notices = notices
        self.seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = notice.phrase[start:end]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, []), (notice_idx, end)]
                )
        self.seeds.make_automaton()
        self.patterns = [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]
        self.reach = max(len(notice.phrase) + notice.max_edits for notice in notices)

    def _verify(self, text: str, notice_idx: int, expected_start: int) -> _Match | None:
        """Return the word-aligned match near `expected_start` with the fewest edits, or None if there is none."""
        notice = self.notices[notice_idx]
        shifts = sorted(range(-notice.max_edits, notice.max_edits + 1), key=abs)

        def find_spaces_near(position: int) -> list[int]:
            return [
                idx
                for shift in shifts
                if 0 <= (idx := position + shift) < len(text) and text[idx] == " "
            ]

        ends = find_spaces_near(expected_start + len(notice.phrase))
        spans = [
            (space + 1, end)
            for space in find_spaces_near(expected_start - 1)
            for end in ends
        ]
        for edits, pattern in enumerate(self.patterns[notice_idx]):
            for start, end in spans:
                # A different version number means a different licence, not a typo.
                versions = filter(str.isdigit, notice.phrase.split())
                if pattern.fullmatch(text[start:end]) and all(
                    version in text[start:end] for version in versions
                ):
                    return _Match(start, end, edits, notice_idx)
        return None

    def _unrivalled(self, matches: list[_Match]) -> Iterator[_Match]:
        """Yield exact matches, and fuzzy matches that no better match overlaps. `matches` must be sorted."""
        for match in matches:
            nearby = matches[
                bisect_left(matches, (match.start - self.reach,)) : bisect_left(
                    matches, (match.end,)
                )
            ]
            overlapping = (other for other in nearby if other.end > match.start)
            if not match.edits or match == min(
                overlapping, key=lambda other: (other.edits, other.notice)
            ):
                yield match

    def scan(self, raw: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a text and the notices found in it."""
        text = f" {_normalize(raw)} "
        n_words = 0 if text == "  " else text.count(" ") - 1
        candidates = {
            (notice_idx, last + 1 - end)
            for last, hits in self.seeds.iter(text)
            for notice_idx, end in hits
        }
        matches = sorted(
            {
                match
                for candidate in candidates
                if (match := self._verify(text, *candidate))
            }
        )
        if not matches:
            return n_words, []
        words = Words.split([raw], ALPHANUMERIC)
        char_offsets = lengths_to_offsets(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
        starts, ends = (
            char_offsets[bounds - words.origins[0]].tolist()
            for bounds in (words.starts, words.ends)
        )
        results, first_word, cursor = [], 0, 1
        for start, end, edits, notice_idx in self._unrivalled(matches):
            first_word = first_word + text.count(" ", cursor, start)
            cursor = start
            notice = self.notices[notice_idx]
            last_word = first_word + text.count(" ", start, end)
            similarity = 1 - edits / len(notice.phrase)
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    starts[first_word],
                    ends[last_word],
                    first_word,
                    edits,
                    similarity,
                )
            )
        return n_words, results


@lru_cache(maxsize=4)
def _scanner(notices: tuple[Notice, ...]) -> _Scanner:
    return _Scanner(notices)


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = COMMON_NOTICES
) -> DataFrame:
    """Add `n_words` and `notices`, the word sequences within `max_edits` of a notice's phrase, in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case.
    Each entry has the `label` and `phrase`, `start` and `end` code point offsets in the original text, the
    `first_word` index, the number of `edits`, and a `similarity` of at most 1. All exact matches are returned.
    Among overlapping fuzzy matches, the one with the fewest edits is kept, with ties broken by notice order.

    Each row is scanned independently and in full, so ids may be null or duplicated. Null and empty texts
    produce an empty list. Existing `n_words` and `notices` columns are overwritten.
    """
    unique_notices = tuple(dict.fromkeys(notices))
    if not unique_notices:
        raise ValueError("Name at least one notice to look for")
    return docs.withColumns(
        derive_text_columns(
            docs,
            lambda texts: zip(*map(_scanner(unique_notices).scan, texts)),
            _NOTICES_SCHEMA,
        )
    )
