"""Search texts for approximate matches of items using CGK embeddings and bit-sampling LSH.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a string. Each step emits
the current symbol, then advances or stays based on a random bit determined by the step and the symbol. Two walks
misaligned by an edit soon resynchronize, so a small edit distance gives a small Hamming distance. Each hash
table samples a few coordinates of the embedding; using many tables across several walks increases recall.

A walk starts at every word of a text. Longer prefixes of the walk embed longer windows, so one walk covers
items of all sizes. Each item uses the tables whose window size is close to its own.
Walks that reach the same position are identical from then on, so they are merged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from impasto.llm.words import lengths_to_offsets, concat_ranges, mix64

COORDINATES, TABLES_PER_SIZE = 3, 5

# Each item is indexed in its own size class and this many smaller ones. Size classes grow by a factor of √2.
SMALLER_SIZES = 2

# Number of edited copies used to measure recall, and the maximum number of walks before calibration fails.
TRIALS, MAX_WALKS = 2000, 200

_PRESELECT_WORDS = 1 << 18


@dataclass(frozen=True)
class WordSequences:
    """Concatenated word hashes of several texts. Text `k` starts at `offsets[k]` and ends with a 0 sentinel."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> WordSequences:
        return cls(
            np.insert(hashes | np.uint64(1), offsets[1:], 0),
            offsets + np.arange(len(offsets)),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    @cached_property
    def symbols(self) -> np.ndarray:
        return self.words.astype(np.int32)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.words[self.offsets[text] : self.offsets[text + 1] - 1]


class Embedding:
    """CGK walks from ascending `starts`, sampled at the coordinates `steps`. Walks never advance past a 0 sentinel."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        step_multipliers: np.ndarray,
        steps: set[int],
    ) -> None:
        self._merges = []
        self._seen = {}
        positions = starts
        for step in range(max(steps) + 1):
            if step > 1 and step.bit_count() == 1:
                is_distinct = np.diff(positions, prepend=-1) != 0
                self._merges.append(np.cumsum(is_distinct) - 1)
                positions = positions.take(np.flatnonzero(is_distinct))
            current_symbols = symbols.take(positions)
            if step in steps:
                self._seen[step] = len(self._merges), positions, current_symbols
            positions = positions + (current_symbols * step_multipliers[step] < 0)

    def positions(self, step: int) -> np.ndarray:
        return self._seen[step][1]

    def weighted_sum(self, steps: list[int], weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the symbols at ascending `steps` for each walk in `positions(steps[0])`."""
        total, merge_end = 0, self._seen[steps[-1]][0]
        for step, weight in zip(reversed(steps), weights[::-1]):
            merge_start, _, symbols = self._seen[step]
            for merge in reversed(self._merges[merge_start:merge_end]):
                total = total.take(merge)
            total = total + symbols * weight
            merge_end = merge_start
        return total


class _EmbeddingIndex:
    """The LSH tables and item keys for one random embedding."""

    def __init__(
        self, items: WordSequences, max_edits: np.ndarray, rng: np.random.Generator
    ) -> None:
        # A walk averages two steps per word, so each table spreads its coordinates over twice its window length.
        sizes = np.floor(2 * np.log2(2 * items.lengths)).astype(int)
        self.tables = []
        for size in np.unique(sizes).tolist():
            for _ in range(TABLES_PER_SIZE):
                steps = (
                    (np.arange(COORDINATES) + rng.random(COORDINATES))
                    / COORDINATES
                    * 2 ** (size / 2)
                )
                self.tables.append(
                    (
                        size,
                        steps.astype(int).tolist(),
                        _random_odd_integers(rng, COORDINATES),
                    )
                )
        self.steps = {step for _, steps, _ in self.tables for step in steps}
        self.coins = _random_odd_integers(rng, max(self.steps) + 1)

        # A match may be missing the item's leading words, so also embed each item without them.
        embedding = Embedding(
            items.symbols,
            concat_ranges(items.offsets[:-1], max_edits + 1),
            self.coins,
            self.steps,
        )
        full_embedding = Embedding(
            items.symbols, items.offsets[:-1], self.coins, self.steps
        )
        last_step_mask = (np.arange(COORDINATES) == COORDINATES - 1).astype(np.int32)
        self.finds_exact = np.zeros(len(sizes), bool)
        entries = []
        for size, steps, weights in self.tables:
            in_size_range = (size <= sizes) & (sizes <= size + SMALLER_SIZES)
            positions = embedding.positions(steps[0])
            is_valid = in_size_range[items.owners(positions)] & (
                embedding.weighted_sum(steps, last_step_mask) != 0
            )
            entries.append(
                embedding.weighted_sum(steps, weights)[is_valid].astype(np.int64) << 32
                | positions[is_valid]
            )
            self.finds_exact |= in_size_range & (
                full_embedding.weighted_sum(steps, last_step_mask) != 0
            )
        entries = np.unique(np.concatenate(entries))
        self.keys = (entries >> 32).astype(np.int32)
        self.positions = entries.astype(np.int32)
        # This sparse prefilter rejects nearly all windows with a single lookup.
        self.shift = 32 - min(22, (256 * len(self.keys) + 1).bit_length())
        self.occupied = np.zeros(1 << 32 - self.shift, bool)
        self.occupied[self.keys.view(np.uint32) >> self.shift] = True

    def collisions(self, texts: WordSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and item positions where a window and an item have the same hash key."""
        embedding = Embedding(
            texts.symbols, np.arange(len(texts.symbols)), self.coins, self.steps
        )
        prefilter_hits = []
        for _, steps, weights in self.tables:
            keys = embedding.weighted_sum(steps, weights)
            hit_indices = np.flatnonzero(
                self.occupied.take(keys.view(np.uint32) >> self.shift)
            )
            prefilter_hits.append(
                (keys[hit_indices], embedding.positions(steps[0])[hit_indices])
            )
        keys, positions = map(np.concatenate, zip(*prefilter_hits))
        bucket_starts = self.keys.searchsorted(keys)
        counts = self.keys.searchsorted(keys, "right") - bucket_starts
        return (
            np.repeat(positions, counts),
            self.positions[concat_ranges(bucket_starts, counts)],
        )


def _random_odd_integers(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.integers(-(1 << 31), 1 << 31, count, np.int32) | 1


def best_alignment(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Return the minimum edit distance from `item` to any span of `region`, and that span's start and end."""
    # Each cell is encoded as `distance * scale + start`, so taking the minimum also propagates the start position.
    scale = len(region) + 1
    row = np.arange(scale)
    insertion_costs = row * scale
    for word in item:
        next_row = row + scale
        np.minimum(next_row[1:], row[:-1] + (region != word) * scale, out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int((row // scale).argmin())
    return *divmod(int(row[end]), scale), end


class ItemIndex:
    """An LSH index for finding spans within `max_edit_ratio` word edits per word of an item. Items must be non-empty.

    Walks are added until every exact match is guaranteed to be found and `target_recall` is reached on trial
    copies with the maximum allowed edits. The index is deterministic for the given items and seed.
    """

    def __init__(
        self,
        items: WordSequences,
        max_edit_ratio: float,
        target_recall: float,
        seed: int,
    ) -> None:
        self.items = items
        self.max_edits = np.floor(items.lengths * max_edit_ratio + 1e-9).astype(
            np.int64
        )
        item_word_keys = self._tagged(
            items.words, items.owners(np.arange(len(items.words)))
        )
        self.vocabulary, self.multiplicity = np.unique(
            item_word_keys, return_counts=True
        )
        rng = np.random.default_rng(seed)
        source_items = np.resize(rng.permutation(len(items.lengths)), TRIALS)
        copies = [self._edited_copy(item, rng) for item in source_items]
        trials = WordSequences.of(
            np.concatenate(copies), lengths_to_offsets([len(copy) for copy in copies])
        )
        found = np.zeros(TRIALS, bool)
        finds_exact = np.zeros(len(items.lengths), bool)
        self.walks = []
        while found.mean() < target_recall or not finds_exact.all():
            if len(self.walks) == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks reach a recall of only {found.mean():.2f}; allow fewer edits"
                )
            self.walks.append(walk := _EmbeddingIndex(items, self.max_edits, rng))
            trial, item, _, _ = self._candidates(trials, [walk])
            found[trial[item == source_items[trial]]] = True
            finds_exact |= walk.finds_exact
        self.measured_recall = float(found.mean())

    @cached_property
    def _word_numbers(self) -> pd.Index:
        return pd.Index(self.vocabulary)

    @staticmethod
    def _tagged(words: np.ndarray, items: np.ndarray) -> np.ndarray:
        return words ^ mix64(items.astype(np.uint64))

    def _edited_copy(self, item: int, rng: np.random.Generator) -> np.ndarray:
        """Copy the item with the maximum allowed deletions, substitutions and insertions, padded with random words."""
        words = self.items[item]
        edit_positions = rng.choice(len(words), self.max_edits[item], replace=False)
        repeats = np.ones(len(words), int)
        repeats[edit_positions] = rng.integers(0, 3, len(edit_positions))
        edited = np.repeat(words, repeats)
        changed_positions = lengths_to_offsets(repeats)[
            edit_positions[repeats[edit_positions] > 0]
        ]
        random_words = rng.integers(
            1 << 63, size=len(changed_positions) + 16, dtype=np.uint64
        )
        prefix, edited[changed_positions], suffix = np.split(random_words, [8, -8])
        return np.concatenate([prefix, edited, suffix])

    def _candidates(
        self, texts: WordSequences, walks: list[_EmbeddingIndex]
    ) -> np.ndarray:
        """Return sorted candidate regions as an array with one (text, item, start, end) column per candidate."""
        text_positions, item_positions = map(
            np.concatenate, zip(*(walk.collisions(texts) for walk in walks))
        )
        text = texts.owners(text_positions)
        item = self.items.owners(item_positions)
        expected_start = text_positions - (item_positions - self.items.offsets[item])
        start = np.maximum(expected_start - self.max_edits[item], texts.offsets[text])
        end = np.minimum(
            expected_start + (self.items.lengths + self.max_edits)[item],
            texts.offsets[text + 1] - 1,
        )
        candidates = np.stack([text, item, start, end])[
            :, np.lexsort((end, start, item, text))
        ]
        candidates = candidates[:, np.diff(candidates, prepend=-1).any(0)]
        batches = np.array_split(
            candidates,
            1 + (candidates[3] - candidates[2]).sum() // _PRESELECT_WORDS,
            axis=1,
        )
        return np.hstack(
            [batch[:, self._share_enough(texts, *batch[1:])] for batch in batches]
        )

    def _share_enough(
        self, texts: WordSequences, item: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return whether each region has the minimum word overlap with its item that a match requires."""
        region = np.repeat(np.arange(len(item)), end - start)
        item_word_keys = self._tagged(
            texts.words[concat_ranges(start, end - start)], item[region]
        )
        word_ids = self._word_numbers.get_indexer(item_word_keys)
        pairs, counts = np.unique(
            (region << 32 | word_ids)[word_ids >= 0], return_counts=True
        )
        overlap = np.bincount(
            pairs >> 32,
            np.minimum(counts, self.multiplicity[pairs & 0xFFFFFFFF]),
            len(item),
        )
        return overlap >= (self.items.lengths - self.max_edits)[item]

    def search(self, texts: WordSequences) -> list[tuple[int, int, int, int, int]]:
        """Return verified (text, item, start word, end word, edits) matches, resolving overlaps by fewest edits."""
        matches = []
        for text, item, start, end in self._candidates(texts, self.walks).T.tolist():
            text_offset = int(texts.offsets[text])
            previous = (
                matches[-1]
                if matches and matches[-1][:2] == (text, item)
                else (text, item, 0, 0, 0)
            )
            if not previous[4] and previous[3] > (start + end) // 2 - text_offset:
                continue
            edits, span_start, span_end = best_alignment(
                self.items[item], texts.words[start:end]
            )
            match = (
                text,
                item,
                start - text_offset + span_start,
                start - text_offset + span_end,
                edits,
            )
            if edits <= self.max_edits[item] and match[2] >= previous[3]:
                matches.append(match)
            elif edits < previous[4]:
                matches[-1] = match
        return matches
