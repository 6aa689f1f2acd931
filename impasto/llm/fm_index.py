"""An FM-index over passages of integer symbols, with vectorized search for many passages at once.

The index stores neither the text nor its suffix array. It stores the Burrows-Wheeler transform in a
frequency-shaped wavelet tree, along with the longest common prefix (LCP) array.
Matching statistics follow Ohlebusch, Gog and Kügel (2010): extend a match to the left by backward search,
and on failure, shorten it from the right by moving to the parent LCP interval.
"""

from __future__ import annotations

import numpy as np

from impasto.llm.words import lengths_to_offsets


class _WaveletLevel:
    """One level of a wavelet tree: the concatenated bit vectors of its nodes, with a rank directory."""

    def __init__(self, children: np.ndarray, skipped: int) -> None:
        """Build the level from `children`, the next-level node of each position from `skipped` onward."""
        self.skipped = skipped
        self.first_child = int(children.min()) & ~1
        bits = np.zeros((len(children) // 64 + 1) * 64, np.uint8)
        bits[: len(children)] = children & 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))
        sizes = np.bincount(
            children - self.first_child,
            minlength=(int(children.max()) | 1) + 1 - self.first_child,
        )
        rank_offsets = sizes.reshape(-1, 2).cumsum(0).ravel() - sizes
        self.shifts = skipped + lengths_to_offsets(sizes)[:-1] - rank_offsets

    def descend(self, positions: np.ndarray, children: np.ndarray) -> np.ndarray:
        """Map positions in this level's nodes to the corresponding positions in the given child nodes."""
        positions = positions - self.skipped
        word_idx = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        ones = self.ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & low_bits_mask
        )
        zeros = positions - ones
        return (
            self.shifts.take(children - self.first_child)
            + zeros
            + (children & 1) * (ones - zeros)
        )


class WaveletTree:
    """A Shannon-coded wavelet tree that encodes a sequence within one bit per symbol of its entropy.

    Symbols must be numbered from 0 by descending frequency. Their codes then increase and never get shorter,
    so the leaves are in symbol order and the symbols whose codes have ended come first at every level.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        counts = np.bincount(sequence)
        code_lengths = np.ceil(np.log2(len(sequence) / counts)).astype(np.int64)
        self.depth = int(code_lengths[-1])
        self.codes = lengths_to_offsets(1 << self.depth - code_lengths)[:-1]
        self.first_unfinished = code_lengths.searchsorted(
            np.arange(self.depth), "right"
        )
        self.levels = []
        codes = self.codes[sequence]
        for depth, skipped in enumerate(
            lengths_to_offsets(counts)[self.first_unfinished].tolist(), 1
        ):
            active_codes = codes[skipped:].copy()
            children = active_codes >> self.depth - depth
            self.levels.append(level := _WaveletLevel(children, skipped))
            codes[level.descend(np.arange(skipped, len(codes)), children)] = (
                active_codes
            )

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus the symbol's count before the position.

        `symbols` must be sorted in ascending order, and `positions` must have one column per symbol.
        """
        codes = self.codes[symbols]
        positions = positions.copy()
        for depth, (level, start) in enumerate(
            zip(self.levels, symbols.searchsorted(self.first_unfinished)), 1
        ):
            if start == len(symbols):
                break
            positions[:, start:] = level.descend(
                positions[:, start:], codes[start:] >> self.depth - depth
            )
        return positions


def _build_suffix_and_lcp_arrays(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP length of each suffix and its successor.

    `ranks` gives the sort order of the individual symbols. All ranks must be less than `len(ranks)`, and the
    last must be unique.
    """
    size, rank_history = len(ranks), []
    while True:
        keys = ranks.astype(np.int64) * size + np.roll(ranks, -(1 << len(rank_history)))
        rank_history.append(ranks)
        suffix_array = keys.argsort()
        keys = keys[suffix_array]
        ranks = np.zeros(size, np.int32)
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        if ranks[suffix_array[-1]] == size - 1:
            break
    lcp = np.zeros(size - 1, np.int64)
    for power, ranks in reversed(list(enumerate(rank_history))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << power
        )
    return suffix_array, lcp


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Find the index of the nearest smaller value in `direction` for each interior position.

    The values at both ends must be smaller than all interior values.
    """
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FMIndex:
    """An index of the passages `symbols[offsets[k]:offsets[k + 1]]`. Symbols must be densely numbered from 0."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        text = np.insert(symbols, offsets[1:], symbols.max() + 1)
        counts = np.bincount(text)
        by_frequency = np.argsort(-counts, kind="stable")
        self.numbers = by_frequency.argsort().astype(np.int32)
        text = self.numbers[text]
        # Give each passage's terminator a unique rank so that matches cannot cross passage boundaries.
        ranks = lengths_to_offsets(counts[by_frequency]).astype(np.int32)[text]
        ranks[text == self.numbers[-1]] += np.arange(len(offsets) - 1, dtype=np.int32)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(ranks)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.shared = np.pad(lcp, 1, constant_values=-1).astype(
            np.min_scalar_type(-1 - lcp.max())
        )
        self.enclosing = np.stack(
            [_nearest_smaller(self.shared, direction) for direction in (-1, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the given passages.

        A match from passage `k` must occur at least `min_occurrences[k]` times in the index.
        """
        symbols, lengths = self.numbers[symbols], np.zeros(len(symbols), np.int32)
        cursors = offsets[1:] - 1
        current_lengths = np.zeros(len(min_occurrences), np.int32)
        intervals = np.repeat([[0], [self.size]], len(min_occurrences), axis=1)
        while len(active := np.flatnonzero(cursors >= offsets[:-1])):
            active = active[symbols[cursors[active]].argsort()]
            next_intervals = self.transform.sorted_positions(
                symbols[cursors[active]], intervals.take(active, axis=1)
            )
            can_extend = (
                next_intervals[1] - next_intervals[0] >= min_occurrences[active]
            )
            can_advance = can_extend | (current_lengths[active] == 0)
            to_extend = active[can_extend]
            to_advance = active[can_advance]
            to_shorten = active[~can_advance]
            intervals[:, to_extend] = next_intervals[:, can_extend]
            current_lengths[to_extend] += 1
            lengths[cursors[to_advance]] = current_lengths[to_advance]
            cursors[to_advance] -= 1
            low, high = intervals[:, to_shorten]
            boundary = np.where(self.shared[low] >= self.shared[high], low, high)
            intervals[:, to_shorten], current_lengths[to_shorten] = (
                self.enclosing[:, boundary],
                self.shared[boundary],
            )
        return lengths
