"""Vectorized byte-pair encoding (BPE) merges over all distinct words of a chunk, using contiguous rank arrays.

Each short word is stored as a row of token boundaries and a row of merge ranks for its adjacent token pairs.
A step finds the lowest rank in each row, removes that boundary, and recomputes the two neighbouring ranks.
Words with the same token count share a matrix, so a step takes a few array operations for any number of words.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

# Scanning is quadratic in word length, so words longer than this many bytes use a heap of ranks instead.
SHORT_WORD_LENGTH = 64

_NO_MERGE = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: rank `r` merges the tokens `pairs[r] >> 32` and `pairs[r] & 0xFFFFFFFF` into `results[r]`."""

    pairs: np.ndarray
    results: np.ndarray

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Unknown pairs get -1, which wraps to `_NO_MERGE` as uint32."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._ranks.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def merge(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each word of `tokens` in place, writing merged tokens at their start offsets and -1 elsewhere."""
        by_length = np.argsort(
            np.minimum(lengths, SHORT_WORD_LENGTH + 1).astype(np.uint8), kind="stable"
        )
        buckets = np.split(
            by_length,
            lengths[by_length]
            .clip(max=SHORT_WORD_LENGTH + 1)
            .searchsorted(range(1, SHORT_WORD_LENGTH + 2)),
        )
        for word_idx in buckets.pop():
            self._merge_long(
                tokens[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
            )
        max_length = max(
            (n_tokens for n_tokens, bucket in enumerate(buckets) if len(bucket)),
            default=0,
        )
        bounds = np.empty((0, max_length), np.int64)
        ranks = np.empty((0, max_length), np.uint32)
        for n_tokens in range(max_length, 1, -1):
            new_bounds = starts[buckets[n_tokens], None] + np.arange(n_tokens)
            new_ranks = np.full(new_bounds.shape, _NO_MERGE)
            new_ranks[:, :-1] = self._rank(
                tokens[new_bounds[:, :-1]], tokens[new_bounds[:, 1:]]
            )
            bounds, ranks = self._merge_once(
                tokens, np.vstack([bounds, new_bounds]), np.vstack([ranks, new_ranks])
            )

    def _merge_once(
        self, tokens: np.ndarray, bounds: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's leftmost lowest-rank merge and return only the merged rows, one column shorter."""
        cols = ranks.argmin(1)
        min_ranks = ranks[np.arange(len(cols)), cols]
        rows = np.flatnonzero(min_ranks != _NO_MERGE)
        cols, n_tokens = cols[rows], bounds.shape[1] - 1
        tokens[bounds[rows, cols]], tokens[bounds[rows, cols + 1]] = (
            self.results[min_ranks[rows]],
            -1,
        )
        keep_mask = np.zeros(bounds.shape, bool)
        keep_mask[rows] = True
        keep_mask[rows, cols + 1] = False
        bounds = bounds[keep_mask]
        ranks = ranks[keep_mask]
        merged_idx = np.arange(len(cols)) * n_tokens + cols
        ranks[merged_idx] = _NO_MERGE
        stale_idx = np.concatenate(
            [merged_idx[cols > 0] - 1, merged_idx[cols < n_tokens - 1]]
        )
        ranks[stale_idx] = self._rank(
            tokens[bounds[stale_idx]], tokens[bounds[stale_idx + 1]]
        )
        return bounds.reshape(-1, n_tokens), ranks.reshape(-1, n_tokens)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_long(self, word: np.ndarray) -> None:
        tokens = [*word.tolist(), -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if tokens[pos] >= 0
                else None
            )

        heap = sorted(
            (get_rank(pos), pos)
            for pos in range(len(word))
            if get_rank(pos) is not None
        )
        while heap:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(pos) == min_rank:
                tokens[pos], tokens[next_pos[pos]] = int(self.results[min_rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if get_rank(neighbour) is not None:
                        heapq.heappush(heap, (get_rank(neighbour), neighbour))
        word[:] = tokens[:-1]
