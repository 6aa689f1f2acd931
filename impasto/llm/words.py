"""Vectorized word tokenization and hashing for a chunk of texts, using flat NumPy arrays."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# Words up to this many bytes use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_BYTES = 24
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^ \t-\r]")
NOT_NEWLINE = byte_class(rb"[^\n]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """A tokenized chunk of texts, stored as offsets into a single byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `k` starts at byte `origins[k]` and at word `offsets[k]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], word_bytes: bytes = NOT_SPACE) -> Words:
        """Tokenize texts into maximal runs of `word_bytes`, a `byte_class` table that must exclude the line feed."""
        data = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
            .reshape(-1, 2)
            .T.copy()
            + 1
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(data, starts, ends, text_starts, starts.searchsorted(text_starts))

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.lengths
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending_indices = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - byte_offset
            blocks = (
                uint64_view[self.starts[pending_indices] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(
                hashes[pending_indices] ^ mix64(blocks) * np.uint64(3)
            )
            pending_indices = pending_indices[remaining_bytes > 8]
        bounds = zip(
            self.starts[pending_indices].tolist(), self.ends[pending_indices].tolist()
        )
        hashes[pending_indices] = np.array(
            [xxh3_64_intdigest(self.data[start:end]) for start, end in bounds],
            np.uint64,
        )
        return hashes

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of `size` words in the chunk, including those that cross text boundaries."""
        num_ngrams = max(0, len(self.hashes) - size + 1)
        ngram_hashes = self.hashes[:num_ngrams].copy()
        for offset in range(1, size):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes += self.hashes[offset : offset + num_ngrams]
        return mix64(ngram_hashes)

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of every n-gram of `size` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))
