"""Encode and decode text with a byte-pair encoding (BPE) vocabulary that uses an end-of-word suffix.

Token ids match those of the `tokenizers` library for the same file. Each task splits a chunk of texts on
whitespace, encodes each distinct word once with `merges`, and reuses the result for repeats. There is no
shuffle, and only the size-checked vocabulary is broadcast.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers, pre_tokenizers

from impasto.llm.corpus import derive_text_columns
from impasto.llm.merges import MergeTable
from impasto.llm.words import Words, lengths_to_offsets, concat_ranges
from impasto.runtime.tasks import distribute_package

# Maximum tokenizer file size, which also bounds the broadcast size.
MAX_FILE_BYTES = 64 << 20

# Larger chunks have a lower proportion of distinct words to encode.
_CHUNK_BYTES = 4 << 20

_DECODE_BATCH_ROWS = 256

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level BPE character: itself if visible, otherwise a code point above 255."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `tokens` is indexed by id; `byte_tokens` has non-final (row 0) and word-final (row 1) ids."""

    tokens: pa.StringArray
    byte_tokens: np.ndarray
    merges: MergeTable
    special_tokens: dict[str, int]
    pattern: str
    word_end: str

    @classmethod
    def load(cls, path: str | os.PathLike) -> Vocabulary:
        """Load a tokenizer file that applies NFC normalization, lowercasing, regex splitting and whitespace removal."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        config = json.loads(Path(path).read_bytes())
        match config:
            case {
                "normalizer": {"normalizers": steps},
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "type": "Split",
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
                "model": {
                    "type": "BPE",
                    "end_of_word_suffix": str(word_end),
                    "vocab": ids,
                    "merges": merges,
                },
            } if (
                steps == _NORMALIZERS
            ):
                merges = [
                    merge.split(" ") if isinstance(merge, str) else merge
                    for merge in merges
                ]
            case _:
                raise ValueError(
                    f"{path} is not a lower-casing byte-level BPE tokenizer with word ends"
                )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | special_tokens).items()
        }
        return cls(
            pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            np.array(
                [
                    [ids[char + suffix] for char in _bytes_to_unicode()]
                    for suffix in ("", word_end)
                ],
                np.int32,
            ),
            MergeTable(
                np.array(
                    [ids[left] << 32 | ids[right] for left, right in merges], np.int64
                ),
                np.array([ids[left + right] for left, right in merges], np.int32),
            ),
            special_tokens,
            pattern,
            word_end,
        )

    @cached_property
    def _splitters(self) -> tuple:
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        return regex.compile(rf"\n|{self.pattern}"), normalizer, splitter

    def _pieces(self, words: pa.StringArray) -> list[bytes]:
        """Normalize and pre-tokenize each word, returning its pieces joined by spaces."""
        pattern, normalizer, splitter = self._splitters
        pieces = np.empty(len(words), object)
        is_latin = pc.match_substring_regex(words, r"^[\x00-\x{24F}]*$").to_numpy(
            zero_copy_only=False
        )
        if is_latin.any():
            matches = pattern.findall(
                "\n".join(words.filter(is_latin).to_numpy(zero_copy_only=False)).lower()
            )
            pieces[is_latin] = np.array(" ".join(matches).encode().split(b"\n"), object)
        # Outside the Latin blocks, NFC and letter classes depend on the Unicode version, so defer to `tokenizers`.
        for row, word in zip(
            np.flatnonzero(~is_latin), words.filter(~is_latin).to_pylist()
        ):
            matches = splitter.pre_tokenize_str(normalizer.normalize_str(word))
            pieces[row] = " ".join(piece for piece, _ in matches).encode()
        return pieces.tolist()

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode whitespace-free words, returning the concatenated token ids and each word's offset into them."""
        pieces = Words.split(self._pieces(words))
        data = np.frombuffer(pieces.data, np.uint8)
        tokens = np.full(len(pieces.data), -1, np.int32)
        non_final = concat_ranges(pieces.starts, pieces.lengths - 1)
        final = pieces.ends - 1
        tokens[non_final], tokens[final] = (
            self.byte_tokens[0][data[non_final]],
            self.byte_tokens[1][data[final]],
        )
        self.merges.merge(tokens, pieces.starts, pieces.lengths)
        for token, token_id in self.special_tokens.items():
            if (row := words.index(token).as_py()) >= 0:
                tokens[pieces.origins[row] : pieces.origins[row + 1]] = -1
                tokens[pieces.origins[row]] = token_id
        token_positions = np.flatnonzero(tokens >= 0)
        return tokens[token_positions], token_positions.searchsorted(pieces.origins)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text. Special token strings are encoded as their special token ids."""
        for token in map(str.encode, self.special_tokens):
            texts = [text.replace(token, b" %b " % token) for text in texts]
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        ids, starts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        counts = np.diff(starts)[word_indices]
        return _to_list_array(
            ids[concat_ranges(starts[word_indices], counts)],
            lengths_to_offsets(counts)[word_lists.offsets.to_numpy()],
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten()
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        tokens = self.tokens.take(in_range_ids)
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.binary_join(_to_list_array(tokens, offsets), " ")

    def readable(self, decoded: pa.StringArray) -> pa.StringArray:
        """Convert the output of `decode` to normalized text, with one space between pre-tokenized pieces."""
        code_point_to_byte = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }

        def detokenize(tokens: str) -> str:
            words = (
                word.replace(" ", "")
                for word in f"{tokens} ".split(f"{self.word_end} ")
            )
            return (
                " ".join(words)
                .translate(code_point_to_byte)
                .encode("latin-1")
                .decode(errors="replace")
                .rstrip(" ")
            )

        return pa.array(map(detokenize, decoded.to_pylist()), pa.string())


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    offsets = pc.multiply_checked(ids.offsets, pa.scalar(4, pa.int32()))
    values = pa.py_buffer(ids.values.to_numpy().astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], values]
    )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, without inserting special tokens, truncating or padding.

    With `packed`, each row's ids are one binary value of little-endian uint32s, the format used by token files.
    With `decoded`, the column produced by `decode` is added in the same pass.

    Each row is encoded independently and in full, so document ids may be null or duplicated. Null and empty
    texts produce no tokens. Input columns with the same names as output columns are overwritten.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: list[bytes]) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        columns = [
            _pack_token_ids(ids) if packed else ids,
            pc.list_value_length(ids).cast(pa.int64()),
        ]
        return [*columns, broadcast_vocab.value.decode(ids)] if decoded else columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded string' if decoded else ''}"
    return docs_df.withColumns(
        derive_text_columns(docs_df, encode_batch, schema, _CHUNK_BYTES)
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Add a `decoded` column: the space-separated tokens of the `token_ids` array, including special tokens.

    This matches the output of `tokenizers` for a file without a decoder. With `readable`, tokens are
    detokenized into plain text instead. The original case and spacing are lost in encoding and are not restored.

    A null list decodes to an empty string. Null and unknown ids are skipped. An existing `decoded` is overwritten.
    """
    distribute_package(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_ROWS):
                texts = broadcast_vocab.value.decode(
                    ids[start : start + _DECODE_BATCH_ROWS]
                )
                yield broadcast_vocab.value.readable(texts) if readable else texts

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode_batches, "string")("token_ids")
    )
