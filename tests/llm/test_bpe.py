import os
import sys
from hashlib import sha256
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from impasto.llm import bpe, reports
from tests.llm.support import (
    create_docs_df,
    edge_case_rows,
    generate_text,
    deterministic_settings,
)
from tests.support.results import assert_rows_equal, explain_plan, rows, table

TEXTS = (
    st.text(max_size=20)
    | st.text("aehnst' !\u0301", max_size=150)
    | st.text("ant", max_size=150)
)


@pytest.fixture(scope="module")
def vocabulary():
    return reports.load_word_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], reports.TOKENIZER_FILE))
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(
    vocabulary: bpe.Vocabulary, tokenizer: Tokenizer, texts: list[str]
) -> None:
    encoded = vocabulary.encode([text.encode() for text in texts]).to_pylist()
    assert encoded == [reference_token_ids(tokenizer, text) for text in texts]


def test_report_matches_reference_tokenizer(spark, generated_dir, library):
    expected = []
    for doc in table(generated_dir, "documents"):
        token_ids = reference_token_ids(library, doc["text"])
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "n_tokens": len(token_ids),
                "ids_sha256": sha256(np.array(token_ids, "<u4")).hexdigest(),
                "decoded_sha256": sha256(
                    library.decode(token_ids, skip_special_tokens=False).encode()
                ).hexdigest(),
            }
        )
    result_df = reports.token_digests(spark, generated_dir)
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_rows_equal(rows(result_df, schema), expected, ["doc_id"])
    assert (
        explain_plan(reports.token_digests(spark, generated_dir)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, library):
    docs = [
        *edge_case_rows(),
        (1, "it's<|endoftext|>'S <|ENDOFTEXT|> ΟΔΟΣ 2024"),
        (2, generate_text(400, 1).replace(" ", "")),
    ]
    actual = rows(
        bpe.decode(bpe.encode(create_docs_df(spark, docs), vocabulary), vocabulary)
    )
    assert len(actual) == len(docs)
    for row in actual:
        token_ids = reference_token_ids(library, row["text"])
        assert (row["token_ids"], row["n_tokens"]) == (token_ids, len(token_ids))
        assert row["decoded"] == library.decode(token_ids, skip_special_tokens=False)
    assert (
        bpe.encode(create_docs_df(spark, []), vocabulary, decoded=True).collect() == []
    )


def test_round_trip_with_readable_decoding(spark, vocabulary):
    encoded_df = bpe.encode(
        create_docs_df(spark, [(1, "Grüße  aus\n日本, \U0001f3a8!"), (2, None)]),
        vocabulary,
    )
    decoded = dict(
        bpe.decode(encoded_df, vocabulary, readable=True)
        .select("doc_id", "decoded")
        .collect()
    )
    assert decoded == {1: "grüße aus 日本 , \U0001f3a8!", 2: ""}


def test_decode_skips_null_and_unknown_token_ids(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 99_999, 1],)], "token_ids array<int>"
    )
    assert [
        row.decoded
        for row in bpe.decode(token_ids_df.coalesce(1), vocabulary).collect()
    ] == ["", "", '! "']


def test_encoding_matches_reference_across_unicode_range(vocabulary, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 211),
    ]
    texts = [
        " ".join(f"A{chr(code)}b '{chr(code)}1" for code in batch)
        for batch in batched(code_points, 50)
    ]
    assert_encoding_matches_reference(vocabulary, library, texts)


@settings(deterministic_settings, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, library, texts):
    assert_encoding_matches_reference(vocabulary, library, texts)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
