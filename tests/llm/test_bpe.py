"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import os
import random
import string
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    records,
    with_conflicting_columns,
)
from vialtrace.llm import bpe, queries
from vialtrace.llm.corpus import Corpus
from vialtrace.llm.vocabulary import Vocabulary
from vialtrace.runtime import create_small_df

TEXT_FRAGMENTS = [
    *"'stdma1²!-é中😀 \n\t\0\x1c\x85\xa0 Ᲊ՘",
    "re",
    "ll",
    "  ",
    "aaaa",
    "<|endoftext|>",
    "<|",
]


def expected_ids(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encode_matches_reference_for_arbitrary_texts(vocabulary, tokenizer, texts):
    assert bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected_ids(
        tokenizer, texts
    )


def test_merges_do_not_cross_text_boundaries(vocabulary, tokenizer):
    texts = ["it'", "s ", " ", "a", "a<|endo", "ftext|>", "'l", "l"]
    assert bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected_ids(
        tokenizer, texts
    )


def test_encode_matches_reference_for_very_long_words(vocabulary, tokenizer):
    rng = random.Random(1)
    runs = "".join(rng.choice("-=*.") * rng.randrange(900) for _ in range(100))
    texts = [
        "a" * 50_001,
        "".join(rng.choices(string.ascii_lowercase, k=50_000)),
        runs,
        "\n" * 5_001 + "x",
    ]
    assert bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected_ids(
        tokenizer, texts
    )


def test_word_cache_eviction_does_not_change_token_ids(
    vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 20)
    rng = random.Random(2)
    encoder = bpe.Encoder(vocabulary)
    for text in [
        make_prose(rng, 200),
        make_prose(rng, 200),
        make_prose(rng, 200) + "<|endoftext|>",
    ]:
        assert encoder.encode(pa.array([text])).to_pylist() == expected_ids(
            tokenizer, [text]
        )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_and_preserve_columns(
    spark, vocabulary, tokenizer, packed
):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, *[1] * len(EDGE_CASE_TEXTS)])
    )
    rows = records(bpe.decode(bpe.encode(docs, vocabulary, packed=packed), vocabulary))
    assert [row["decoded"] for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert {row["odd.name"] for row in rows} == {"mine"}
    for row, ids in zip(rows, expected_ids(tokenizer, EDGE_CASE_TEXTS)):
        assert row["ids"] == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)


def test_decode_matches_reference_for_arbitrary_token_ids(spark, vocabulary, tokenizer):
    rng = random.Random(3)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
        for _ in range(300)
    ]
    df = create_small_df(
        spark,
        [{"ids": ids} for ids in [*id_lists, None, [None, -5, 64]]],
        "ids array<int>",
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [
        row["decoded"] for row in records(bpe.decode(df.coalesce(1), vocabulary))
    ] == [*expected, "", "a"]


def test_handles_empty_input_and_invalid_utf8(spark, vocabulary):
    assert records(bpe.encode_and_decode(documents(spark, []), vocabulary)) == []
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.encode_and_decode(invalid_df, vocabulary)
        .select("tokens.decoded")
        .first()[0]
        == "a�b"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_digests_query_matches_reference(spark, data_root, tokenizer):
    corpus_dir = str(data_root / "sf0.001")
    docs = records(Corpus(spark, corpus_dir).documents)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        for doc, ids in zip(
            docs, expected_ids(tokenizer, [doc["text"] for doc in docs])
        )
    ]
    assert records(queries.token_digests(spark, corpus_dir)) == expected
