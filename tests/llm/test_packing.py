"""Tests that sequence packing preserves every token, respects the capacity and keeps padding low."""

from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
)
from vialtrace.llm import packing, queries
from vialtrace.llm.corpus import Corpus


def pack_lengths(
    lengths: list[int], capacity: int, classes: int, slack: int
) -> list[list[int]]:
    chunks = (
        chunk
        for length in lengths
        for chunk in packing.cut(0, np.zeros(length), capacity, slack)
    )
    return [
        [len(chunk.ids) for chunk in sequence]
        for sequence in packing.pack_harmonic_bins(chunks, capacity, classes)
    ]


def assert_valid_packing(
    chunks: list[dict], texts_by_id: dict, tokenizer, capacity: int
) -> None:
    """Assert that chunks cover each document's tokens exactly and fill each sequence contiguously from offset 0."""
    assert {chunk["doc_id"] for chunk in chunks} == set(texts_by_id)
    for key_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        for key, group in groupby(
            sorted(chunks, key=itemgetter(key_col, offset_col)), itemgetter(key_col)
        ):
            group = list(group)
            *starts, total = accumulate((chunk["length"] for chunk in group), initial=0)
            assert [chunk[offset_col] for chunk in group] == starts
            if key_col == "sequence_id":
                assert total <= capacity
                continue
            ids = [
                *tokenizer.encode(texts_by_id[key] or "", add_special_tokens=False).ids,
                0,
            ]
            for chunk in group:
                chunk_ids = ids[chunk["start"] : chunk["start"] + chunk["length"]]
                assert chunk["doc_tokens"] == total == len(ids)
                assert chunk["ids_crc32"] == zlib.crc32(
                    struct.pack(f"<{len(chunk_ids)}I", *chunk_ids)
                )


def test_bins_hold_fixed_count_per_size_class_and_leftovers_are_merged():
    lengths = [7, 5, 4, 6, 4, 2, 4, 12, 5, 3]
    assert pack_lengths(lengths, capacity=12, classes=3, slack=12) == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
        [5, 3, 2],
    ]


def test_chunk_is_split_only_when_padding_exceeds_slack():
    def chunk_lengths(n_tokens: int) -> list[int]:
        return [
            len(chunk.ids) for chunk in packing.cut(0, np.zeros(n_tokens), 1024, 16)
        ]

    assert [chunk_lengths(n_tokens) for n_tokens in (1008, 1007, 700)] == [
        [1008],
        [512, 341, 154],
        [512, 188],
    ]
    assert [chunk_lengths(n_tokens) for n_tokens in (1, 1024, 2049)] == [
        [1],
        [1024],
        [1024, 1024, 1],
    ]


@pytest.mark.parametrize(
    "capacity, longest", [(1, 5), (1024, 30), (1024, 600), (1000, 5_000)]
)
def test_padding_stays_low_across_length_distributions(capacity, longest):
    rng = random.Random(longest)
    lengths = [rng.randint(1, longest) for _ in range(5_000)]
    bin_sizes = list(map(sum, pack_lengths(lengths, capacity, classes=11, slack=16)))
    assert (
        sum(bin_sizes) == sum(lengths)
        and 0 < min(bin_sizes) <= max(bin_sizes) <= capacity
    )
    assert sum(bin_sizes) > 0.96 * capacity * len(bin_sizes)


def test_edge_case_texts_are_packed_without_token_loss(spark, vocabulary, tokenizer):
    sequences = packing.pack_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), vocabulary, 512, 0
    )
    assert_valid_packing(
        records(packing.explode_chunks(sequences)),
        dict(enumerate(EDGE_CASE_TEXTS)),
        tokenizer,
        512,
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    docs = documents(spark, ["a", "a", None], [1, 1, None]).coalesce(1)
    (sequence,) = records(packing.pack_documents(docs, vocabulary, 8, separator=7))
    assert (
        sequence["ids"] == struct.pack("<5I", 64, 7, 64, 7, 7)
        and sequence["length"] == 5
    )
    assert [chunk["doc_id"] for chunk in sequence["pieces"]] == [1, 1, None]
    assert records(packing.pack_documents(documents(spark, []), vocabulary, 8, 0)) == []


def test_corpus_is_packed_with_low_padding_and_no_shuffle(
    spark, data_root, tokenizer, capsys
):
    corpus_dir = str(data_root / "sf0.001")
    chunks_df = queries.packed_pieces(spark, corpus_dir)
    chunks = records(chunks_df)
    assert_valid_packing(
        chunks,
        dict(Corpus(spark, corpus_dir).documents.select("doc_id", "text").collect()),
        tokenizer,
        1024,
    )
    assert sum(chunk["length"] for chunk in chunks) > 0.98 * 1024 * len(
        {chunk["sequence_id"] for chunk in chunks}
    )
    chunks_df.explain()
    assert "Exchange" not in capsys.readouterr().out
