"""Tests that splitting text into passages is lossless and bounds memory usage. The toxic term is synthetic."""

from __future__ import annotations

import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_prose
from vialtrace.llm import bpe, latent_space, passages, simhash
from vialtrace.llm.lexicon import FULL_VIEW, Lexicon
from vialtrace.llm.toxicity import extract_text_features
from vialtrace.llm.word_bounds import BLANK

TEXT_FRAGMENTS = [
    *"'sA1!é中😀 \r\n\t\x85\xa0 　",
    "  ",
    "\n\n",
    " the",
    "<|endoftext|>",
]
LEXICON = Lexicon(
    pa.array(["grub", "bake$"]), np.array([[0.8] * 6, [0.3] * 6, [0.0] * 6])
)
TERMS = pa.array(["ba", "lower from 4", "ends in ."])


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    size=st.integers(0, 6),
)
def test_token_ids_and_fingerprints_are_independent_of_passage_size(
    vocabulary, tokenizer, text, size
):
    expected_fingerprint = simhash.fingerprint(text.encode(), 4)
    with patch.object(passages, "PASSAGE_BYTES", size):
        assert b"".join(passages.split_passages(text.encode())) == text.encode()
        assert simhash.fingerprint(text.encode(), 4) == expected_fingerprint
        (ids,) = bpe.Encoder(vocabulary).encode(pa.array([text])).to_pylist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_passages_are_never_split_after_whitespace(vocabulary):
    whitespace_chars = map(chr, np.flatnonzero(vocabulary.kinds == BLANK))
    assert not passages.WORD_END_PATTERN.search(
        "".join(f"{char} " for char in whitespace_chars).encode()
    )


def test_classifier_features_aggregate_over_all_passages(monkeypatch):
    texts = pa.array(
        [f"You grubling! {make_prose(random.Random(1), 3_000)} grubling GRUBS"]
    )

    def compute_features_and_counts() -> tuple:
        features = {
            name: value
            for name, (value,) in extract_text_features(
                texts, LEXICON, np.array([FULL_VIEW])
            ).items()
        }
        (frequencies,) = latent_space._document_frequencies(
            [pa.record_batch({"text": texts})]
        )
        return (
            features,
            latent_space._term_counts(texts, TERMS).tolist(),
            frequencies.sort_by("term").to_pylist(),
        )

    features, *counts = compute_features_and_counts()
    monkeypatch.setattr(passages, "PASSAGE_BYTES", 1_000)
    assert (
        compute_features_and_counts() == (pytest.approx(features), *counts)
        and features["weight_2"] == 0.8
    )


@pytest.mark.parametrize("job", ["tokens", "fingerprint", "toxicity", "quality"])
def test_peak_memory_stays_below_text_size(vocabulary, monkeypatch, job):
    monkeypatch.setattr(passages, "PASSAGE_BYTES", 10_000)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 1_000)
    text = f"{make_prose(random.Random(2), 1_000)} ".encode() * 200
    texts = pa.array([text], pa.string())
    jobs = {
        "tokens": lambda: bpe.Encoder(vocabulary).encode(texts),
        "fingerprint": lambda: simhash.fingerprint(text, 4),
        "toxicity": lambda: extract_text_features(
            texts, LEXICON, np.array([FULL_VIEW])
        ),
        "quality": lambda: latent_space._term_counts(texts, TERMS),
    }
    tracemalloc.start()
    try:
        jobs[job]()
        assert tracemalloc.get_traced_memory()[1] < len(text)
    finally:
        tracemalloc.stop()
