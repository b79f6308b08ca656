from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from vialtrace.llm.vocabulary import DEFAULT_TOKENIZER_FILE, Vocabulary
from vialtrace.operators import joins
from vialtrace.runtime import configured


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths on small inputs: multiple tasks per stage, and salted instead of broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 0.5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, settings):
        yield
