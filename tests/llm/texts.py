"""Helpers for building small test corpora. All text, including toxic terms and noise, is synthetic."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vialtrace.runtime import create_small_df

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "wé", "zo"]
LONG_TEXT = "lorem ipsum dolor, sit amet. " * 20_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İ ß ǅ 中文 😀",
    "\0 ",
    "!!!",
    "same text",
    "same text",
    LONG_TEXT,
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "row",
    "node",
    "root",
    "vector",
    "label",
    "features",
    "probability",
    "prediction",
    "margin",
    "score",
    "component_id",
    "count",
    "shard",
    "slot",
    "ids",
    "spans",
    "payload",
    "_salt",
    "odd.name",
)


def make_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of short synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or sequential IDs starting at 0."""
    records = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_small_df(spark, records, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_held_out_examples(
    predictions_df: DataFrame, labels_df: DataFrame
) -> pd.DataFrame:
    return (
        predictions_df.filter("held_out")
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
