"""End-to-end pipeline tests on a corpus with known cases. All texts, toxic terms and addresses are synthetic."""

from __future__ import annotations

import random
import re
import struct

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.texts import (
    SYLLABLES,
    documents,
    make_prose,
    records,
    with_conflicting_columns,
)
from tests.records import values
from vialtrace.runtime import materialize, create_small_df


def toxic(rng: random.Random) -> str:
    return " ".join(
        f"{make_prose(rng, 20)} grub{suffix}" for suffix in rng.sample(SYLLABLES, 4)
    )


def make_low_quality_text(rng: random.Random) -> str:
    return "### ".join(make_prose(rng, 80).upper().split())


def write_corpus(spark, corpus_dir, examples: list[tuple[str, int, int]]) -> str:
    docs = documents(spark, [text for text, _, _ in examples]).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        {"doc_id": doc_id, "quality": quality, "toxic": is_toxic}
        for doc_id, (_, quality, is_toxic) in enumerate(examples)
    ]
    create_small_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """Return the input DataFrame and each stage's output, keyed by name."""
    rng = random.Random(1)
    examples = [(make_prose(rng, rng.randint(20, 400)), 1, 0) for _ in range(200)]
    examples += [
        example
        for _ in range(60)
        for example in ((toxic(rng), 1, 1), (make_low_quality_text(rng), 0, 0))
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), examples)

    original = make_prose(rng, 2_000)
    duplicate = make_prose(rng, 50)
    pii_text = (
        f"{make_prose(rng, 60)} jo.doe@example.com May 1, 1999 {make_prose(rng, 60)}"
    )
    rows = [
        (1, original),
        (2, original + " Ba."),
        (3, toxic(rng)),
        (4, make_low_quality_text(rng)),
        (5, None),
        (6, ""),
        (7, pii_text),
    ]
    rows += [
        (8, duplicate),
        (8, duplicate),
        (9, make_prose(rng, 30_000)),
        (None, make_prose(rng, 50)),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    results = {
        "input": (
            docs := with_conflicting_columns(
                docs.withColumn("n_chars", length("text").cast("long"))
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, corpus_dir))
    return results


def test_each_filter_drops_only_expected_rows(outputs):
    assert values(outputs["toxicity"], "doc_id") == [1, 2, 4, 5, 6, 7, 8, 8, 9, None]
    assert values(outputs["quality"], "doc_id") == [1, 2, 7, 8, 8, 9, None]
    assert (
        values(outputs["near_duplicates"], "doc_id")
        == values(outputs["pii"], "doc_id")
        == [1, 7, 8, 9, None]
    )


def test_stages_before_packing_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert set(
            values(outputs[name], "score", "spans", "n_chars <=> length(text)")
        ) == {("mine", "mine", True)}


def test_packed_token_ids_decode_to_pseudonymized_texts(outputs, tokenizer):
    chunks = records(outputs["packing"].orderBy("start"))
    for doc_id, text in values(outputs["pii"], "doc_id", "text"):
        packed = b"".join(chunk["ids"] for chunk in chunks if chunk["doc_id"] == doc_id)
        *ids, separator = struct.unpack(f"<{len(packed) // 4}I", packed)
        assert (
            (tokenizer.decode(ids), separator) == (text, 0)
            and "jo.doe" not in text
            and "May 1, 1999" not in text
        )
        assert bool(re.search(r"[a-z]{2}\.[a-z]{3}@[a-z]{7}\.com", text)) == (
            doc_id == 7
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert records(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
