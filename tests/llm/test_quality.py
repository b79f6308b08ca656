"""Tests for the k-NN quality classifier against a naive reference and on unseen texts. Generated text is synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_held_out_examples,
    make_prose,
    records,
    with_conflicting_columns,
)
from tests.records import values
from vialtrace.llm import queries, recipe
from vialtrace.llm.corpus import Corpus
from vialtrace.llm.quality import QualityModel
from vialtrace.llm.vectors import normalize_rows
from vialtrace.runtime import create_small_df


def make_low_quality_texts(rng: random.Random) -> list[str]:
    words = make_prose(rng, 60).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:4] for _ in range(30)),
    ]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = random.Random(1)
    texts = [make_prose(rng, rng.randint(20, 200)) for _ in range(100)] + [
        text for _ in range(8) for text in make_low_quality_texts(rng)
    ]
    texts += EDGE_CASE_TEXTS
    label_rows = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)} for doc_id in range(len(texts))
    ]
    labels = create_small_df(spark, label_rows, "doc_id long, quality int")
    return QualityModel.fit(
        with_conflicting_columns(documents(spark, texts)), labels, dimensions=16
    )


def test_batched_voting_matches_per_vector_reference(model):
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(300, 16)))
    for vector, score in zip(vectors, model.vote(vectors), strict=True):
        nearest = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[
            : model.neighbours
        ]
        votes = [
            (cosine / (1.01 - cosine), label) for cosine, label in nearest if cosine > 0
        ]
        total_weight = sum(weight for weight, _ in votes) or 1
        assert score == pytest.approx(
            sum(weight * label for weight, label in votes) / total_weight, abs=1e-8
        )


def test_vote_includes_all_ties_for_kth_neighbour(model):
    tied_model = QualityModel(
        model.space,
        np.array([[1.0, 0]] * 4 + [[0, 1.0]]),
        np.array([1, 0, 0, 0, 1]),
        neighbours=1,
    )
    assert list(tied_model.vote(np.array([[1.0, 0], [-1.0, 0]]))) == [0.25, 0]


def test_separates_unseen_prose_from_low_quality_text(model):
    rng = random.Random(3)
    scores = model.vote(
        model.space.embed(
            pa.array(
                [
                    make_prose(rng, 30),
                    make_prose(rng, 900),
                    *make_low_quality_texts(rng),
                ]
            )
        )
    )
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.1


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = QualityModel.load(spark, str(tmp_path))
    texts = pa.array([make_prose(random.Random(4), 50), "A | B!!", ""])
    assert np.array_equal(loaded.space.embed(texts), model.space.embed(texts))
    assert np.array_equal(loaded.vote(model.vectors), model.vote(model.vectors))
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="holds a quality model"):
        recipe.TOXICITY.model.load(spark, str(tmp_path))


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, *[1] * len(EDGE_CASE_TEXTS)])
    )
    scored_df = model.score(docs)
    scores = [row["score"] for row in records(scored_df)]
    assert scored_df.columns == docs.columns and len(scores) == len(EDGE_CASE_TEXTS)
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
        and scores[-2] == scores[-3]
    )
    assert values(model.score(documents(spark, [None])), "score") == [0]
    assert records(model.score(documents(spark, []))) == []


@pytest.mark.parametrize(
    "classifier, folds, fold", [(recipe.QUALITY, 5, 0), (recipe.TOXICITY, 3, 1)]
)
def test_held_out_labels_are_excluded_from_training(
    spark, data_root, monkeypatch, classifier, folds, fold
):
    corpus = Corpus(spark, str(data_root / "sf0.001"))
    monkeypatch.setattr(
        classifier.model, "fit", lambda docs, labels: values(labels, "doc_id")
    )
    labelled_ids = values(corpus.labels, "doc_id")
    assert classifier.fit(corpus) == [
        doc_id
        for doc_id in labelled_ids
        if zlib.crc32(str(doc_id).encode()) % folds != fold
    ]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    held_out = collect_held_out_examples(
        queries.quality_scores(spark, corpus_dir), Corpus(spark, corpus_dir).labels
    )
    assert (
        held_out.score.between(0, 1).all()
        and (held_out.predicted == (held_out.score >= 0.3)).all()
    )
    assert (
        held_out.predicted[held_out.quality == 1].mean() > 0.99
        and held_out.predicted[held_out.quality == 0].mean() < 0.05
    )
