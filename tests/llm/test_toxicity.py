"""Tests for the toxicity model on unseen texts. The toxic terms are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_held_out_examples,
    make_prose,
    records,
    with_conflicting_columns,
)
from tests.records import values
from vialtrace.llm import queries
from vialtrace.llm.corpus import Corpus
from vialtrace.llm.lexicon import FULL_VIEW, Lexicon
from vialtrace.llm.sampling import labelled_sample
from vialtrace.llm.toxicity import ToxicityModel, extract_text_features
from vialtrace.runtime import create_small_df


def labels(spark, pairs):
    return create_small_df(
        spark,
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in pairs],
        "doc_id long, toxic int",
    )


def make_toxic_text(rng: random.Random, suffixes: list[str]) -> str:
    return " ".join(
        f"{make_prose(rng, rng.randint(5, 40))} grub{suffix}"
        for suffix in rng.sample(suffixes, 3)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    texts = [make_toxic_text(rng, SYLLABLES) for _ in range(80)] + [
        make_prose(rng, rng.randint(15, 120)) for _ in range(320)
    ]
    texts += EDGE_CASE_TEXTS
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 80)) for doc_id in range(len(texts))]
    )
    return ToxicityModel.fit(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(labels_df),
        trees=5,
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array(["grub", "snark$"]),
        np.array([[0.0] + [0.8] * 5, [0.5] * 6, [0.0] * 6]),
    )
    texts = pa.array(["YOU big,GRUBLING!! a sn4rk snarky you", "grub", "grub", ""])
    features = extract_text_features(
        texts, lexicon, np.array([FULL_VIEW, FULL_VIEW, 0, FULL_VIEW])
    )
    expected = {
        "density_0.45": 2 / 7,
        "density_0.7": 1 / 7,
        "weight_1": 0.8,
        "weight_2": 0.5,
        "weight_3": 0,
        "second_person": 2 / 7,
        "second_person_proximity": 0.8**2 / 2 + 0.5**2 / 2,
        "capitals": 2 / 7,
        "punctuation": 3 / 7,
        "exclamations": 2 / 7,
        "obfuscation": 1 / 7,
    }
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)
    assert (
        features["weight_1"][1] == 0.8 and features["second_person_proximity"][1] == 0
    )
    assert not any(column[2:].any() for column in features.values())


def test_detects_unseen_and_obfuscated_forms_of_learned_stem(spark, model):
    rng = random.Random(2)
    toxic_texts = [
        make_toxic_text(rng, ["ox", "ux", "ix"]),
        make_toxic_text(rng, SYLLABLES).replace("grub", "G.r.u.b"),
    ]
    scores = [
        row["score"]
        for row in records(
            model.score(documents(spark, [*toxic_texts, make_prose(rng, 60)]))
        )
    ]
    assert min(scores[:2]) >= 0.7 and scores[2] < 0.1


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs_df = documents(
        spark,
        [
            make_toxic_text(random.Random(3), SYLLABLES),
            make_prose(random.Random(4), 50),
            None,
        ],
    )
    for name, fitted_model in {
        "learned": model,
        "constant": ToxicityModel(0.25),
    }.items():
        fitted_model.save(spark, f"{tmp_path}/{name}")
        assert records(
            ToxicityModel.load(spark, f"{tmp_path}/{name}").score(docs_df)
        ) == records(fitted_model.score(docs_df))


def test_calibration_is_non_decreasing(model):
    assert (np.diff(model.calibration.predictions.toArray()) >= 0).all()


def test_edge_case_rows_score_as_non_toxic(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, *[1] * len(EDGE_CASE_TEXTS)])
    )
    rows = records(model.score(docs_df))
    assert [row["text"] for row in rows] == EDGE_CASE_TEXTS and set(rows[0]) == set(
        docs_df.columns
    )
    assert all(
        0 <= row["score"] < 0.3 and row["features"] == row["odd.name"] == "mine"
        for row in rows
    )
    assert values(model.score(documents(spark, [None])), "score") == [rows[0]["score"]]
    assert records(model.score(documents(spark, []))) == []


def test_single_class_training_data_falls_back_to_base_rate(spark):
    docs_df = documents(spark, ["a", "b"])
    assert values(
        ToxicityModel.fit(docs_df, labels(spark, [(0, 1)])).score(docs_df), "score"
    ) == [1.0, 1.0]


def test_fit_succeeds_with_uninformative_features(spark):
    docs_df = documents(spark, list("abcdefgh"))
    model = ToxicityModel.fit(
        docs_df, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(8)]), trees=1
    )
    assert all(0 <= score <= 1 for score in values(model.score(docs_df), "score"))


def test_labelled_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs_df = documents(
        spark, ["a", "b", "c", "d", "d", "e", "f", "g"], [0, 1, 2, 3, 4, 5, 6, None]
    )
    labels_df = labels(
        spark,
        [
            (0, 1),
            (0, 1),
            (1, 0),
            (1, 1),
            (2, None),
            (3, 0),
            (4, 0),
            (5, 7),
            (None, 1),
            (99, 1),
        ],
    )
    assert values(
        labelled_sample(docs_df, labels_df, "toxic", 9, "doc_id", "text"), "*"
    ) == [("a", 1), ("d", 0)]
    assert (
        labelled_sample(docs_df, labels_df, "toxic", 1, "doc_id", "text").count() == 1
    )


def test_held_out_accuracy_on_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out = collect_held_out_examples(
        queries.toxicity_scores(spark, data_dir), Corpus(spark, data_dir).labels
    )
    assert (
        held_out.score.between(0, 1).all()
        and (held_out.predicted == (held_out.score >= 0.7)).all()
    )
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.85
        and held_out.predicted[held_out.toxic == 0].mean() < 0.005
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
