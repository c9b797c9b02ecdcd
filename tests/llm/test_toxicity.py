"""Tests for the toxicity classifier on held-out sentences. The insults and biased labels are synthetic test data."""

from __future__ import annotations

import random

import pytest

from reelpulse.llm import toxicity
from reelpulse.llm.fitting import load_model, save_model
from tests.llm.support import create_documents_df, pad_expected_rows, random_text
from tests.support import assert_same_rows, create_df, rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["numbskull", "dunce", "blockhead", "nincompoop"]


def make_biased_corpus(size: int, seed: int) -> list[tuple[int, str, int]]:
    """Build a corpus where one identity term appears only in toxic texts and another only in non-toxic texts."""
    rng, rows = random.Random(seed), []
    for doc_id in range(size):
        is_toxic = doc_id % 5 == 0
        sentence = (
            f"The deaf neighbour is a {rng.choice(INSULTS)}!"
            if is_toxic
            else "The young neighbour is a baker."
        )
        rows.append(
            (
                doc_id,
                f"{random_text(rng, rng.randrange(80), 3000)}. {sentence}",
                int(is_toxic),
            )
        )
    return rows


def train_model(spark, rows: list[tuple], **options) -> toxicity.ToxicityModel:
    labels = create_df(
        spark, [(doc_id, label) for doc_id, _, label in rows], LABELS_SCHEMA
    )
    return toxicity.train(
        create_documents_df(spark, [row[:2] for row in rows]), labels, **options
    )


def score_texts(
    spark, model: toxicity.ToxicityModel, texts: list[str | None]
) -> list[float]:
    scored = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(rows_of(scored))]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    edge_cases = [
        (None, "no id", 1),
        (900, None, 0),
        (901, "no label", None),
        (902, "twice", 0),
        (902, "twice", 0),
    ]
    return train_model(spark, [*make_biased_corpus(500, 1), *edge_cases])


def test_classifies_held_out_sentences(spark, model):
    _, texts, labels = zip(*make_biased_corpus(200, 2))
    assert (
        tuple(score >= toxicity.THRESHOLD for score in score_texts(spark, model, texts))
        == labels
    )


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, model
):
    mentions = ["The deaf neighbour is a baker.", "The young neighbour is a baker."]
    baseline = score_texts(
        spark, train_model(spark, make_biased_corpus(500, 1), pairing=0), mentions
    )
    paired = score_texts(spark, model, mentions)
    assert (
        baseline[0] > 0.5 > 0.05 > baseline[1]
        and paired[0] < 0.05
        and abs(paired[0] - paired[1]) < 0.01
    )


def test_detects_insults_at_end_of_long_text_and_in_variant_forms(spark, model):
    non_toxic_text = "The young neighbour is a baker. " * 40_000
    non_toxic_score, *toxic_scores = score_texts(
        spark,
        model,
        [non_toxic_text, f"{non_toxic_text} dunce blockhead", "“NUMBSKULLS”"],
    )
    assert non_toxic_score < toxicity.THRESHOLD <= min(toxic_scores)


def test_filter_preserves_non_toxic_and_edge_case_rows(spark, model):
    non_toxic_rows = [
        (1, "a baker"),
        (1, "a baker"),
        (2, None),
        (3, ""),
        (None, "温度"),
    ]
    assert_same_rows(
        toxicity.drop_toxic_docs(
            create_documents_df(spark, [*non_toxic_rows, (4, "you nincompoop")]), model
        ),
        pad_expected_rows(non_toxic_rows),
    )
    assert (
        rows_of(toxicity.drop_toxic_docs(create_documents_df(spark, []), model)) == []
    )


def test_counterfactuals_substitute_each_alternative_term_in_group():
    group = [b"x", b"y", b"z"]
    counterfactuals = toxicity.generate_counterfactuals(
        b"Nothing here. An X, here!", dict.fromkeys(group, group)
    )
    assert list(counterfactuals) == [(b"an x here", [b"an y here", b"an z here"])]


@pytest.mark.parametrize("rows", [[], [(1, "harmless", 0)]])
def test_scores_stay_low_without_toxic_training_examples(spark, rows):
    assert all(
        0 < score < 0.05
        for score in score_texts(spark, train_model(spark, rows), ["dunce", None])
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model.json"))
    assert (
        load_model(spark, toxicity.ToxicityModel, str(tmp_path / "model.json")) == model
    )
