"""Tests for soft-membership data mixing: classification of held-out texts and sampling rates against token targets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from reelpulse.llm import domains, mixing
from tests.llm.support import create_documents_df, pad_expected_rows
from tests.support import assert_same_rows, create_df, rows_of

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, domain string"
DOMAINS = ["art", "law", "sea"]


def random_domain_text(rng: random.Random, *domain_names: str) -> str:
    return " ".join(
        f"{name}{rng.randrange(30)}"
        for _ in range(rng.randint(20, 60))
        for name in domain_names
    )


def make_corpus(size: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    doc_domains = rng.choices(
        [["art"], ["law"], ["sea"], ["art", "sea"]], [12, 4, 2, 2], k=size
    )
    sources = ["big"] * 5 + ["small", None]
    return [
        (doc_id, random_domain_text(rng, *names), rng.choice(sources))
        for doc_id, names in enumerate(doc_domains)
    ]


def expected_tokens(mixture: mixing.Mixture) -> tuple[np.ndarray, dict]:
    rates = mixture.rates.toPandas().fillna({"source": "none"})
    tokens = rates.rate * rates.n_tokens
    return (
        tokens.to_numpy() @ np.stack(rates.posterior),
        tokens.groupby(rates.source).sum().to_dict(),
    )


@pytest.fixture(scope="module")
def classifier(spark) -> domains.DomainClassifier:
    rng = random.Random(1)
    labels = [(doc_id, DOMAINS[doc_id % 3]) for doc_id in range(90)]
    docs = create_documents_df(
        spark, [(doc_id, random_domain_text(rng, domain)) for doc_id, domain in labels]
    )
    return domains.train(
        docs,
        create_df(
            spark,
            [*labels, labels[0], (None, "art"), (1, None), (999, "absent")],
            LABELS_SCHEMA,
        ),
    )


def test_classifies_single_domain_texts_and_splits_posterior_for_mixed_texts(
    spark, classifier
):
    rng = random.Random(2)
    texts = [random_domain_text(rng, domain) for domain in DOMAINS]
    texts += [
        random_domain_text(rng, "art", "sea"),
        random_domain_text(rng, "law") * 9_000,
        None,
    ]
    classified = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", classifier.classify("text")["posterior"]
    )
    posteriors = np.array([posterior for _, posterior in sorted(rows_of(classified))])
    assert classifier.domains == DOMAINS and posteriors.sum(axis=1) == pytest.approx(1)
    assert (
        posteriors[[0, 1, 2, 4], [0, 1, 2, 1]].min() > 0.9
        and posteriors[3, [0, 2]].min() > 0.2
    )


def test_expected_tokens_meet_both_domain_and_source_targets(spark, classifier):
    docs = create_documents_df(spark, make_corpus(600, 3), SOURCED_DOCS_SCHEMA)
    weights = {"art": 2, "law": 1, "sea": 1, "absent": 9}, {
        "big": 2,
        "small": 1,
        None: 1,
    }
    mixture = mixing.fit_mixture(
        docs, classifier, *weights, total_tokens=20_000, max_rate=1.75
    )
    by_domain, by_source = expected_tokens(mixture)
    assert by_domain == pytest.approx([10_000, 5_000, 5_000], rel=0.005)
    assert by_source == pytest.approx(
        {"big": 10_000, "small": 5_000, "none": 5_000}, rel=0.005
    )
    assert [target.expected for target in mixture.domains] == pytest.approx(by_domain)

    rates = mixture.rates.toPandas()
    assert (
        rates.rate.between(0, 1.75).all()
        and rates.rate.max() > 1.7
        and (abs(rates.copies - rates.rate) < 1).all()
    )
    assert (rates.copies * rates.n_tokens).sum() == pytest.approx(20_000, rel=0.1)


def test_sample_repeats_rows_by_copy_count_and_excludes_empty_docs(spark, classifier):
    rows = [
        *make_corpus(60, 4),
        (70, None, "big"),
        (71, "", None),
        *[(None, "sea1 sea2", "small")] * 2,
    ]
    docs = create_documents_df(spark, rows, SOURCED_DOCS_SCHEMA)
    mixture = mixing.fit_mixture(
        docs,
        classifier,
        mixing.make_temperature_weights(0),
        mixing.make_temperature_weights(0.5),
        max_rate=9,
    )
    copies = dict(rows_of(mixture.rates.select("doc_id", "copies")))
    assert copies[70] == copies[71] == 0 and max(copies.values()) > 1
    assert_same_rows(
        mixture.sample(docs),
        pad_expected_rows([row for row in rows for _ in range(copies[row[0]])]),
    )
    by_domain, _ = expected_tokens(mixture)
    assert by_domain == pytest.approx(by_domain.mean(), rel=0.01)


def test_unreachable_token_target_samples_all_docs(spark, classifier):
    docs = create_documents_df(spark, make_corpus(100, 5), SOURCED_DOCS_SCHEMA)
    mixture = mixing.fit_mixture(
        docs,
        classifier,
        mixing.make_temperature_weights(1),
        total_tokens=1e9,
        max_steps=2,
    )
    assert rows_of(mixture.rates.select("rate").distinct()) == [(1.0,)]


def test_tiny_source_is_fully_sampled_without_shrinking_corpus(spark, classifier):
    docs = create_documents_df(
        spark, [*make_corpus(200, 6), (999, "law1", "tiny")], SOURCED_DOCS_SCHEMA
    )
    mixture = mixing.fit_mixture(
        docs,
        classifier,
        mixing.make_temperature_weights(1),
        mixing.make_temperature_weights(0.8),
    )
    sources = {target.name: target for target in mixture.sources.collect()}
    assert (
        sources["tiny"].expected
        == sources["tiny"].available
        == 1
        < sources["tiny"].wanted
    )
    assert all(
        target.expected == pytest.approx(target.wanted, abs=30)
        for target in sources.values()
    )
    assert sum(
        target.wanted - target.available / 2 for target in sources.values()
    ) == pytest.approx(0, abs=1e-6)


def test_meets_per_source_targets_with_many_small_sources(spark, classifier):
    rng = random.Random(7)
    sources = [
        f"site{rng.randrange(300)}" if doc_id % 3 else "hot" for doc_id in range(1500)
    ]
    rows = [
        (doc_id, text, sources[doc_id])
        for doc_id, text, _ in make_corpus(len(sources), 7)
    ]
    weights = mixing.make_temperature_weights(0.9), mixing.make_temperature_weights(0.5)
    mixture = mixing.fit_mixture(
        create_documents_df(spark, rows, SOURCED_DOCS_SCHEMA),
        classifier,
        *weights,
        30_000,
        max_rate=9,
    )
    available_tokens = Counter()
    for _, text, source in rows:
        available_tokens[source] += len(text.split())
    tokens_per_weight = 30_000 / sum(
        tokens**0.5 for tokens in available_tokens.values()
    )
    target_tokens = {
        source: tokens_per_weight * tokens**0.5
        for source, tokens in available_tokens.items()
    }
    by_domain, by_source = expected_tokens(mixture)
    assert len(target_tokens) > 250 and by_source == pytest.approx(
        target_tokens, rel=0.02
    )
    assert by_domain == pytest.approx(
        [target.wanted for target in mixture.domains], rel=0.005
    )
    assert dict(rows_of(mixture.sources.select("name", "expected"))) == pytest.approx(
        by_source
    )


def test_source_without_tokens_gets_zero_rates_and_its_weight_is_redistributed(
    spark, classifier
):
    docs = create_documents_df(
        spark,
        [(1, "art1 art2", "full"), (2, None, "hollow"), (3, " ", "hollow")],
        SOURCED_DOCS_SCHEMA,
    )
    mixture = mixing.fit_mixture(
        docs, classifier, mixing.make_temperature_weights(1), {"full": 1, "hollow": 5}
    )
    assert dict(rows_of(mixture.rates.select("doc_id", "rate"))) == pytest.approx(
        {1: 1, 2: 0, 3: 0}
    )


@pytest.mark.parametrize(
    "weights",
    [{"big": -1, "small": 2}, {"absent": 1}, {"big": float("nan"), "small": 1}],
)
def test_rejects_invalid_source_weights(spark, classifier, weights):
    with pytest.raises(ValueError, match="one source with tokens"):
        mixing.fit_mixture(
            create_documents_df(spark, make_corpus(30, 8), SOURCED_DOCS_SCHEMA),
            classifier,
            mixing.make_temperature_weights(1),
            weights,
        )


def test_empty_tables(spark):
    unlabelled_classifier = domains.train(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    docs = create_documents_df(spark, [], SOURCED_DOCS_SCHEMA)
    assert unlabelled_classifier.domains == [domains.UNLABELLED]
    assert (
        rows_of(
            mixing.fit_mixture(
                docs,
                unlabelled_classifier,
                mixing.make_temperature_weights(0.5),
                mixing.make_temperature_weights(0.5),
            ).sample(docs)
        )
        == []
    )
