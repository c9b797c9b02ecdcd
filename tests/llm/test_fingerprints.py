"""Test scaled sketches against exact shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelpulse.llm import fingerprints
from reelpulse.llm.fingerprints import (
    fingerprint_to_hex,
    estimate_containment,
    fingerprint,
    merge_fingerprints,
    estimate_jaccard_similarity,
)
from tests.llm.support import create_documents_df, random_text, words
from tests.support import assert_same_rows, create_df, rows_of


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def fingerprint_pairs(spark, pairs: list[tuple], **options):
    texts = create_df(spark, pairs, "one string, other string")
    return texts.select(
        *[fingerprint(F.col(name), **options).alias(name) for name in texts.columns]
    )


def compute_similarities(
    spark, pairs: list[tuple], **options
) -> list[tuple[float, float]]:
    left, right = F.col("one"), F.col("other")
    return rows_of(
        fingerprint_pairs(spark, pairs, **options).select(
            estimate_jaccard_similarity(left, right), estimate_containment(left, right)
        )
    )


def test_similarities_are_exact_when_sketch_keeps_all_hashes(spark):
    rng = random.Random(1)
    pairs = [
        (
            random_text(rng, rng.randint(1, 40), 2),
            random_text(rng, rng.randint(1, 40), 2),
        )
        for _ in range(100)
    ]
    shingle_sets = [tuple(map(shingles, pair)) for pair in pairs]
    assert compute_similarities(spark, pairs, fraction=1) == [
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets
    ]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    rng = random.Random(2)
    book_tokens = words(rng, 200_000)
    excerpt = " ".join(book_tokens[-2000:])
    half_overlap = " ".join(book_tokens[:2000] + words(rng, 2000))
    similarities = compute_similarities(
        spark,
        [
            (query, " ".join(book_tokens))
            for query in (excerpt, half_overlap, random_text(rng, 2000))
        ],
    )
    assert [containment for _, containment in similarities] == [
        1,
        pytest.approx(0.5, abs=0.08),
        0,
    ]
    assert similarities[0][0] == pytest.approx(0.01, abs=0.003)


def test_sketch_keeps_only_hashes_below_threshold_and_merges_by_union(spark):
    tokens = words(random.Random(3), 4000)
    full_text = " ".join(tokens)
    halves = (" ".join(tokens[:2004]), " ".join(tokens[2000:]))
    [(all_hashes,)] = rows_of(
        fingerprint_pairs(spark, [(full_text, "")], fraction=1).select("one.hashes")
    )
    [(merged_hashes,)] = rows_of(
        fingerprint_pairs(spark, [halves]).select(
            merge_fingerprints(F.col("one"), F.col("other"))["hashes"]
        )
    )
    assert merged_hashes == [
        value
        for value in all_hashes
        if value + 2**63 < 2**64 * fingerprints.SKETCH_FRACTION
    ]
    assert len(merged_hashes) == pytest.approx(500, rel=0.2)


def test_texts_with_empty_sketches_match_only_if_tokens_are_equal(spark):
    pairs = [(None, " \n"), ("a  b", "a\tb"), ("a b", "a c"), ("", "a")]
    assert compute_similarities(spark, pairs, fraction=1e-9) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]
    hex_matches = fingerprint_pairs(spark, pairs, fraction=1e-9).select(
        fingerprint_to_hex(F.col("one")) == fingerprint_to_hex(F.col("other"))
    )
    assert rows_of(hex_matches) == [(True,), (True,), (False,), (False,)]


def test_corpus_containment_runs_without_python_udfs(spark, capsys):
    sketch = fingerprints.build_corpus_sketch(
        create_documents_df(spark, [(1, "a b c"), (2, "c d"), (3, None)]), 2, 1
    )
    rows = [(1, "b c d e"), (1, "b c d e"), (None, "a b"), (2, None)]
    containment = fingerprints.estimate_corpus_containment(
        create_documents_df(spark, rows), sketch, 2, 1
    )
    assert_same_rows(containment, [(1, 3, 2 / 3), (None, 1, 1.0), (2, 0, None)])
    sketch.explain()
    containment.explain()
    assert "Python" not in capsys.readouterr().out
    assert (
        rows_of(
            fingerprints.estimate_corpus_containment(
                create_documents_df(spark, []), sketch
            )
        )
        == []
    )


def test_shingle_shared_by_all_documents_and_both_sketches_counts_once(spark):
    left_sketch, right_sketch = (
        fingerprints.build_corpus_sketch(create_documents_df(spark, [(1, text)]), 2, 1)
        for text in ("a b c", "x a b")
    )
    rows = [
        *((doc_id, f"a b own{doc_id}") for doc_id in range(300)),
        (300, "nothing shared"),
    ]
    containment = fingerprints.estimate_corpus_containment(
        create_documents_df(spark, rows), left_sketch.union(right_sketch), 2, 1
    )
    assert_same_rows(
        containment, [*((doc_id, 2, 0.5) for doc_id in range(300)), (300, 1, 0.0)]
    )
