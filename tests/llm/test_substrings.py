"""Tests for substring deduplication against a brute-force reference that indexes every word window."""

from __future__ import annotations

import random
from unittest import mock

import pytest

from reelpulse.llm import substrings
from tests.llm.support import create_documents_df, pad_expected_rows, random_text, words
from tests.support import assert_same_rows, rows_of


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(tokens) - length + 1):
            first_doc_by_window.setdefault(
                tuple(tokens[start : start + length]), doc_id
            )
    results = []
    for doc_id, tokens in tokenized_docs:
        starts = range(len(tokens) - length + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_window[tuple(tokens[start : start + length])] < doc_id
        ]
        removed_indices = {
            i for start in duplicate_starts for i in range(start, start + length)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_indices),
                [word for i, word in enumerate(tokens) if i not in removed_indices],
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    deduped_df = substrings.remove_duplicate_spans(
        create_documents_df(spark, rows), length, **options
    )
    actual = rows_of(
        deduped_df.select("row.doc_id", "n_words", "n_removed", "kept_text")
    )
    assert_same_rows(
        [(*row[:3], (row[3] or "").encode().split()) for row in actual],
        brute_force_substring_dedup(rows, length),
    )


def test_matches_brute_force_on_duplicate_passages_and_edge_cases(spark):
    rng = random.Random(1)
    passage = words(rng, 120)
    long_text = random_text(rng, 150_000)
    rows = [
        (size, " ".join(words(rng, size % 4) + passage[:size] + words(rng, 9)))
        for size in range(47, 54)
    ]
    rows += [
        (doc_id, "\t\n ".join(passage[doc_id % 50 :])) for doc_id in range(100, 400)
    ]
    rows += [
        (-5, long_text),
        (7, long_text[4000:900_000]),
        (8, "é " + "x" * 99 + " again" * 200),
        (9, "again " * 50),
    ]
    rows += [(10, None), (11, ""), (12, " \n"), (None, " ".join(passage)), (None, None)]
    rows += [
        (13, duplicate := random_text(rng, 60)),
        (13, duplicate),
        (13, f"also {duplicate}"),
        (14, duplicate),
        (14, duplicate),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(("length", "shortest"), [(11, 2), (9, 9)])
def test_two_word_vocabulary_where_short_windows_always_repeat(spark, length, shortest):
    rng = random.Random(2)
    rows = [(doc_id, random_text(rng, rng.randrange(50), 2)) for doc_id in range(60)]
    assert_matches_brute_force(spark, rows, length, shortest=shortest)


def test_preserves_whitespace_and_extra_columns_and_drops_fully_duplicated_docs(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b c\ty\tz \n"),
        (3, "a\nb\nc"),
        (4, "end  a b c "),
        (5, None),
        (6, ""),
    ]
    expected = [rows[0], (2, " x\n\ny\tz \n"), (4, "end"), *rows[4:]]
    assert_same_rows(
        substrings.deduplicate_substrings(create_documents_df(spark, rows), 3),
        pad_expected_rows(expected),
    )


def test_window_lengths_double_and_search_stops_when_no_candidates_remain(spark):
    assert substrings.compute_window_lengths(50) == [
        13,
        25,
        50,
    ] and substrings.compute_window_lengths(64, 8) == [8, 16, 32, 64]
    rng = random.Random(3)
    docs = create_documents_df(
        spark, [(doc_id, random_text(rng, 500)) for doc_id in range(4)]
    )
    with mock.patch.object(
        substrings, "_repeated_seeds", wraps=substrings._repeated_seeds
    ) as repeated_seeds_spy:
        assert rows_of(substrings.find_duplicate_spans(docs, 400)) == []
    assert repeated_seeds_spy.call_count == 1


def test_empty_table(spark):
    assert (
        rows_of(substrings.deduplicate_substrings(create_documents_df(spark, []))) == []
    )
