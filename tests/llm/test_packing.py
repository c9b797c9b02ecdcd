"""Tests for tokenization and sequence packing: lossless round trips and bin-packing bounds against the exact optimum."""

from __future__ import annotations

import collections
import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelpulse.llm import packing, tokens
from reelpulse.llm.bins import best_fit_decreasing, compute_lower_bound
from tests.llm.support import create_documents_df, random_text
from tests.support import assert_same_rows, rows_of

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
TEXTS = [
    None,
    "",
    " \n",
    "It's 1,000 É é ́x ΑΣ 温度 😀\x1c\x00",
    "a<|endoftext|>b <|endoftext|>",
    "x" * 3000,
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins(remaining: tuple[int, ...], free_space: int) -> int:
        choices = [
            (length, remaining[:i] + remaining[i + 1 :])
            for i, length in enumerate(remaining)
        ]
        bin_counts = [
            (
                min_bins(rest, free_space - size)
                if size <= free_space
                else 1 + min_bins(rest, capacity - size)
            )
            for size, rest in choices
        ]
        return min(bin_counts, default=0)

    return min_bins(tuple(sorted(lengths)), 0)


def assert_gapless(packed: list, capacity: int) -> int:
    sequence_lengths = collections.Counter()
    for row in sorted(packed, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_optimum_is_between_lower_bound_and_best_fit():
    rng = random.Random(6)
    for _ in range(400):
        capacity = rng.randint(1, 40)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        bins = best_fit_decreasing(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        optimum = optimal_bin_count(list(lengths), capacity)
        assert (
            lengths.sum() / capacity
            <= compute_lower_bound(lengths, capacity)
            <= optimum
            <= bins.max() + 1
        )


def test_dual_feasible_bound_is_tighter_than_total_length_bound():
    assert compute_lower_bound(np.full(100, 34), 100) == 50
    assert compute_lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_best_fit_prefers_tightest_bin_over_first_bin():
    assert best_fit_decreasing(np.array([14, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize(
    ("name", "word_wise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, name, word_wise):
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [
        *TEXTS,
        *[random_text(rng, count, 50) for count in range(40)],
        "a " * 63,
        "a " * 64,
        random_text(rng, 5_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    pieces = tokens.tokenize_and_split(
        create_documents_df(spark, rows), tokenizer_file(name), 0, 64, word_wise
    )
    actual = []
    for _, length, ids, parts in rows_of(
        packing.assemble_sequences(packing.pack(pieces, 64))
    ):
        ids = np.frombuffer(ids, tokens.ID_TYPE).tolist()
        assert len(ids) == length <= 64
        actual += [
            (part["doc_id"], part["piece"], ids[part["offset"] :][: part["length"]])
            for part in parts
        ]
    assert_same_rows(actual, expected)


def test_word_encoder_matches_tokenizer_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 30)
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = tokens._CachingWordEncoder(tokenizer.to_str())
    assert encoder._has_shortcut
    for text in [
        "".join(rng.choices("abSÉßµª'.,!1 \u0301  ", k=300)) for _ in range(60)
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_word_wise_mode_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        tokens.tokenize_and_split(
            create_documents_df(spark, []),
            tokenizer_file("byte_bpe_50k.json"),
            0,
            word_wise=True,
        )


def test_exchange_rounds_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    rng = random.Random(9)
    rows = [(doc_id, 0, rng.randint(15, 60)) for doc_id in range(1200)]
    baseline, exchanged = (
        packing.pack(
            create_documents_df(spark, rows, PIECES_SCHEMA), 100, 40, rounds
        ).collect()
        for rounds in (0, 2)
    )
    assert assert_gapless(exchanged, 100) < assert_gapless(baseline, 100)
    assert_same_rows([row[:3] for row in exchanged], rows)
    optimal_rows = {
        row for row in baseline if row.partition_sequences == row.partition_bound
    }
    assert optimal_rows and optimal_rows < set(exchanged)
    sequence_counts = collections.Counter(
        partition
        for partition, _ in {(row.partition, row.sequence_id) for row in exchanged}
    )
    assert all(
        row.partition_bound <= row.partition_sequences == sequence_counts[row.partition]
        for row in exchanged
    )


def test_duplicate_rows_spread_across_partitions_and_null_length_counts_as_zero(spark):
    rows = [*[(None, 0, 5)] * 600, (1, None, None)]
    packed = packing.pack(
        create_documents_df(spark, rows, PIECES_SCHEMA).withColumnRenamed(
            "score", "offset"
        ),
        10,
        100,
    ).collect()
    assert len(packed) == 601 and assert_gapless(packed, 10) < 310
    assert max(collections.Counter(row.partition for row in packed).values()) < 150


def test_pack_accepts_empty_table_and_rejects_oversized_piece(spark):
    assert (
        rows_of(
            packing.pack(
                tokens.tokenize_and_split(
                    create_documents_df(spark, []),
                    tokenizer_file("word_bpe_49k.json"),
                    0,
                )
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="outside 0 to 10"):
        packing.pack(create_documents_df(spark, [(1, 0, 11)], PIECES_SCHEMA), 10)
