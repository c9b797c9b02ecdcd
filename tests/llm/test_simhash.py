"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from reelpulse.llm import simhash
from tests.llm.support import create_documents_df, pad_expected_rows, random_text, words
from tests.support import assert_same_rows, create_df, rows_of


def compute_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_near_duplicate_pairs(fingerprints) -> list[tuple[int, int]]:
    pairs = itertools.combinations(sorted(set(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: node for node in nodes}
    while any(components[src] != components[dst] for src, dst in edges):
        for src, dst in edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_every_combination_of_differing_bits(radius):
    differences = np.array(
        [
            sum(bits)
            for bits in itertools.combinations([1 << bit for bit in range(64)], radius)
        ],
        np.uint64,
    )
    masks = np.array(simhash.build_covering_masks(radius)).view(np.uint64)
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize("block_size", [simhash.BLOCK_SIZE, 1])
def test_spanning_edges_match_brute_force_components_for_any_block_size(
    spark, block_size
):
    rng, fingerprints = random.Random(4), set()
    for bit_width, size in (9, 400), (64, 60), (64, 60), (64, 60):
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            cluster.append(
                rng.choice(cluster)
                ^ sum(
                    1 << bit for bit in rng.sample(range(bit_width), rng.choice([4, 5]))
                )
            )
        fingerprints |= set(map(signed, cluster))
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = rows_of(simhash.find_spanning_edges(fingerprints_df, block_size=block_size))
    pairs = find_near_duplicate_pairs(fingerprints)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    ) and len(edges) < 2 * len(fingerprints) < len(pairs)


def test_dedup_handles_transitive_matches_exact_duplicates_and_edge_cases(spark):
    rng = random.Random(5)
    edited_words, rows = words(rng, 400), []
    for i in range(40, 0, -1):
        edited_words[rng.randrange(400)] = "edit"
        rows.append((i, " ".join(edited_words)))
    rows += [(i, "The same Few\twords É") for i in range(100, 400)] + [
        (99, "the same few words É")
    ]
    rows += [
        (50, "the same few words é"),
        (51, "two words"),
        (52, "a b c d e"),
        (53, random_text(rng, 70_000)),
    ]
    rows += [
        (60, None),
        (61, ""),
        (None, " "),
        (None, "nameless"),
        (70, "twice"),
        (70, "twice"),
        (70, "other"),
    ]
    fingerprints = {text: compute_simhash(text) for text in {text for _, text in rows}}
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values())
    )
    canonical_rows = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        canonical_rows.setdefault(components[fingerprints[row[1]]], row)
    assert len(canonical_rows) < 20

    docs = create_documents_df(spark, rows)
    expected = [
        (doc_id, fingerprints[text], canonical_rows[components[fingerprints[text]]][0])
        for doc_id, text in rows
    ]
    assert_same_rows(simhash.find_near_duplicates(docs), expected)
    assert_same_rows(
        simhash.without_near_duplicates(docs),
        pad_expected_rows(list(canonical_rows.values())),
    )


def test_empty_table(spark):
    assert (
        rows_of(simhash.without_near_duplicates(create_documents_df(spark, []))) == []
    )
