"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are bucketed under a family of bit masks, built so that any set of up to ``radius`` bits is cleared by at
least one mask. Every pair within the radius therefore shares a bucket in some table, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.batches import map_texts
from reelpulse.llm.rows import document_key, to_keyed_rows
from reelpulse.operators.components import label_components
from reelpulse.operators.joins import join_lookup
from reelpulse.operators.ranking import first_per_group
from reelpulse.sources.scratch import Workspace, stage

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
BLOCK_SIZE = 1024
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text that is null or has no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text,
        lambda texts: pa.array(
            [_compute_simhash(doc_text, shingle_words) for doc_text in texts],
            pa.int64(),
        ),
        "long",
    )


def build_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Build ``2^(radius + 1) - 1`` signed 64-bit masks such that any ``radius`` bits are all zero in at least one.

    Each bit is assigned a non-zero vector over GF(2) in ``radius + 1`` dimensions. Each mask holds the dot products of
    one non-zero vector with those bit vectors. For any ``radius`` of them, some non-zero vector is orthogonal to all.
    """
    if radius < 0:
        raise ValueError("the radius cannot be negative")
    vectors = range(1, 2 << radius)
    bit_vectors = np.resize(
        np.random.default_rng(seed).permutation(vectors), FINGERPRINT_BITS
    )
    return [
        _pack_int64(np.bitwise_count(bit_vectors & vector) % 2 == 1)
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(node, lower)`` edges spanning each component of distinct, near-duplicate ``fingerprint`` values.

    Each task holds at most about two ``block_size`` blocks of a bucket, and no pair is missed. Tasks emit a spanning
    forest of the matching pairs they find rather than every pair.
    """
    with Workspace() as work:
        tiles = _build_candidate_tiles(
            fingerprints.select("fingerprint", F.lit(0).alias("bucket")),
            max_distance,
            block_size,
            work,
        )
        return stage(
            tiles.mapInArrow(
                partial(_build_spanning_forest, radius=max_distance),
                "node long, lower long",
            ).distinct()
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical fingerprints are
    deduplicated before comparison. Each row is fingerprinted from its own text, even if its id is duplicated or null;
    ``component_id`` is null if every id in the component is null.
    """
    components = _assign_components(docs, shingle_words, max_distance, block_size)
    return components.select(
        "key.doc_id", "fingerprint", F.col("first.key.doc_id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component (just one if the id repeats)."""
    components = _assign_components(docs, shingle_words, max_distance, block_size)
    canonical_keys = (
        components.filter(F.col("key") == F.col("first.key")).select("key").distinct()
    )
    return (
        first_per_group(to_keyed_rows(docs), ["key"], ["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with ``first`` identifying its component's canonical row."""
    fingerprints = stage(
        docs.select(document_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("without_id"), "key")
    with Workspace() as work:
        distinct_df = work.stage(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("copies")
            )
        )
        labels = label_components(
            find_spanning_edges(distinct_df, max_distance, block_size)
        )
        labelled_df = work.stage(
            distinct_df.join(
                labels.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        canonical_by_component = work.stage(
            labelled_df.groupBy("component").agg(
                F.min("first").alias("head"), F.count("*").alias("size")
            )
        )
        canonical_by_fingerprint = join_lookup(
            labelled_df, canonical_by_component, ["component"], "size"
        ).select("fingerprint", "head")
        lookup_df = distinct_df.join(
            canonical_by_fingerprint, "fingerprint", "left"
        ).withColumn("first", F.coalesce("head", "first"))
        return join_lookup(
            fingerprints, stage(lookup_df.drop("head")), ["fingerprint"], "copies"
        )


def _build_candidate_tiles(
    entries: DataFrame, radius: int, block_size: int, work: Workspace, depth: int = 0
) -> DataFrame:
    """Build tiles (short ``members`` lists) covering every pair of fingerprints in a ``bucket`` within the radius.

    Each bucket is split under every mask. A sub-bucket larger than ``block_size`` is hash-partitioned into blocks, and
    each pair of blocks forms a tile. If that would replicate rows more than a new mask family would, the sub-bucket is
    split recursively with new masks instead.
    """
    masks = build_covering_masks(radius, seed=depth)
    masked_keys = [
        (F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")))
        for mask in masks
    ]
    entries = entries.withColumn(
        "bucket",
        F.explode(F.array(*[F.xxhash64("bucket", *key) for key in masked_keys])),
    )
    bucket_sizes = work.stage(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )

    num_blocks = F.ceil(F.col("size") / block_size)
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    is_oversized = num_blocks > len(masks)
    partner_blocks = F.filter(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda block: (block != block_id) | (num_blocks == 1),
    )
    sized_df = join_lookup(entries, bucket_sizes, ["bucket"], "size")
    replicated_df = sized_df.filter(~is_oversized).withColumn(
        "partner", F.explode(partner_blocks)
    )
    by_tile = replicated_df.groupBy(
        "bucket", F.least(block_id, "partner"), F.greatest(block_id, "partner")
    )
    tiles = by_tile.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    if bucket_sizes.filter(is_oversized).isEmpty():
        return tiles
    oversized_df = work.stage(sized_df.filter(is_oversized).drop("size"))
    return tiles.union(
        _build_candidate_tiles(oversized_df, radius, block_size, work, depth + 1)
    )


def _pack_int64(bits: np.ndarray) -> int:
    return int.from_bytes(
        np.packbits(bits, bitorder="little").tobytes(), "little", signed=True
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return _pack_int64(2 * bit_counts > len(hashes))


def _build_spanning_forest(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Within each batch of tiles, emit an edge from every non-root fingerprint to the smallest in its component."""
    for tiles in batches:
        members = tiles["members"].flatten().to_numpy()
        sizes = pc.list_value_length(tiles["members"]).to_numpy()
        nodes, node_idx = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = members.view(np.uint64)
        left_idx = np.arange(len(members))
        tile_end = np.repeat(np.cumsum(sizes), sizes)
        for step in range(1, sizes.max(initial=0)):
            left_idx = left_idx[left_idx + step < tile_end[left_idx]]
            match_idx = left_idx[
                np.bitwise_count(bits[left_idx] ^ bits[left_idx + step]) <= radius
            ]
            roots = _union_components(
                roots, node_idx[match_idx], node_idx[match_idx + step]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "lower": nodes[roots[has_parent]]}
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return each node's root, the smallest node in its component."""
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
