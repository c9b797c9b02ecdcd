"""Document fingerprints as FracMinHash sketches (Irber et al., 2022), implemented with built-in Spark functions.

A sketch holds every shingle hash in a fixed lowest fraction of the hash space. Its size grows with the text, and a
given shingle is sampled either in every text or in none. Sketches can therefore be merged by union, and the fraction of
a small sketch found in a large one is an unbiased estimate of containment, however much the texts differ in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.reuse import evaluate_once
from reelpulse.llm.rows import document_key
from reelpulse.llm.words import WHITE_SPACE_CLASS
from reelpulse.operators.joins import join_lookup
from reelpulse.sources.scratch import stage

SHINGLE_WORDS = 5
SKETCH_FRACTION = 1 / 8


def fingerprint(
    text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = SKETCH_FRACTION
) -> Column:
    """Return the sorted, distinct ``hashes`` of the full text's sketch, and a ``digest`` of all its words.

    Words are split on ASCII whitespace and compared exactly. A text shorter than ``shingle_words`` yields one shingle,
    and a null or blank text yields none. The digest distinguishes short texts whose sketches are both empty.
    """
    if shingle_words < 1 or not 0 < fraction <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the fraction must be above 0 and at most 1"
        )
    max_hash = max(int(fraction * 2**64), 1) - 1 - 2**63

    def build_sketch(words: Column) -> Column:
        num_shingles = F.greatest(
            F.size(words) - (shingle_words - 1), F.least(F.size(words), F.lit(1))
        )
        shingles = F.arrays_zip(
            *[
                F.slice(words, offset + 1, num_shingles)
                for offset in range(shingle_words)
            ]
        )
        hashes = F.transform(shingles, lambda shingle: F.xxhash64(shingle))
        sampled = F.filter(hashes, lambda value: value <= max_hash)
        return F.struct(
            F.xxhash64(words).alias("digest"),
            F.sort_array(F.array_distinct(sampled)).alias("hashes"),
        )

    words = F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE_CLASS}+"), ""
    )
    return evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), build_sketch
    )


def fingerprint_to_hex(sketch: Column) -> Column:
    """Format a fingerprint as hexadecimal: its digest, a colon, and 16 digits per hash."""
    return F.lower(
        F.concat(
            _to_hex(sketch["digest"]),
            F.lit(":"),
            F.array_join(F.transform(sketch["hashes"], _to_hex), ""),
        )
    )


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the union of two texts' shingles."""
    digests = left["digest"], right["digest"]
    digest = F.when(digests[0] == digests[1], digests[0]).otherwise(
        F.xxhash64(F.least(*digests), F.greatest(*digests))
    )
    return F.struct(
        digest.alias("digest"),
        F.sort_array(F.array_union(left["hashes"], right["hashes"])).alias("hashes"),
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles.

    If both sketches are empty, return 1 when the digests match and 0 otherwise.
    """
    total_hashes = F.size(left["hashes"]) + F.size(right["hashes"])
    return _with_digest_fallback(
        left,
        right,
        evaluate_once(
            _count_shared_hashes(left, right),
            lambda shared: F.try_divide(shared, total_hashes - shared),
        ),
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles that also occur in the reference.

    If the query sketch is empty, return 1 when the digests match and 0 otherwise.
    """
    return _with_digest_fallback(
        query,
        reference,
        F.try_divide(_count_shared_hashes(query, reference), F.size(query["hashes"])),
    )


def build_corpus_sketch(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = SKETCH_FRACTION,
) -> DataFrame:
    """Build a merged sketch of all documents, with one row per ``hash``. Corpus sketches can be merged by union."""
    sketches = fingerprint(F.col("text"), shingle_words, fraction)
    return docs.select(F.explode(sketches["hashes"]).alias("hash")).distinct()


def estimate_corpus_containment(
    docs: DataFrame,
    corpus_sketch: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = SKETCH_FRACTION,
) -> DataFrame:
    """Estimate each document's containment in a sketch from ``build_corpus_sketch``.

    Returns ``doc_id``, ``n_hashes`` and ``containment``, which is null for a text without hashes. Rows are deduplicated
    by id and text, and duplicate hashes in the sketch count once. Each distinct hash is looked up once, regardless of
    how many documents share it.
    """
    sketches = fingerprint(F.col("text"), shingle_words, fraction)
    hashes = docs.select(document_key(), "text").select(
        "key", F.explode_outer(sketches["hashes"]).alias("hash")
    )
    hashes = stage(hashes.distinct())
    matched = stage(
        hashes.groupBy("hash")
        .agg(F.count("*").alias("uses"))
        .join(corpus_sketch, "hash", "left_semi")
    )
    match_counts = (
        join_lookup(hashes, matched, ["hash"], "uses")
        .groupBy("key")
        .agg(F.count("*").alias("n_found"))
    )
    counts = (
        hashes.groupBy("key")
        .agg(F.count("hash").alias("n_hashes"))
        .join(match_counts, "key", "left")
    )
    containment = F.try_divide(F.coalesce("n_found", F.lit(0)), F.col("n_hashes"))
    return counts.select("key.doc_id", "n_hashes", containment.alias("containment"))


def _to_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def _count_shared_hashes(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left["hashes"], right["hashes"]))


def _with_digest_fallback(left: Column, right: Column, estimate: Column) -> Column:
    return F.coalesce(estimate, (left["digest"] == right["digest"]).cast("double"))
