"""Document join keys and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.ranking import first_per_group


def document_key() -> Column:
    """Return a non-null join ``key`` that distinguishes rows with the same ``doc_id`` but different texts."""
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: long, digest: long>")
        .alias("key")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def sample_by_hash(df: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Sample at most ``size`` rows by the hash of ``key_columns``. Scans ``df`` twice.

    A pre-filter keeps about ``2 * size`` candidates, so the final sort stays small regardless of the number of tasks.
    """
    sample_key = deterministic_uniform(F.lit("sample"), *key_columns)
    return (
        df.filter(sample_key < (2 * size + 100) / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` labelled documents and return their ``doc_id``, ``text`` and ``label``.

    Null ids and labels are dropped. Rows are deduplicated by id, keeping the maximum label and one of the texts.
    """
    unique_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = F.broadcast(sample_by_hash(unique_labels, size, "doc_id"))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("digest", F.xxhash64("text"))
    )
    return first_per_group(texts, ["doc_id"], ["digest"]).drop("digest")
