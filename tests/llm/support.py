"""Helpers for building small test corpora. All text in this directory is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "key row label digest fingerprint score rate copies spans cut count first name start passage place part rank "
    "vector distance hash n_tokens posterior piece_id ticket odd.name"
).split()


def words(rng: random.Random, count: int, vocabulary: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocabulary: int = 100_000) -> str:
    return " ".join(words(rng, count, vocabulary))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def create_documents_df(
    spark, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a two-partition DataFrame from ``rows`` with the conflicting columns appended."""
    return with_conflicting_columns(create_df(spark, rows, schema).repartition(2))


def pad_expected_rows(rows: list[tuple]) -> list[tuple]:
    """Pad expected rows with the values of the pass-through columns added by ``create_documents_df``."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
