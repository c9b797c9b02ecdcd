"""Queries that run the LLM data operators on a directory of tables, using production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import (
    chat,
    domains,
    mixing,
    packing,
    search,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from reelpulse.llm.words import WHITE_SPACE_CLASS
from reelpulse.sources.tables import ensure_parallelism, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
# Domains and sources are weighted by their token count raised to this power, which upweights the smaller ones.
MIXING_EXPONENT = 0.8
# Domain label for low-quality text in any language, and the multiplier applied to its weight.
LOW_QUALITY = "low quality"
LOW_QUALITY_WEIGHT = 0.5
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY position + 49 <= n_words
), repeats AS (
    SELECT doc_id, position FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(position, position + 50)) AS position FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM words ANTI JOIN removed USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's placement."""
    return packing.pack(
        build_token_pieces(ensure_parallelism(read(spark, data_dir, "documents"))).drop(
            "ids"
        )
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces with ``ids`` and a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokens.tokenize_and_split(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, word_wise=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        ensure_parallelism(read(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans duplicated from earlier documents, and return word counts and a hash of the remaining words."""
    deduplicated = substrings.remove_duplicate_spans(
        ensure_parallelism(read(spark, data_dir, "documents").select("doc_id", "text"))
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), f"{WHITE_SPACE_CLASS}+", " "
        )
    )
    return deduplicated.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without labels from the 25% ``held_out`` split."""
    docs = ensure_parallelism(read(spark, data_dir, "documents"))
    model = train_toxicity_model(spark, data_dir)
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the held-out split."""
    return toxicity.train(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain ``posterior``, sampling ``rate`` and sampled number of ``copies``."""
    mixture = fit_temperature_mixture(
        ensure_parallelism(read(spark, data_dir, "documents")), data_dir
    )
    names = [target.name for target in mixture.domains]
    named_posterior = F.arrays_zip(F.lit(names), "posterior").cast(
        "array<struct<domain: string, probability: double>>"
    )
    return mixture.rates.drop("key").withColumn("posterior", named_posterior)


def fit_temperature_mixture(docs: DataFrame, data_dir: str) -> mixing.Mixture:
    """Fit rates that rebalance sources and languages and downsample low-quality text, without repeating documents.

    The domain classifier is trained on the labelled documents in ``data_dir``, with one domain per language for
    high-quality text and a single domain for all low-quality text.
    """
    labelled = read(docs.sparkSession, data_dir, "documents")
    quality_labels = read(docs.sparkSession, data_dir, "labels").select(
        "doc_id", "quality"
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labels = (
        labelled.select("doc_id", "lang")
        .distinct()
        .join(quality_labels, "doc_id")
        .withColumn("domain", domain)
    )
    domain_weights = mixing.make_temperature_weights(
        MIXING_EXPONENT, {LOW_QUALITY: LOW_QUALITY_WEIGHT}
    )
    return mixing.fit_mixture(
        docs,
        domains.train(labelled, labels),
        domain_weights,
        mixing.make_temperature_weights(MIXING_EXPONENT),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its role sequence."""
    return chat.format_chats(read(spark, data_dir, "conversations"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by integer inner product for each vector whose id is a multiple of 20."""
    vectors = search.quantise_embeddings(
        read(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    return search.search_top_k(
        search.build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
