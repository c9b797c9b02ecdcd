"""Word frequency analysis and keyword extraction for titles and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.catalog.records import get_records_with_id
from reelpulse.functions.lists import distinct_elements
from reelpulse.functions.words import Alphabet
from reelpulse.operators.cleaning import blanks_to_null
from reelpulse.operators.ranking import top_k, top_n_per_group
from reelpulse.operators.sketches import frequent_items
from reelpulse.operators.sorting import Descending
from reelpulse.operators.text import term_weights, word_counts, word_occurrences
from reelpulse.sources.scratch import stage

TEXT_COLUMNS = ("title", "original_title", "summary")
WORD_FREQUENCY_ORDER = (Descending("count"), "word")


def extract_film_words(raw_df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Return the distinct (``movie_id``, ``word``) pairs in ``text_columns`` across all records."""
    return word_occurrences(
        get_records_with_id(raw_df), text_columns, Alphabet.CJK, ["movie_id"]
    ).distinct()


def get_top_words(
    raw_df: DataFrame, k: int | None = 20, alphabet: Alphabet = Alphabet.ASCII
) -> DataFrame:
    """Return the top ``k`` words by descending frequency."""
    return top_k(word_counts(raw_df, TEXT_COLUMNS, alphabet), WORD_FREQUENCY_ORDER, k)


def find_frequent_words(raw_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find words with a relative frequency of at least ``min_support``.

    Runs in a single pass and shuffles sketches instead of individual words.
    """
    words_df = word_occurrences(raw_df, TEXT_COLUMNS, Alphabet.CJK)
    return frequent_items(words_df, "word", min_support).withColumnRenamed(
        "total", "total_words"
    )


def genre_top_words(raw_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent summary words per genre, with their ``lift`` over the catalogue-wide frequency."""
    # A null genre represents the whole catalogue, so one pass computes both per-genre and overall counts.
    genres_with_total = F.array_append(
        F.coalesce(distinct_elements("genres"), F.array()), F.lit(None).cast("string")
    )
    words_df = word_occurrences(
        blanks_to_null(raw_df).withColumn("scopes", genres_with_total),
        ["summary"],
        Alphabet.CJK,
        ["scopes"],
    )
    counts_df = stage(
        words_df.select(F.explode("scopes").alias("genre"), "word")
        .groupBy("genre", "word")
        .count()
    )

    genre_counts_df = counts_df.filter(F.isnotnull("genre"))
    genre_totals_df = genre_counts_df.groupBy("genre").agg(
        F.sum("count").alias("genre_words")
    )
    overall_counts_df = counts_df.filter(F.isnull("genre")).select(
        "word", F.col("count").alias("overall")
    )
    total_words = overall_counts_df.agg(F.sum("overall")).scalar()
    lift = (F.col("count") / F.col("genre_words")) / (F.col("overall") / total_words)
    return (
        top_n_per_group(
            genre_counts_df, ["genre"], WORD_FREQUENCY_ORDER, n, "rank_in_genre"
        )
        .join(genre_totals_df, "genre")
        .join(overall_counts_df, "word")
        .select("genre", "rank_in_genre", "word", "count", lift.alias("lift"))
    )


def extract_keywords(raw_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` summary words per film by TF-IDF ``score``."""
    weights_df = term_weights(
        get_records_with_id(raw_df), "movie_id", ["summary"], Alphabet.CJK
    )
    scored_df = weights_df.select(
        "movie_id", "word", (F.col("count") * F.col("idf")).alias("score")
    )
    keywords_df = top_n_per_group(
        scored_df, ["movie_id"], [Descending("score"), "word"], n, "position"
    )
    return keywords_df.select("movie_id", "position", "word", "score")
