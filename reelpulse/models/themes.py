"""Topic modelling of film summaries.

Summaries are too short for latent Dirichlet allocation to separate themes well, so their TF-IDF vectors are clustered
by cosine distance instead. A multinomial naive Bayes model trained on the clusters then gives each film's theme
distribution. The vocabulary is not truncated: all words from all records are hashed into the vectors, and a theme's
top words are computed from the films assigned to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.catalog.records import get_records_with_id
from reelpulse.catalog.words import extract_film_words
from reelpulse.operators.ranking import top_n_per_group
from reelpulse.operators.sorting import Descending, repartition_deterministically
from reelpulse.sources.scratch import cached, stage
from reelpulse.sources.tables import empty_table, ensure_parallelism

WORDS_SCHEMA = "theme int, position int, word string, weight double"
MIXES_SCHEMA = "movie_id string, theme int, share double"

# The model has one weight per theme and hash bucket, regardless of vocabulary size.
WORD_BUCKETS = 1 << 15
SMOOTHING = 0.002
SEED = 1
FILMS_PER_TASK = 50_000
MIN_TASKS = 4


@dataclass(frozen=True)
class ThemeModelResult:
    """The top ``words`` per theme and each film's theme distribution (``mixes``), which sums to 1."""

    words: DataFrame
    mixes: DataFrame

    def labelled_mixes(self) -> DataFrame:
        """Return ``mixes`` with each theme's ``typical_words``. The broadcast table has one row per theme."""
        sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))[
            "word"
        ]
        labels = self.words.groupBy("theme").agg(
            F.array_join(sorted_words, " ").alias("typical_words")
        )
        return self.mixes.join(F.broadcast(labels), "theme").select(
            *self.mixes.columns, "typical_words"
        )


def discover_themes(
    raw: DataFrame, themes: int = 30, words: int = 10, iterations: int = 12
) -> ThemeModelResult:
    """Fit up to ``themes`` themes to all summaries. A summary with no words gets the catalogue's prior distribution."""
    spark = raw.sparkSession
    film_words = ensure_parallelism(
        stage(extract_film_words(ensure_parallelism(raw), ["summary"]))
    )
    if film_words.isEmpty():
        return ThemeModelResult(
            empty_table(spark, WORDS_SCHEMA), empty_table(spark, MIXES_SCHEMA)
        )

    # The fixed hash range bounds the row size even when many records share an id.
    word_hash = F.when(
        F.isnotnull("word"), F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS << 5))
    )
    ids_with_summary = (
        get_records_with_id(raw).filter(F.isnotnull("summary")).select("movie_id")
    )
    by_film = film_words.unionByName(
        ids_with_summary, allowMissingColumns=True
    ).groupBy("movie_id")
    films = by_film.agg(F.collect_set(word_hash).alias("codes"))
    tfidf_stages = [
        HashingTF(inputCol="codes", outputCol="counts", numFeatures=WORD_BUCKETS),
        IDF(inputCol="counts", outputCol="tf_idf"),
        Normalizer(inputCol="tf_idf", outputCol="features"),
    ]
    vectors = stage(
        Pipeline(stages=tfidf_stages)
        .fit(films)
        .transform(films)
        .select("movie_id", "features")
    )
    nonzero_vectors = vectors.filter(
        F.array_max(F.unwrap_udt("features")["values"]) > 0
    )
    if not (train_count := nonzero_vectors.count()):
        return ThemeModelResult(
            empty_table(spark, WORDS_SCHEMA), empty_table(spark, MIXES_SCHEMA)
        )

    kmeans = KMeans(
        k=themes,
        distanceMeasure="cosine",
        maxIter=iterations,
        seed=SEED,
        predictionCol="label",
    )
    with cached(
        repartition_deterministically(
            nonzero_vectors, ["movie_id"], max(train_count // FILMS_PER_TASK, MIN_TASKS)
        )
    ) as train_df:
        model = NaiveBayes(smoothing=SMOOTHING).fit(
            kmeans.fit(train_df).transform(train_df)
        )
    scored = model.transform(vectors)
    main_themes = scored.select(
        "movie_id", F.col("prediction").cast("int").alias("theme")
    )
    theme_probs = F.posexplode(vector_to_array("probability")).alias("theme", "share")
    return ThemeModelResult(
        _rank_theme_words(film_words.join(main_themes, "movie_id"), words),
        scored.select("movie_id", theme_probs),
    )


def _rank_theme_words(film_words: DataFrame, words: int) -> DataFrame:
    """Return each theme's top words by contribution to its KL divergence from the whole catalogue.

    ``weight`` is the word's relative frequency within the theme.
    """
    counts = stage(film_words.groupBy("theme", "word").count())
    theme_totals = F.broadcast(
        counts.groupBy("theme").agg(F.sum("count").alias("size"))
    )
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("overall"))
    theme_freq = F.col("count") / F.col("size")
    corpus_freq = F.col("overall") / counts.agg(F.sum("count")).scalar()
    word_stats = counts.join(theme_totals, "theme").join(word_totals, "word")
    word_stats = word_stats.withColumns(
        {
            "weight": theme_freq,
            "divergence": theme_freq * F.log(theme_freq / corpus_freq),
        }
    )
    top_words = top_n_per_group(
        word_stats, ["theme"], [Descending("divergence"), "word"], words, "position"
    )
    return top_words.select("theme", "position", "word", "weight")
